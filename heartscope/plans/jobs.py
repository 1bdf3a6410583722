"""Multi-step jobs with stored outputs.

Each job reads lazily, computes with the operators, and writes through the
sinks: replacing writes for derived tables (idempotent on rerun), appends for
histories, and per-partition replacement for run-keyed facts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heartscope import config
from heartscope.functions.labels import age_band, outcome, predicted_class, target_label
from heartscope.operators import attributions as attr_ops
from heartscope.operators import clean as clean_ops
from heartscope.operators import quality, runs as run_ops, scores
from heartscope.operators.joins import broadcast_if_small, restrict_to_keys
from heartscope.sources import sinks, versions
from heartscope.sources.csv_files import read_header_csv, read_raw_csv, write_csv
from heartscope.sources.tables import ATTRIBUTIONS_SCHEMA

RUN = "model_run_id"


def append_check_batch(spark: SparkSession, batch: DataFrame, history_path: str) -> DataFrame:
    """Append one check batch to the quality history with fresh check ids."""
    hist = spark.read.parquet(history_path)
    start = hist.agg(F.coalesce(F.max("check_id"), F.lit(0))).first()[0]
    # A batch has a fixed, small number of checks, so numbering it needs no partitioning.
    w = Window.orderBy("column_name", "check_type")
    rows = batch.select((F.lit(start) + F.row_number().over(w)).cast("long").alias("check_id"),
                        "run_timestamp", *quality.CHECK_COLUMNS)
    return sinks.append_table(rows, history_path)


def clean_summary(spark: SparkSession, checks: DataFrame, clean: DataFrame) -> DataFrame:
    c = checks.agg(F.count(F.lit(1)).alias("w"), F.count_if(F.col("passed") == 0).alias("f")).first()
    r = clean.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("target_binary") == 1).alias("p"),
                  F.sum("ca_was_imputed").alias("ca"), F.sum("thal_was_imputed").alias("thal")).first()
    return spark.createDataFrame(
        [(c["w"], c["f"], r["n"], r["p"], r["ca"] or 0, r["thal"] or 0)],
        "checks_written long, checks_failed long, cohort_rows long, positives long, "
        "ca_imputed long, thal_imputed long")


def dq_clean_run(spark: SparkSession, current: DataFrame, expected_rows: int, started_at,
                 history_path: str, clean_path: str):
    """Check the current records, append the batch, rebuild the cleaned table.

    Failed checks never stop cleaning. Returns (cleaned rows read back, summary row).
    """
    current = current.persist()
    try:
        batch = quality.stamp_batch(quality.check_rows(current, expected_rows=expected_rows), started_at)
        append_check_batch(spark, batch, history_path)
        n = current.count()
        clean = sinks.replace_table(clean_ops.clean_records(current), clean_path, expected_rows=n) \
            .select(*clean_ops.CLEAN_COLUMNS)
        written = spark.read.parquet(history_path).filter(
            F.col("run_timestamp") == F.date_trunc("second", F.lit(started_at).cast("timestamp")))
        summary = clean_summary(spark, written, clean)
        return clean, summary
    finally:
        current.unpersist()


def dq_report(history: DataFrame, clean: DataFrame, out_dir: str) -> DataFrame:
    """Summary of the newest batch; writes its per-check rows and the imputation audit.

    Raises when no batch exists.
    """
    batch = quality.latest_batch(history)
    audit = clean_ops.imputation_audit(clean)
    write_csv(quality.report_rows(batch, audit).orderBy("type_order", "column_name"),
                    os.path.join(out_dir, "checks"))
    write_csv(audit.orderBy("column_name", "record_id"), os.path.join(out_dir, "imputation_audit"))
    return quality.summary(batch)


def curve_points(roc: DataFrame, pr: DataFrame) -> DataFrame:
    """Points of both curves in one table: (fpr, tpr) for roc, (recall, precision) for pr."""
    return (roc.select(RUN, F.lit("roc").alias("curve"), "point", F.col("fpr").alias("x_value"), F.col("tpr").alias("y_value"))
            .unionByName(pr.select(RUN, F.lit("pr").alias("curve"), "point", F.col("recall").alias("x_value"),
                                   F.col("precision").alias("y_value"))))


def evaluate_latest_runs(preds: DataFrame, runs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Pooled metrics of the latest runs; writes curve points and confusion matrices."""
    metrics, roc, pr, conf = run_ops.evaluate_latest_runs(preds, runs)
    if out_dir:
        sinks.replace_table(curve_points(roc, pr), os.path.join(out_dir, "curves"))
        sinks.replace_table(conf, os.path.join(out_dir, "confusion"))
    return metrics


def predictions_enriched(preds: DataFrame, runs: DataFrame, clean: DataFrame) -> DataFrame:
    p = run_ops.latest_predictions(preds, runs)
    c = clean.select("record_id", "age", age_band("age").alias("age_band"), "sex", "cp")
    cls = predicted_class(scores.P)
    return p.join(c, "record_id").select(
        "model_type", RUN, "record_id", "fold", scores.P, "predicted_class", scores.Y,
        target_label(scores.Y).alias("true_label_text"), outcome(cls, F.col(scores.Y)).alias("outcome"),
        "age", "age_band", "sex", "cp")


def register_run(spark: SparkSession, registry_path: str, model_type: str, random_seed: int,
                 git_sha: str | None, params: dict | None, cv_folds: int | None, notes: str | None,
                 run_timestamp) -> DataFrame:
    """Append a new run row to the registry at ``registry_path``; returns the registry."""
    reg = spark.read.parquet(registry_path)
    full = run_ops.register_run(reg, model_type, random_seed, git_sha, params, cv_folds, notes, run_timestamp)
    new = full.join(reg.select(RUN), RUN, "left_anti")
    new = spark.createDataFrame(new.collect(), new.schema)
    return sinks.append_table(new, registry_path).select(*reg.columns)


def seed_attribution_store(spark: SparkSession, attrs: DataFrame, store_path: str) -> None:
    """Create the run-partitioned attribution store from a table, or add the table's new rows to it.

    Stored rows win: what was filled in or explained again since stays as it is.
    """
    attrs = attrs.select(*attr_ops.ATTR_COLUMNS)
    if not sinks.table_exists(spark, store_path):
        sinks.replace_table(attrs, store_path, partition_by=[RUN])
        return
    new = attrs.join(read_store(spark, store_path), [RUN, "record_id", "feature_name"], "left_anti")
    if not new.isEmpty():
        sinks.append_table(new.select(*attr_ops.ATTR_COLUMNS), store_path, partition_by=[RUN])


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored attributions in their declared columns; files older than a column read as null there."""
    return spark.read.schema(ATTRIBUTIONS_SCHEMA).parquet(store_path).select(*attr_ops.ATTR_COLUMNS)


def add_feature_values(spark: SparkSession, store_path: str, newer: DataFrame) -> DataFrame:
    """Add newer runs, which have feature values, to a run-partitioned store that was written without that column.

    Stored files stay untouched: :func:`read_store` declares the column, and where
    a file lacks it, rows read null. Other readers do the same with Parquet's
    ``mergeSchema``. Newer runs replace their own partitions: repeating the job, also
    after a stop, gives the same table.
    """
    sinks.replace_partitions(newer.select(*attr_ops.ATTR_COLUMNS), store_path, [RUN])
    return read_store(spark, store_path)


def land_csv_extracts(spark: SparkSession, delivery_path: str, table: str) -> DataFrame:
    """Land headerless delivered extracts as the raw table, every field verbatim, numbered in delivery order."""
    delivered = read_raw_csv(spark, delivery_path, config.CLINICAL_FIELDS)
    return sinks.replace_table(delivered, table, expected_rows=delivered.count())


def backfill_feature_values(spark: SparkSession, store_path: str, card: DataFrame) -> DataFrame:
    """Fill null feature values from the record card, rewriting only runs that had nulls."""
    store = read_store(spark, store_path)
    gap_runs = [r[0] for r in store.filter(F.col("feature_value").isNull()).select(RUN).distinct().collect()]
    if gap_runs:
        part = store.filter(F.col(RUN).isin(gap_runs))
        filled = attr_ops.backfill_feature_values(part, card)
        from heartscope.session import cut_lineage

        filled = cut_lineage(filled, os.path.join(store_path + "_checkpoints"))
        sinks.replace_partitions(filled, store_path, [RUN])
    return attr_ops.distinct_attributions(read_store(spark, store_path))


def replace_run_attributions(spark: SparkSession, store_path: str, batch: DataFrame) -> DataFrame:
    """Replace one run's stored attributions with the distinct rows of ``batch``.

    Only that run's partition is overwritten; applying the same batch again
    gives the same table.
    """
    runs = [r[0] for r in batch.select(RUN).distinct().collect()]
    if len(runs) != 1:
        raise ValueError("a replacement batch must hold exactly one run")
    rows = attr_ops.distinct_attributions(batch)
    from heartscope.session import cut_lineage

    rows = cut_lineage(rows, store_path + "_checkpoints")
    sinks.replace_partitions(rows, store_path, [RUN])
    return read_store(spark, store_path)


def key_insights(preds: DataFrame, runs: DataFrame, attrs: DataFrame, clean: DataFrame) -> DataFrame:
    """One-row headline: best model, top linear factors, prevalence by sex, riskiest band, imputed records."""
    from heartscope.operators import profile

    spark = preds.sparkSession
    metrics = run_ops.evaluate_latest_runs(preds, runs)[0]
    best = metrics.filter("is_best").select("model_type", "roc_auc", "brier_score", "recall").first()
    lr = runs.filter(F.col("model_type") == "logistic_regression") \
        .join(attrs.select(RUN).distinct(), RUN, "left_semi")
    newest = run_ops.newest_run(lr)
    top = []
    if newest is not None:
        imp = attr_ops.global_importance(attrs.filter(F.col(RUN) == F.lit(newest[0])))
        top = [r["feature_name"] for r in imp.filter(F.col("rank_position") <= 3).orderBy("rank_position").collect()]
    sex = clean.agg(
        F.avg(F.when(F.col("sex") == "male", F.col("target_binary"))).alias("m"),
        F.avg(F.when(F.col("sex") == "female", F.col("target_binary"))).alias("f"),
        F.count_if((F.col("ca_was_imputed") == 1) | (F.col("thal_was_imputed") == 1)).alias("imp")).first()
    band = profile.prevalence_by_age_band(clean).filter("is_highest").select("age_band").first()
    return spark.createDataFrame(
        [(best["model_type"] if best else None, best["roc_auc"] if best else None,
          best["brier_score"] if best else None, best["recall"] if best else None, top,
          float(sex["m"]) if sex["m"] is not None else 0.0, float(sex["f"]) if sex["f"] is not None else 0.0,
          band["age_band"] if band else None, sex["imp"])],
        "best_model string, best_auc double, best_brier double, best_recall double, "
        "top_linear_features array<string>, prevalence_male double, prevalence_female double, "
        "riskiest_band string, records_imputed long")


#: The reporting datasets and their columns.
EXPORT_DATASETS = {
    "cohort_cleaned": "record_id bigint, age int, sex string, cp string, trestbps int, chol int, fbs int, restecg string, "
                      "thalach int, exang int, oldpeak double, slope string, ca int, thal string, num int, "
                      "target_binary int, ca_was_imputed int, thal_was_imputed int, target_label string, age_band string",
    "model_metrics_aggregate": "model_run_id bigint, fold int, metric_name string, metric_value double",
    "model_metrics_per_fold": "model_run_id bigint, fold int, metric_name string, metric_value double",
    "predictions": "model_type string, model_run_id bigint, record_id bigint, fold int, predicted_probability double, "
                   "predicted_class int, true_label int, true_label_text string, outcome string, age int, "
                   "age_band string, sex string, cp string",
    "model_curves": "model_run_id bigint, curve string, point int, x_value double, y_value double",
    "threshold_grid": "model_run_id bigint, threshold double, tp bigint, fp bigint, tn bigint, fn bigint, "
                      "accuracy double, precision double, recall double, f1 double, tpr double, fpr double",
    "shap_global": "model_type string, model_run_id bigint, feature_name string, mean_abs_shap double, rank_position int",
    "shap_patient": "model_type string, model_run_id bigint, record_id bigint, feature_name string, "
                    "feature_value string, shap_value double, direction string, predicted_probability double, true_label int",
}


def export_datasets(preds: DataFrame, runs: DataFrame, attrs: DataFrame, clean: DataFrame) -> dict:
    """The eight reporting datasets for the latest runs, as lazy DataFrames."""
    latest = broadcast_if_small(run_ops.latest_run_per_model(runs).select("model_type", RUN))
    lp = scores.distinct_predictions(restrict_to_keys(preds, latest, RUN))
    metrics = scores.cv_metrics_long(lp)
    curves = curve_points(scores.roc_curve(lp), scores.pr_curve(lp))
    best = run_ops.best_model_choice(preds, runs).filter(F.col("rule") == "pooled").select(RUN)
    grid = scores.threshold_sweep(restrict_to_keys(lp, best, RUN))
    return {
        "cohort_cleaned": clean_ops.cohort_export(clean),
        "model_metrics_aggregate": metrics.filter(F.col("fold").isNull()),
        "model_metrics_per_fold": metrics.filter(F.col("fold").isNotNull()),
        "predictions": predictions_enriched(preds, runs, clean),
        "model_curves": curves,
        "threshold_grid": grid,
        "shap_global": attr_ops.importance_export(attrs, runs),
        "shap_patient": attr_ops.attribution_export(attrs, preds, runs),
    }


def export_dashboard_bundle(spark: SparkSession, preds: DataFrame, runs: DataFrame, attrs: DataFrame,
                            clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the eight datasets as header-row CSV folders; one row per dataset with its row count.

    Each dataset replaces its earlier export; counts are taken from the files read back.
    """
    from pyspark import StorageLevel

    # The cohort feeds two datasets; compute it once for the whole export.
    from concurrent.futures import ThreadPoolExecutor

    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)

    def export(item):
        name, df = item
        path = os.path.join(out_dir, name)
        write_csv(df.select(*T.StructType.fromDDL(EXPORT_DATASETS[name]).fieldNames()), path)
        return name, read_header_csv(spark, path, EXPORT_DATASETS[name]).count()

    try:
        # The eight writes are independent Spark jobs; submitting them together keeps the cluster busy.
        with ThreadPoolExecutor(max_workers=4) as pool:
            rows = list(pool.map(export, export_datasets(preds, runs, attrs, clean).items()))
    finally:
        clean.unpersist()
    return spark.createDataFrame(rows, "dataset string, row_count long")


def publish_dashboard_bundle(spark: SparkSession, preds: DataFrame, runs: DataFrame, attrs: DataFrame, clean: DataFrame,
                             root: str) -> int:
    """Publish the eight datasets together as the next version under ``root``; returns its number.

    Readers see the earlier version whole until the new one is complete. Earlier versions stay readable.
    """
    return versions.publish(spark, root, lambda folder: export_dashboard_bundle(spark, preds, runs, attrs, clean, folder))


def read_published_bundle(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, dict[str, DataFrame]]:
    """Number and datasets of a published version, the newest by default."""
    found = versions.published(spark, root)
    if not found:
        raise FileNotFoundError(f"nothing was published under {root}")
    number = max(found) if version is None else version
    return number, load_dashboard_bundle(spark, found[number])


def load_dashboard_bundle(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The exported datasets as readers receive them; a missing dataset or column is an error."""
    return {name: read_header_csv(spark, os.path.join(out_dir, name), schema) for name, schema in EXPORT_DATASETS.items()}


def profile_columns(dataset: str, df: DataFrame) -> DataFrame:
    """Type, rows, nulls and distinct values of each column of a dataset."""
    def text(field):
        # Adding 0.0 makes one value of 0.0 and -0.0.
        c = F.col(field.name)
        return (c + F.lit(0.0) if field.dataType == T.DoubleType() else c).cast("string")

    columns = df.schema.fields
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), text(f).alias("value")) for i, f in enumerate(columns, 1)])))
    # Equal values are counted first, so that the second step sees each distinct value once.
    distinct = values.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    held = distinct.groupBy("position").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))
    names = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type")) for i, f in enumerate(columns, 1)])))
    return names.join(held, "position", "left").select(
        F.lit(dataset).alias("dataset"), "column_name", "position", "data_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "distinct_count")])
