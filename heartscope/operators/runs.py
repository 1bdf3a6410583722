"""Run registry operators: latest runs, run-level joins, views and integrity rules.

The registry (one row per training run) is a small dimension; it is joined
by broadcast behind a size check. Prediction and attribution facts are
filtered to the wanted runs with semi joins before any aggregation, so
Catalyst prunes them early.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heartscope import config
from heartscope.operators import scores
from heartscope.operators.joins import broadcast_if_small, never_broadcast, restrict_to_keys, task_count

RUN = "model_run_id"


def latest_run_per_model(runs: DataFrame) -> DataFrame:
    """Newest run per model type: greatest run_timestamp, ties to the greater id."""
    best = F.max_by(F.struct(RUN, "run_timestamp"), F.struct("run_timestamp", RUN))
    return (runs.groupBy("model_type").agg(best.alias("r"))
            .select("model_type", F.col(f"r.{RUN}").alias(RUN), F.col("r.run_timestamp").alias("run_timestamp")))


def newest_run(runs: DataFrame, model_type: str | None = None):
    """(model_run_id, model_type) of the greatest (run_timestamp, id), or None without runs."""
    if model_type is not None:
        runs = runs.filter(F.col("model_type") == model_type)
    row = runs.agg(F.max_by(F.struct(RUN, "model_type"), F.struct("run_timestamp", RUN)).alias("r")).first()
    return None if row is None or row["r"] is None else (row["r"][RUN], row["r"]["model_type"])


def run_predictions(preds: DataFrame, runs: DataFrame, run_ids: list[int] | DataFrame | None = None) -> DataFrame:
    """Distinct predictions of the chosen runs with their model type (default: latest run per type)."""
    if run_ids is None:
        wanted = latest_run_per_model(runs).select(RUN)
    elif isinstance(run_ids, DataFrame):
        wanted = run_ids.select(RUN)
    else:
        if not run_ids:
            return (preds.limit(0).join(runs.select(RUN, "model_type"), RUN)
                    .select(RUN, "model_type", "record_id", "fold", "predicted_class",
                            scores.P, scores.Y))
        wanted = runs.filter(F.col(RUN).isin([int(r) for r in run_ids])).select(RUN)
    types = broadcast_if_small(runs.select(RUN, "model_type").join(wanted, RUN, "left_semi"))
    return (scores.distinct_predictions(restrict_to_keys(preds, types, RUN))
            .join(types, RUN)
            .select(RUN, "model_type", "record_id", "fold", "predicted_class", scores.P, scores.Y))


def latest_predictions(preds: DataFrame, runs: DataFrame) -> DataFrame:
    return run_predictions(preds, runs, None)


def register_run(runs: DataFrame, model_type: str, random_seed: int, git_sha: str | None,
                 params: dict | None, cv_folds: int | None, notes: str | None, run_timestamp) -> DataFrame:
    """The registry plus one new run row (id = max + 1, or 1 for an empty registry).

    Parameters become sorted-key JSON with ', ' between items and ': ' after keys.
    """
    hp = None if params is None else json.dumps(params, sort_keys=True, separators=(", ", ": "))
    next_id = runs.agg(F.coalesce(F.max(RUN), F.lit(0)) + 1).first()[0]
    new = runs.sparkSession.createDataFrame(
        [(int(next_id), model_type, int(random_seed), git_sha, hp, cv_folds, notes)],
        f"{RUN} long, model_type string, random_seed int, git_sha string, hyperparameters string, "
        "cv_folds int, notes string").select(
        RUN, F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"), "model_type", "random_seed",
        "git_sha", "hyperparameters", "cv_folds", "notes")
    return runs.select(*new.columns).unionByName(new)


def cascade_prune(preds: DataFrame, runs: DataFrame, current_ids: DataFrame) -> DataFrame:
    """Distinct predictions whose run and record still exist."""
    stored = restrict_to_keys(preds, runs, RUN)
    # Both sides are dealt by record once, for telling copies and for the join. A semi join would move below the dealing.
    tasks = task_count(stored)
    ids = never_broadcast(current_ids.select("record_id").repartition(tasks, "record_id").distinct())
    kept = scores.distinct_predictions(stored.repartition(tasks, "record_id"))
    return kept.join(ids, "record_id").select(
        RUN, "record_id", "fold", "predicted_class", scores.P, scores.Y)


def _key_breaches(facts: DataFrame, keys: list[str], ids: DataFrame, prefix: str) -> DataFrame:
    """One row: how many of the rows repeat their key (a key with a null counts as a repeat), and have an unknown record.

    Rows are dealt by record once; a task then counts its keys, and joins one row per record.
    """
    tasks = task_count(facts)
    per_key = facts.select(*keys).repartition(tasks, "record_id").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    whole = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    per_record = per_key.groupBy("record_id").agg(F.sum("n").alias("n"), F.count_if(whole).alias("keys"))
    known = never_broadcast(ids.repartition(tasks, "record_id"))
    return per_record.join(known, "record_id", "left").agg(
        F.coalesce(F.sum(F.col("n") - F.col("keys")), F.lit(0)).alias(f"{prefix}_repeated_key"),
        F.coalesce(F.sum(F.when(F.col("record_known").isNull(), F.col("n"))), F.lit(0)).alias(f"{prefix}_unknown_record"))


def constraint_violations(preds: DataFrame, attrs: DataFrame, runs: DataFrame,
                          current: DataFrame, sites: DataFrame) -> DataFrame:
    """Count of breaches per key, range and reference rule (zero counts included)."""
    run_dim = broadcast_if_small(runs.select(RUN, "cv_folds").withColumn("run_known", F.lit(1)))
    ids = current.select("record_id").withColumn("record_known", F.lit(1))
    pv = preds.join(run_dim, RUN, "left").agg(
        F.count_if(F.col("run_known").isNull()).alias("pred_unknown_run"),
        F.count_if((F.col(scores.P) < 0) | (F.col(scores.P) > 1)).alias("pred_bad_probability"),
        F.count_if(~F.col("predicted_class").isin(0, 1) | ~F.col(scores.Y).isin(0, 1)).alias("pred_bad_class"),
        F.count_if((F.col("fold") < 1) | (F.col("fold") > F.coalesce(F.col("cv_folds"), F.lit(10))))
        .alias("pred_bad_fold"))
    av = attrs.join(run_dim.select(RUN, "run_known"), RUN, "left").agg(
        F.count_if(F.col("run_known").isNull()).alias("attr_unknown_run"))
    pk = _key_breaches(preds, [RUN, "record_id"], ids, "pred")
    ak = _key_breaches(attrs, [RUN, "record_id", "feature_name"], ids, "attr")
    from heartscope.functions.parse import canonical_code
    site_dim = broadcast_if_small(sites.select(F.col("site_code").alias("site_key")).distinct())
    iv = (current.select(canonical_code("site_code").alias("site_key"))
          .join(site_dim, "site_key", "left_anti")
          .agg(F.count(F.lit(1)).alias("intake_unknown_site")))

    def long(df):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("rule"), F.col(c).cast("long").alias("violations")) for c in df.columns])))

    return reduce(DataFrame.unionByName, map(long, (pv, pk, av, ak, iv)))


def record_summary_view(clean: DataFrame, preds: DataFrame, runs: DataFrame) -> DataFrame:
    """Every cleaned record with the newest run's prediction (null when there is none)."""
    newest = newest_run(runs)
    base = clean.select("record_id", "age", "sex", "cp", "target_binary")
    if newest is None:
        return base.select("*", F.lit(None).cast("long").alias(RUN), F.lit(None).cast("string").alias("model_type"),
                           F.lit(None).cast("double").alias(scores.P), F.lit(None).cast("int").alias("predicted_class"))
    run_id, mtype = newest
    p = (scores.distinct_predictions(preds.filter(F.col(RUN) == F.lit(run_id)))
         .select("record_id", RUN, F.lit(mtype).alias("model_type"), scores.P, "predicted_class"))
    return base.join(p, "record_id", "left").select(
        "record_id", "age", "sex", "cp", "target_binary", RUN, "model_type", scores.P, "predicted_class")


def model_comparison_view(preds: DataFrame, runs: DataFrame) -> DataFrame:
    pooled = scores.cv_metrics_long(preds).filter(F.col("fold").isNull())
    dim = broadcast_if_small(runs.select(RUN, "model_type", "run_timestamp"))
    return pooled.join(dim, RUN).select(RUN, "model_type", "run_timestamp", "metric_name", "metric_value")


def _latest_ids(runs: DataFrame) -> DataFrame:
    return broadcast_if_small(latest_run_per_model(runs))


def best_model_choice(preds: DataFrame, runs: DataFrame) -> DataFrame:
    """Best model type by mean per-fold AUC (baseline included) and by pooled AUC (baseline excluded)."""
    latest = _latest_ids(runs)
    m = scores.cv_metrics_long(restrict_to_keys(preds, latest, RUN)) \
        .filter(F.col("metric_name") == "roc_auc").join(latest, RUN)
    fold_mean = (m.filter(F.col("fold").isNotNull()).groupBy("model_type", RUN)
                 .agg(F.avg("metric_value").alias("roc_auc")).withColumn("rule", F.lit("fold_mean")))
    pooled = (m.filter(F.col("fold").isNull() & (F.col("model_type") != config.BASELINE_MODEL))
              .select("model_type", RUN, F.col("metric_value").alias("roc_auc")).withColumn("rule", F.lit("pooled")))
    both = fold_mean.unionByName(pooled)
    pick = F.min_by(F.struct("model_type", RUN, "roc_auc"), F.struct(-F.col("roc_auc"), F.col("model_type")))
    return both.groupBy("rule").agg(pick.alias("r")).select(
        "rule", "r.model_type", F.col(f"r.{RUN}").alias(RUN), "r.roc_auc")


def model_leaderboard(preds: DataFrame, runs: DataFrame) -> DataFrame:
    latest = _latest_ids(runs)
    pooled = (scores.cv_metrics_long(restrict_to_keys(preds, latest, RUN))
              .filter(F.col("fold").isNull()))
    wide = (pooled.groupBy(RUN).pivot("metric_name", scores.METRIC_NAMES).agg(F.first("metric_value")))
    wide = latest.select("model_type", RUN).join(wide, RUN, "left")
    # One row per model type: the ranking window spans the bounded set of types.
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model_type").asc())
    return wide.select("model_type", RUN, F.row_number().over(w).alias("position"),
                       *[F.round(F.col(m), 3).alias(m) for m in scores.METRIC_NAMES])


def evaluate_latest_runs(preds: DataFrame, runs: DataFrame, threshold: float = config.DEFAULT_THRESHOLD):
    """Pooled metrics of the latest run per model type, with the best non-baseline type marked.

    Returns (metrics, roc points, pr points, confusion matrices) for those runs.
    """
    latest = _latest_ids(runs)
    p = scores.distinct_predictions(restrict_to_keys(preds, latest, RUN))
    counts = scores.score_counts(p, [RUN])
    m = scores.metrics_from_counts(counts, [RUN], threshold).join(latest.select("model_type", RUN), RUN)
    cand = m.filter((F.col("model_type") != config.BASELINE_MODEL) & F.col("roc_auc").isNotNull())
    best = cand.agg(F.min_by("model_type", F.struct(-F.col("roc_auc"), F.col("model_type"))).alias("b")).first()["b"]
    out = m.select("model_type", RUN, "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "brier_score",
                   (F.col("model_type") == F.lit(best)).alias("is_best") if best is not None
                   else F.lit(False).alias("is_best"))
    roc = scores.roc_curve(p)
    pr = scores.pr_curve(p)
    conf = scores.confusion_matrix(p, threshold)
    return out, roc, pr, conf


def model_card(preds: DataFrame, runs: DataFrame, attrs: DataFrame) -> DataFrame:
    """Fact sheet of the latest run of each model type: lineage, cohort, headline quality and top features."""
    from heartscope.functions.labels import display_name
    from heartscope.operators.attributions import global_importance

    latest = _latest_ids(runs).select(RUN)
    held = scores.distinct_predictions(restrict_to_keys(preds, latest, RUN))
    cohort = held.groupBy(RUN).agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col(scores.Y) == 1).alias("positives"))
    metrics = evaluate_latest_runs(preds, runs)[0]
    quality = metrics.select(RUN, *[F.round(F.round(m, 6), 3).alias(m) for m in ("roc_auc", "pr_auc", "brier_score")],
                             "is_best")
    leading = global_importance(restrict_to_keys(attrs, latest, RUN)).filter(F.col("rank_position") <= 3)
    top = leading.groupBy(RUN).agg(F.array_sort(F.collect_list(F.struct("rank_position", "feature_name"))).alias("top"))
    return (runs.join(latest, RUN, "left_semi").join(cohort, RUN, "left").join(quality, RUN, "left").join(top, RUN, "left")
            .select("model_type", display_name("model_type").alias("model_name"), RUN, "run_timestamp", "random_seed",
                    "cv_folds", "git_sha", "hyperparameters",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("records", "positives")],
                    "roc_auc", "pr_auc", "brier_score", F.coalesce("is_best", F.lit(False)).alias("is_selected"),
                    F.col("top.feature_name").alias("top_features")))
