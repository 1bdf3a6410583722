"""Runnable queries over one folder of stored tables.

Every function takes ``(spark, data_dir)``, reads the tables of that folder
lazily and returns a DataFrame. Functions that stand for a job with side
effects (landing, cleaning, quality history, exports) also write their
tables under the session's output root (see :mod:`heartscope.session`).
Parameterised queries use the defaults a dashboard starts with.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from heartscope.operators import attributions as attr_ops
from heartscope.operators import clean as clean_ops
from heartscope.operators import comparison, confidence, encodings, hindsight, history, intake_checks, profile, quality
from heartscope.operators import runs as run_ops
from heartscope.operators import scores, trends
from heartscope.session import cut_lineage, table_path
from heartscope.sources import intake, sinks
from heartscope.sources.tables import Tables, table_file


def _tables(spark, data_dir) -> Tables:
    return Tables(spark, data_dir)


def _current(spark, data_dir) -> DataFrame:
    return intake.current_records(_tables(spark, data_dir).intake_lines)


def _clean(spark, data_dir, *columns: str) -> DataFrame:
    """The cleaned cohort: all its columns, or the record id and the named ones.

    Current records are the latest versions of delivered lines, so every column
    carried here is shuffled once; queries name what they need.
    """
    lines = _tables(spark, data_dir).intake_lines
    wanted = list(columns) or clean_ops.CLEAN_COLUMNS[1:]
    fills = None
    if clean_ops.FILLED.intersection(wanted):
        fills = clean_ops.fill_values(intake.current_records(lines, ["record_id", "ca", "thal"]))
    current = intake.current_records(lines, clean_ops.source_fields(wanted))
    return clean_ops.clean_records(current, fills, columns=wanted)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# ---------------------------------------------------------------- intake

def ingest_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land delivered lines once per (source_file, line_no) and read them back."""
    return intake.ingest(spark, table_file(data_dir, "intake_lines"), table_path(spark, data_dir, "intake_landed"))


def land_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land delivered lines as a typed raw table, keeping every text that its type cannot give back."""
    from heartscope.sources import typed

    return typed.land(_tables(spark, data_dir).intake_lines, table_path(spark, data_dir, "typed_records"))


def current_intake_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delivered lines into the stored current-record table."""
    lines = intake.read_intake(spark, table_file(data_dir, "intake_lines"))
    return intake.refresh_current(spark, lines, table_path(spark, data_dir, "current_intake"),
                                  table_path(spark, data_dir, "_checkpoints"))


def validate_intake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason per landed line; valid lines go to the accepted table, the rest to the quarantine."""
    landed = intake.landed_lines(_tables(spark, data_dir).intake_lines)
    checked = intake_checks.validate_lines(landed)
    sinks.replace_table(checked.filter(F.col("reason").isNull()).drop("reason"),
                        table_path(spark, data_dir, "intake_accepted"))
    sinks.replace_table(checked.filter(F.col("reason").isNotNull()),
                        table_path(spark, data_dir, "intake_quarantine"))
    return checked.select("source_file", "line_no", "record_id", "reason")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lag per site: lines, lines received more than 30 days after the exam, maximum and median lag."""
    return intake_checks.late_arrival_report(intake.landed_lines(_tables(spark, data_dir).intake_lines))


def approx_distinct_records_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct records each site delivered, cheap over the whole history."""
    return intake_checks.approx_distinct_records_by_site(_tables(spark, data_dir).intake_lines)


# ---------------------------------------------------------------- cleaning

def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned cohort table and check its read-back row count."""
    current = _current(spark, data_dir)
    expected = current.count()
    return sinks.replace_table(clean_ops.clean_records(current), table_path(spark, data_dir, "clean_records"),
                               expected_rows=expected).select(*clean_ops.CLEAN_COLUMNS)


def band_age(spark, data_dir):
    """Right-closed age band of every cleaned record."""
    return clean_ops.band_age(_clean(spark, data_dir, "age"))


def cohort_export(spark, data_dir):
    """The cleaned cohort with label text and age band, as exported for reporting."""
    return clean_ops.cohort_export(_clean(spark, data_dir))


def imputation_audit(spark, data_dir):
    """Every cleaned record whose vessel count or thal value was filled, one row per filled column."""
    return clean_ops.imputation_audit(_clean(spark, data_dir, "ca_was_imputed", "thal_was_imputed"))


# ---------------------------------------------------------------- quality

def _expected_rows(spark, data_dir) -> int:
    """Expected current records: one per delivered record id."""
    return _tables(spark, data_dir).intake_lines.select("record_id").distinct().count()


def _checks(spark, data_dir, types=None, expected_rows=None) -> DataFrame:
    if expected_rows is None and (types is None or "row_count" in types):
        expected_rows = _expected_rows(spark, data_dir)
    return quality.check_rows(_current(spark, data_dir), expected_rows=expected_rows, types=types)


def dq_row_count(spark, data_dir, expected_rows: int | None = None):
    """Row-count check: current records against the number announced by the sites.

    Without an announced number, one per delivered record id is expected.
    """
    return quality.select_checks(_checks(spark, data_dir, ["row_count"], expected_rows), "row_count")


def dq_duplicate_rows(spark, data_dir):
    """Records repeating another record's clinical text under a different id."""
    return quality.select_checks(_checks(spark, data_dir, ["duplicate_rows"]), "duplicate_rows")


def dq_missing_count(spark, data_dir):
    """Missing values (null, empty or '?') per clinical field."""
    return quality.select_checks(_checks(spark, data_dir, ["missing_count"]), "missing_count")


def dq_unexpected_category(spark, data_dir):
    """Distinct truncated codes outside each coded field's allowed set."""
    return quality.select_checks(_checks(spark, data_dir, ["unexpected_category"]), "unexpected_category")


def dq_unexpected_value(spark, data_dir):
    """Records whose vessel count or thal text is not an allowed exact string."""
    return quality.select_checks(_checks(spark, data_dir, ["unexpected_value"]), "unexpected_value")


def dq_out_of_range(spark, data_dir):
    """Records with measurements outside plausible clinical ranges."""
    return quality.select_checks(_checks(spark, data_dir, ["out_of_range"]), "out_of_range")


def dq_outlier_iqr(spark, data_dir):
    """Values outside Tukey fences per continuous measurement (informational)."""
    return quality.select_checks(_checks(spark, data_dir, ["outlier_iqr"]), "outlier_iqr")


def _history_path(spark, data_dir) -> str:
    return table_path(spark, data_dir, "dq_history")


def _seed_history(spark, data_dir) -> str:
    """The quality history: the stored check batches, with those delivered since the last call added."""
    path, delivered = _history_path(spark, data_dir), _tables(spark, data_dir).dq_checks
    if not sinks.table_exists(spark, path):
        sinks.replace_table(delivered, path)
        return path
    new = delivered.join(spark.read.parquet(path).select("check_id", "run_timestamp"), ["check_id", "run_timestamp"],
                         "left_anti")
    if not new.isEmpty():
        sinks.append_table(new.select(*delivered.columns), path)
    return path


def dq_suite(spark, data_dir, expected_rows: int | None = None):
    """All 35 checks as one batch, appended to the quality history; ``expected_rows`` as in :func:`dq_row_count`."""
    from heartscope.plans import jobs

    # Computed once, for the history and for the caller.
    batch = cut_lineage(quality.stamp_batch(_checks(spark, data_dir, expected_rows=expected_rows), _now()))
    jobs.append_check_batch(spark, batch, _seed_history(spark, data_dir))
    return batch


def dq_suite_by_site(spark, data_dir):
    """The quality checks computed separately for every delivering site."""
    return quality.check_rows(_current(spark, data_dir), group=["site_code"], per_group_row_count=True)


def dq_latest_batch(spark, data_dir):
    """Checks of the newest stored batch, one per check (copies of a batch written twice dropped)."""
    return quality.latest_batch(_tables(spark, data_dir).dq_checks)


def dq_summary(spark, data_dir):
    """Checks, passes and failures per check type of the newest batch, with a total row."""
    return quality.summary(quality.latest_batch(_tables(spark, data_dir).dq_checks))


def dq_report_rows(spark, data_dir):
    """Report line per check of the newest batch: heading, result text, status and action."""
    batch = quality.latest_batch(_tables(spark, data_dir).dq_checks)
    return quality.report_rows(batch, clean_ops.imputation_audit(_clean(spark, data_dir, "ca_was_imputed", "thal_was_imputed")))


def dq_report(spark, data_dir):
    """Summary of the newest batch; writes its report lines and the imputation audit."""
    from heartscope.plans import jobs

    return jobs.dq_report(_tables(spark, data_dir).dq_checks, _clean(spark, data_dir, "ca_was_imputed", "thal_was_imputed"),
                          table_path(spark, data_dir, "dq_report"))


def dq_clean_run(spark, data_dir, expected_rows: int | None = None):
    """Check current records, append the batch to the quality history, rebuild the cleaned table.

    ``expected_rows`` is that of :func:`dq_row_count`.
    """
    from heartscope.plans import jobs

    if expected_rows is None:
        expected_rows = _expected_rows(spark, data_dir)
    clean, summary = jobs.dq_clean_run(
        spark, _current(spark, data_dir), expected_rows, _now(),
        _seed_history(spark, data_dir), table_path(spark, data_dir, "clean_records"))
    sinks.replace_table(summary, table_path(spark, data_dir, "clean_summary"))
    return clean


def clean_summary(spark, data_dir):
    """One-row summary of a cleaning run: checks written and failed, cohort rows, positives, imputed counts."""
    from heartscope.plans import jobs

    return jobs.clean_summary(spark, _checks(spark, data_dir), _clean(
        spark, data_dir, "target_binary", "ca_was_imputed", "thal_was_imputed"))


# ---------------------------------------------------------------- evaluation

def _preds(spark, data_dir):
    return _tables(spark, data_dir).predictions


def prediction_outcome(spark, data_dir):
    """Every stored prediction classified at 0.5 and labelled true/false positive/negative."""
    return scores.prediction_outcome(_preds(spark, data_dir))


def confusion_matrix(spark, data_dir):
    """True and false positives and negatives of every run at 0.5."""
    return scores.confusion_matrix(_preds(spark, data_dir))


def classification_metrics(spark, data_dir):
    """Accuracy, precision, recall and F1 of every run at 0.5."""
    return scores.classification_metrics(_preds(spark, data_dir))


def roc_auc(spark, data_dir):
    """Area under the ROC curve of every run with both classes (ties count half)."""
    return scores.roc_auc(_preds(spark, data_dir))


def average_precision(spark, data_dir):
    """Average precision of every run with positives."""
    return scores.average_precision(_preds(spark, data_dir))


def brier_score(spark, data_dir):
    """Mean squared probability error of every run, ranked best first."""
    return scores.brier_score(_preds(spark, data_dir))


def cv_metrics_long(spark, data_dir):
    """Seven metrics per fold and pooled per run, six decimals, long form."""
    return scores.cv_metrics_long(_preds(spark, data_dir))


def roc_curve(spark, data_dir):
    """ROC points of every run, collinear interior points dropped."""
    return scores.roc_curve(_preds(spark, data_dir))


def pr_curve(spark, data_dir):
    """Precision-recall points of every run, from (0, 1), with the prevalence baseline."""
    return scores.pr_curve(_preds(spark, data_dir))


def curve_area(spark, data_dir):
    """Trapezoid areas under every run's ROC and precision-recall curves."""
    p = scores.distinct_predictions(_preds(spark, data_dir))
    return scores.curve_area(scores.roc_curve(p), scores.pr_curve(p))


def calibration_curve(spark, data_dir):
    """Ten-quantile reliability table of every non-baseline run."""
    t = _tables(spark, data_dir)
    return scores.calibration_curve(t.predictions, t.model_runs)


def threshold_sweep(spark, data_dir):
    """Counts and rates of every run at thresholds 0.05 to 0.95."""
    return scores.threshold_sweep(_preds(spark, data_dir))


def sweep_long(spark, data_dir):
    """Precision, recall and F1 of the sweep in long form."""
    return scores.sweep_long(scores.threshold_sweep(_preds(spark, data_dir)))


def cv_stability(spark, data_dir):
    """Box statistics of every run's per-fold metrics."""
    return profile.cv_stability(scores.cv_metrics_long(_preds(spark, data_dir)))


def approx_roc_auc(spark, data_dir):
    """AUC from scores binned to 100,000 bins, for monitoring many runs cheaply."""
    return scores.approx_roc_auc(_preds(spark, data_dir))


def isotonic_calibration_map(spark, data_dir):
    """Monotone map from each run's scores to observed outcome rates."""
    from heartscope.operators import isotonic

    return isotonic.calibration_map(_preds(spark, data_dir))


def example_records(spark, data_dir):
    """Most confident true positive and false negative of every run."""
    return attr_ops.example_records(scores.prediction_outcome(_preds(spark, data_dir)))


def records_by_outcome(spark, data_dir):
    """Records of the latest logistic-regression run (all outcomes)."""
    t = _tables(spark, data_dir)
    latest = run_ops.newest_run(t.model_runs, "logistic_regression") or run_ops.newest_run(t.model_runs)
    run_id = latest[0] if latest else -1
    return attr_ops.records_by_outcome(scores.prediction_outcome(t.predictions), run_id, None)


def subgroup_metrics(spark, data_dir):
    """AUC and recall per model type within sex, age-band and chest-pain subgroups."""
    from heartscope.functions.labels import age_band

    t = _tables(spark, data_dir)
    p = run_ops.latest_predictions(t.predictions, t.model_runs)
    c = _clean(spark, data_dir, "sex", "cp", "age").select("record_id", "sex", "cp", age_band("age").alias("age_band"))
    j = p.join(c, "record_id", "left")
    dims = F.array(*[F.struct(F.lit(d).alias("subgroup_type"), F.col(d).alias("subgroup"))
                     for d in ["sex", "age_band", "cp"]])
    long = j.select("model_type", scores.P, scores.Y, F.inline(dims)).filter(F.col("subgroup").isNotNull())
    return scores.subgroup_metrics(long, ["model_type", "subgroup_type", "subgroup"])


def subgroup_metrics_by_site(spark, data_dir):
    """AUC and recall of the latest runs at each delivering site."""
    t = _tables(spark, data_dir)
    p = run_ops.latest_predictions(t.predictions, t.model_runs)
    sites = intake.current_records(t.intake_lines, ["record_id", "site_code"])
    j = p.join(sites, "record_id", "left").filter(F.col("site_code").isNotNull())
    return scores.subgroup_metrics(j, ["model_type", "site_code"])


# ---------------------------------------------------------------- runs and views

def latest_run_per_model(spark, data_dir):
    """Newest run of each model type."""
    return run_ops.latest_run_per_model(_tables(spark, data_dir).model_runs)


def run_predictions(spark, data_dir):
    """Predictions of the latest run of each model type, with the model type."""
    t = _tables(spark, data_dir)
    return run_ops.run_predictions(t.predictions, t.model_runs)


def best_model_choice(spark, data_dir):
    """Best model type by mean per-fold AUC and by pooled AUC."""
    t = _tables(spark, data_dir)
    return run_ops.best_model_choice(t.predictions, t.model_runs)


def model_leaderboard(spark, data_dir):
    """Pooled metrics of the latest run per model type, best AUC first."""
    t = _tables(spark, data_dir)
    return run_ops.model_leaderboard(t.predictions, t.model_runs)


def evaluate_latest_runs(spark, data_dir):
    """Pooled metrics of the latest runs with the best type marked; writes curves and confusion counts."""
    from heartscope.plans import jobs

    t = _tables(spark, data_dir)
    return jobs.evaluate_latest_runs(t.predictions, t.model_runs, table_path(spark, data_dir, "evaluation"))


def model_comparison_view(spark, data_dir):
    """Pooled metrics of every run in the registry."""
    t = _tables(spark, data_dir)
    return run_ops.model_comparison_view(t.predictions, t.model_runs)


def record_summary_view(spark, data_dir):
    """Every cleaned record with the newest run's prediction, if any."""
    t = _tables(spark, data_dir)
    return run_ops.record_summary_view(_clean(spark, data_dir, "age", "sex", "cp", "target_binary"), t.predictions, t.model_runs)


def predictions_enriched(spark, data_dir):
    """Latest runs' predictions with record attributes, label text and outcome."""
    from heartscope.plans import jobs

    t = _tables(spark, data_dir)
    return jobs.predictions_enriched(t.predictions, t.model_runs, _clean(spark, data_dir, "age", "sex", "cp"))


def cascade_prune(spark, data_dir):
    """Predictions whose run and record still exist."""
    t = _tables(spark, data_dir)
    return run_ops.cascade_prune(t.predictions, t.model_runs, intake.current_ids(t.intake_lines))


def constraint_violations(spark, data_dir):
    """Breaches of key, range and reference rules of the stored tables, per rule."""
    t = _tables(spark, data_dir)
    return run_ops.constraint_violations(t.predictions, t.attributions, t.model_runs,
                                         intake.current_records(t.intake_lines, ["record_id", "site_code"]),
                                         t.screening_sites)


# ---------------------------------------------------------------- attributions

def _attrs(spark, data_dir):
    return _tables(spark, data_dir).attributions


def global_importance(spark, data_dir):
    """Mean absolute attribution per feature and rank for every explained run."""
    return attr_ops.global_importance(_attrs(spark, data_dir))


def top_features(spark, data_dir):
    """The three most important features of every explained run."""
    return attr_ops.top_features(attr_ops.global_importance(_attrs(spark, data_dir)), 3)


def rank_comparison(spark, data_dir):
    """Feature ranks under the latest explained run of every model type."""
    t = _tables(spark, data_dir)
    return attr_ops.rank_comparison(t.attributions, t.model_runs)


def shap_summary_points(spark, data_dir):
    """Attributions beside numeric or coded feature values, for summary plots."""
    return attr_ops.shap_summary_points(_attrs(spark, data_dir))


def shap_waterfall(spark, data_dir):
    """Waterfall steps of every explained record, the tail merged into one step."""
    return attr_ops.shap_waterfall(_attrs(spark, data_dir))


def top_drivers(spark, data_dir):
    """Three strongest risk-raising and risk-lowering features of every explained record."""
    return attr_ops.top_drivers(_attrs(spark, data_dir))


def record_explanation(spark, data_dir):
    """Explanation of the smallest record id of the newest explained run."""
    t = _tables(spark, data_dir)
    explained = t.model_runs.join(t.attributions.select("model_run_id").distinct(), "model_run_id", "left_semi")
    newest = run_ops.newest_run(explained)
    if newest is None:
        return attr_ops.record_explanation(t.attributions, t.predictions, t.model_runs, -1, -1)
    rec = t.attributions.filter(F.col("model_run_id") == newest[0]).agg(F.min("record_id")).first()[0]
    return attr_ops.record_explanation(t.attributions, t.predictions, t.model_runs, newest[0], rec)


def importance_export(spark, data_dir):
    """Global importance of the latest runs with their model type."""
    t = _tables(spark, data_dir)
    return attr_ops.importance_export(t.attributions, t.model_runs)


def attribution_export(spark, data_dir):
    """Attributions of the latest runs joined to their predictions, with direction."""
    t = _tables(spark, data_dir)
    return attr_ops.attribution_export(t.attributions, t.predictions, t.model_runs)


def importance_summary_view(spark, data_dir):
    """Global importance of the newest run in the registry (empty if not explained)."""
    t = _tables(spark, data_dir)
    return attr_ops.importance_summary_view(t.attributions, t.model_runs)


# ---------------------------------------------------------------- profiling

def class_distribution(spark, data_dir):
    """Records and share per label class."""
    return profile.class_distribution(_clean(spark, data_dir, "target_binary"))


def category_crosstab(spark, data_dir):
    """Records per categorical level and label class, zeros included."""
    return profile.category_crosstab(_clean(spark, data_dir, *profile.CROSSTAB_FEATURES, "target_binary"))


def prevalence_by_age_band(spark, data_dir):
    """Prevalence per age band and the riskiest band."""
    return profile.prevalence_by_age_band(_clean(spark, data_dir, "age", "target_binary"))


def prevalence_by_site_rollup(spark, data_dir):
    """Records, positives and prevalence by site and age band with subtotals."""
    return profile.prevalence_by_site_rollup(_clean(spark, data_dir, "site_code", "age", "target_binary"))


def correlation_matrix(spark, data_dir):
    """Pearson correlations of numeric features and the label, every ordered pair."""
    return profile.correlation_matrix(_clean(spark, data_dir, *profile.CORRELATION_VARIABLES))


def kde_by_age_sex(spark, data_dir):
    """Age density curves per sex and class, with group sizes."""
    return profile.kde_by_age_sex(_clean(spark, data_dir, "age", "sex", "target_binary"))


def filter_domains(spark, data_dir):
    """Value domains of the cohort and model filters."""
    return profile.filter_domains(_clean(spark, data_dir, "age", "sex", "cp"), _tables(spark, data_dir).model_runs)


def key_insights(spark, data_dir):
    """One-row program headline: best model, top linear factors, prevalence by sex, riskiest band."""
    from heartscope.plans import jobs

    t = _tables(spark, data_dir)
    return jobs.key_insights(t.predictions, t.model_runs, t.attributions, _clean(
        spark, data_dir, "sex", "age", "target_binary", "ca_was_imputed", "thal_was_imputed"))


# ---------------------------------------------------------------- models


# ---------------------------------------------------------------- streams

def stream_intake_upsert(spark, data_dir):
    """Drain the delivered lines through the streaming upsert; the current table when caught up."""
    from heartscope.streaming import intake as stream_intake

    out = table_path(spark, data_dir, "stream_intake")
    return stream_intake.run_intake_upsert(spark, table_file(data_dir, "intake_lines"), out,
                                           out + "/_checkpoint")


def stream_daily_site_counts(spark, data_dir):
    """Stream the delivered lines into per-site daily counts, quarantining late lines."""
    from heartscope.streaming import intake as stream_intake

    out = table_path(spark, data_dir, "stream_daily_counts")
    return stream_intake.run_daily_site_counts(spark, table_file(data_dir, "intake_lines"), out,
                                               out + "/_checkpoint")


def stream_prediction_monitor(spark, data_dir):
    """Stream prediction exports into running confusion counts and Brier scores per run."""
    from heartscope.streaming import predictions as stream_preds

    out = table_path(spark, data_dir, "prediction_scores")
    return stream_preds.run_prediction_monitor(spark, table_file(data_dir, "predictions"), out,
                                               out + "/_checkpoint")


# ---------------------------------------------------------------- exports

def export_dashboard_bundle(spark, data_dir):
    """Write the eight reporting datasets for the latest runs; row count per dataset."""
    from heartscope.plans import jobs

    t = _tables(spark, data_dir)
    return jobs.export_dashboard_bundle(spark, t.predictions, t.model_runs, t.attributions,
                                        _clean(spark, data_dir), table_path(spark, data_dir, "dashboard"))


def load_dashboard_bundle(spark, data_dir):
    """Write the reporting datasets, load them back from their text files and profile every column."""
    from functools import reduce

    from heartscope.plans import jobs

    export_dashboard_bundle(spark, data_dir)
    loaded = jobs.load_dashboard_bundle(spark, table_path(spark, data_dir, "dashboard"))
    return reduce(DataFrame.unionByName, [jobs.profile_columns(name, df) for name, df in loaded.items()])


def end_to_end_refresh(spark, data_dir):
    """Run or resume the refresh of the delivered lines from landed lines to the reporting datasets."""
    from heartscope.plans import refresh

    return refresh.refresh(spark, data_dir, table_path(spark, data_dir, "refresh"))


# ---------------------------------------------------------------- training and explanation


def run_lineage_audit(spark, data_dir):
    """Runs whose stored predictions, metrics or attributions are missing or come from another run's records."""
    from heartscope.operators import lineage

    t = _tables(spark, data_dir)
    return lineage.run_lineage_audit(t.model_runs, t.run_records, {
        "predictions": t.predictions, "metrics": t.record_losses, "attributions": t.attributions})


def record_history(spark, data_dir):
    """Every version of each screening record, with its period of validity and the fields that changed."""
    return history.record_history(intake.landed_lines(_tables(spark, data_dir).intake_lines))


def extract_type_drift(spark, data_dir):
    """Type of each clinical field in a site's extracts, and since when it departs from the declared one."""
    return history.extract_type_drift(intake.landed_lines(_tables(spark, data_dir).intake_lines))


def duplicate_leakage(spark, data_dir):
    """Each run's quality with and without predictions whose record's twin was in the training folds."""
    return hindsight.duplicate_leakage(_preds(spark, data_dir), _current(spark, data_dir))


def restated_run_metrics(spark, data_dir):
    """Each run's quality by the labels it was trained with and by today's."""
    return hindsight.restated_run_metrics(_preds(spark, data_dir), _clean(spark, data_dir, "target_binary"))


# ---------------------------------------------------------------- labelled views

def risk_band_distribution(spark, data_dir):
    """Held-out predictions of every run per gauge band, with the observed prevalence in each band."""
    from heartscope.functions.labels import risk_band

    p = scores.distinct_predictions(_preds(spark, data_dir))
    g = p.groupBy("model_run_id", risk_band(scores.P).alias("risk_band")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(scores.Y) == 1).alias("positives"),
        F.avg(scores.P).alias("mean_probability"))
    return g.select("model_run_id", "risk_band", "n", "positives",
                    (F.col("positives") / F.col("n")).alias("prevalence"), "mean_probability")


# ---------------------------------------------------------------- trends

def fold_metric_drift(spark, data_dir):
    """Change of each pooled metric between consecutive runs of a model type."""
    return trends.fold_metric_drift(model_comparison_view(spark, data_dir))


def importance_stability(spark, data_dir):
    """Rank correlation of feature importance between consecutive explained runs of a model type."""
    t = _tables(spark, data_dir)
    return trends.importance_stability(global_importance(spark, data_dir), t.model_runs)


def site_quality_trend(spark, data_dir):
    """Failed checks per site and check type across the stored batches, with their slope."""
    return trends.site_quality_trend(_tables(spark, data_dir).site_checks)


# ---------------------------------------------------------------- fact sheets and comparisons


def model_card(spark, data_dir):
    """Fact sheet of the latest run of each model type."""
    t = _tables(spark, data_dir)
    return run_ops.model_card(t.predictions, t.model_runs, t.attributions)


def threshold_for_recall(spark, data_dir):
    """Highest threshold at which each latest model still finds 85 % of the positives."""
    t = _tables(spark, data_dir)
    return comparison.threshold_for_recall(t.predictions, t.model_runs)


def model_auc_comparison(spark, data_dir):
    """AUC difference of each pair of latest models on their shared records."""
    t = _tables(spark, data_dir)
    return comparison.model_auc_comparison(t.predictions, t.model_runs)


def metric_confidence(spark, data_dir):
    """Headline metrics of the latest models with 95 % bootstrap intervals."""
    t = _tables(spark, data_dir)
    return confidence.metric_confidence(t.predictions, t.model_runs)


def attribution_layout_audit(spark, data_dir):
    """Stored attributions against the encoding that their run used."""
    t = _tables(spark, data_dir)
    return encodings.attribution_layout_audit(t.attributions, t.model_slots)
