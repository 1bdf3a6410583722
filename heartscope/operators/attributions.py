"""Operators over per-record feature attributions.

Attribution rows are (run, record, feature); copies of a key are counted once.
Per-record orderings (waterfall, drivers, explanation) are windows keyed by
(run, record), so each window partition holds one record's features.
Global importance is a map-side-combined aggregate per (run, feature).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heartscope import config
from heartscope.functions.labels import direction, outcome, predicted_class
from heartscope.operators import ranks, scores
from heartscope.operators.joins import broadcast_if_small, never_broadcast, restrict_to_keys

RUN = "model_run_id"
KEY = [RUN, "record_id", "feature_name"]
ATTR_COLUMNS = [RUN, "record_id", "feature_name", "feature_value", "shap_value"]


def distinct_attributions(attrs: DataFrame) -> DataFrame:
    return attrs.dropDuplicates(KEY).select(*ATTR_COLUMNS)


def global_importance(attrs: DataFrame) -> DataFrame:
    """Mean |attribution| per (run, feature), 6 decimals, ranked from 1 (ties to the feature name)."""
    g = (distinct_attributions(attrs).groupBy(RUN, "feature_name")
         .agg(F.round(F.avg(F.abs("shap_value")), 6).alias("mean_abs_shap")))
    w = Window.partitionBy(RUN).orderBy(F.col("mean_abs_shap").desc(), F.col("feature_name").asc())
    return g.select(RUN, "feature_name", "mean_abs_shap", F.row_number().over(w).alias("rank_position"))


def top_features(importance: DataFrame, k: int = 3) -> DataFrame:
    return (importance.filter(F.col("rank_position") <= k)
            .select(RUN, "rank_position", "feature_name", "mean_abs_shap"))


def latest_explained_runs(attrs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model type, the greatest (run_timestamp, id) among its runs present in the attributions."""
    explained = attrs.select(RUN).distinct()
    r = runs.select(RUN, "model_type", "run_timestamp").join(explained, RUN, "left_semi")
    best = F.max_by(F.col(RUN), F.struct("run_timestamp", RUN))
    return r.groupBy("model_type").agg(best.alias(RUN))


def rank_comparison(attrs: DataFrame, runs: DataFrame) -> DataFrame:
    latest = broadcast_if_small(latest_explained_runs(attrs, runs))
    imp = global_importance(restrict_to_keys(attrs, latest, RUN))
    return imp.join(latest, RUN).select("model_type", RUN, "feature_name", "rank_position")


def shap_summary_points(attrs: DataFrame) -> DataFrame:
    """Attribution beside the numeric value, or a 0-based code per level by first appearance."""
    a = distinct_attributions(attrs)
    imp = broadcast_if_small(global_importance(a).select(RUN, "feature_name", "rank_position"))
    value = F.col("feature_value")
    cat = a.filter(F.col("feature_name").isin(config.CATEGORICAL_FEATURES)
                   & value.isNotNull() & (value != ""))
    levels = cat.groupBy(RUN, "feature_name", "feature_value").agg(F.min("record_id").alias("first_id"))
    w = Window.partitionBy(RUN, "feature_name").orderBy("first_id")
    codes = broadcast_if_small(levels.select(RUN, "feature_name", "feature_value",
                                             (F.row_number().over(w) - 1).cast("double").alias("code")))
    numeric = F.when(F.col("feature_name").isin(config.NUMERIC_FEATURES), F.trim(value).try_cast("double"))
    return (a.join(imp, [RUN, "feature_name"])
            .join(codes, [RUN, "feature_name", "feature_value"], "left")
            .select(RUN, "record_id", "feature_name", "rank_position", "shap_value",
                    F.coalesce(numeric, F.col("code")).alias("feature_numeric")))


def _magnitude_order():
    return Window.partitionBy(RUN, "record_id").orderBy(F.abs("shap_value").desc(), F.col("feature_name").asc())


def shap_waterfall(attrs: DataFrame, max_steps: int = 10) -> DataFrame:
    """Largest contributions first; beyond ``max_steps`` features the tail merges into the last step."""
    w = _magnitude_order()
    ranked = distinct_attributions(attrs).select(
        RUN, "record_id", "feature_name", "shap_value",
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy(RUN, "record_id")).alias("m"))
    merged = (F.col("m") > max_steps) & (F.col("rn") >= max_steps)
    steps = (ranked.select(RUN, "record_id",
                           F.when(merged, max_steps).otherwise(F.col("rn")).alias("step"),
                           F.when(merged, "other features").otherwise(F.col("feature_name")).alias("label"),
                           "shap_value")
             .groupBy(RUN, "record_id", "step", "label").agg(F.sum("shap_value").alias("shap_value")))
    run = Window.partitionBy(RUN, "record_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(RUN, "record_id", "step", "label", "shap_value",
                        F.sum("shap_value").over(run).alias("cumulative"))


def top_drivers(attrs: DataFrame, k: int = 3) -> DataFrame:
    """Up to k risk-raising (largest first) and k risk-lowering (most negative first) features."""
    a = distinct_attributions(attrs).filter(F.col("shap_value") != 0).select(
        RUN, "record_id", "feature_name", "shap_value",
        F.when(F.col("shap_value") > 0, "up").otherwise("down").alias("direction"))
    key = F.when(F.col("direction") == "up", -F.col("shap_value")).otherwise(F.col("shap_value"))
    w = Window.partitionBy(RUN, "record_id", "direction").orderBy(key.asc(), F.col("feature_name").asc())
    return (a.select("*", F.row_number().over(w).alias("position")).filter(F.col("position") <= k)
            .select(RUN, "record_id", "direction", "position", "feature_name", "shap_value"))


def record_explanation(attrs: DataFrame, preds: DataFrame, runs: DataFrame, run_id: int, record_id: int,
                       threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """One record's attributions for one run, with prediction and outcome, largest first."""
    pick = (F.col(RUN) == F.lit(run_id)) & (F.col("record_id") == F.lit(record_id))
    a = distinct_attributions(attrs.filter(pick))
    p = scores.distinct_predictions(preds.filter(pick)).select(
        RUN, "record_id", scores.P,
        outcome(predicted_class(scores.P, threshold), F.col(scores.Y)).alias("outcome"))
    t = runs.filter(F.col(RUN) == F.lit(run_id)).select(RUN, "model_type")
    w = Window.partitionBy(RUN, "record_id").orderBy(F.abs("shap_value").desc(), F.col("feature_name").asc())
    return (a.join(p, [RUN, "record_id"]).join(t, RUN, "left")
            .select(RUN, "record_id", "model_type", scores.P, "outcome",
                    F.row_number().over(w).alias("position"), "feature_name", "feature_value", "shap_value",
                    direction("shap_value").alias("direction")))


def importance_export(attrs: DataFrame, runs: DataFrame) -> DataFrame:
    from heartscope.operators.runs import latest_run_per_model

    latest = broadcast_if_small(latest_run_per_model(runs).select("model_type", RUN))
    imp = global_importance(restrict_to_keys(attrs, latest, RUN))
    return imp.join(latest, RUN).select("model_type", RUN, "feature_name", "mean_abs_shap", "rank_position")


def attribution_export(attrs: DataFrame, preds: DataFrame, runs: DataFrame) -> DataFrame:
    from heartscope.operators.runs import latest_run_per_model

    latest = broadcast_if_small(latest_run_per_model(runs).select("model_type", RUN))
    a = distinct_attributions(restrict_to_keys(attrs, latest, RUN))
    p = scores.distinct_predictions(restrict_to_keys(preds, latest, RUN)).select(
        RUN, "record_id", scores.P, scores.Y)
    return (a.join(p, [RUN, "record_id"]).join(latest, RUN)
            .select("model_type", RUN, "record_id", "feature_name", "feature_value", "shap_value",
                    direction("shap_value").alias("direction"), scores.P, scores.Y))


def importance_summary_view(attrs: DataFrame, runs: DataFrame, model_type: str | None = None) -> DataFrame:
    """Global importance of the single newest run (optionally of one type); empty if never explained."""
    from heartscope.operators.runs import newest_run

    newest = newest_run(runs, model_type)
    if newest is None:
        return global_importance(attrs.limit(0)).select(
            RUN, F.lit(None).cast("string").alias("model_type"), "feature_name", "mean_abs_shap", "rank_position")
    run_id, mtype = newest
    imp = global_importance(attrs.filter(F.col(RUN) == F.lit(run_id)))
    return imp.select(RUN, F.lit(mtype).alias("model_type"), "feature_name", "mean_abs_shap", "rank_position")


def backfill_feature_values(attrs: DataFrame, card: DataFrame) -> DataFrame:
    """Null feature values filled from the record card; only null rows take part in the join."""
    a = distinct_attributions(attrs)
    has = a.filter(F.col("feature_value").isNotNull())
    gaps = (a.filter(F.col("feature_value").isNull()).drop("feature_value")
            .join(never_broadcast(card.select("record_id", "feature_name", F.col("value_text").alias("feature_value"))),
                  ["record_id", "feature_name"], "left"))
    return has.unionByName(gaps.select(*ATTR_COLUMNS))


def example_records(outcomes: DataFrame) -> DataFrame:
    """Most confident true positive and false negative per run (ties to the smaller record id)."""
    pick = F.max_by(F.struct("record_id", scores.P), F.struct(F.col(scores.P), -F.col("record_id")))
    return (outcomes.filter(F.col("outcome").isin("true_positive", "false_negative"))
            .groupBy(RUN, "outcome").agg(pick.alias("r"))
            .select(RUN, "outcome", "r.record_id", F.col(f"r.{scores.P}").alias(scores.P)))


def records_by_outcome(outcomes: DataFrame, run_id: int, outcome_filter: str | None = None) -> DataFrame:
    o = outcomes.filter(F.col(RUN) == F.lit(run_id))
    if outcome_filter is not None:
        o = o.filter(F.col("outcome") == outcome_filter)
    return o.select("record_id", "outcome").dropDuplicates(["record_id"])


def feature_effects(attrs: DataFrame) -> DataFrame:
    """What each value of a feature does to the predicted risk: the spread of its attributions in every run.

    ``attrs`` holds distinct attributions with their feature values, which compare as exact text.
    """
    keys = [RUN, "feature_name", "feature_value"]
    found = ranks.exact_quantiles(attrs, keys, "shap_value", [0.0, 0.25, 0.5, 0.75, 1.0])
    means = attrs.groupBy(*keys).agg(F.avg("shap_value").alias("mean_shap")).withColumnsRenamed({k: f"of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    return found.join(means, same).select(*keys, F.col("n").alias("records"), "mean_shap", *[
        F.col("quantiles")[i].alias(name) for i, name in enumerate(("min_shap", "q1", "median", "q3", "max_shap"))])
