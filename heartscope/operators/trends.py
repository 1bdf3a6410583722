"""How runs and deliveries change over time: metric drift, importance stability, quality trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heartscope.functions.parse import canonical_code

RUN = "model_run_id"
#: Metrics that are better when smaller.
LOSSES = ["brier_score"]


def fold_metric_drift(metrics: DataFrame) -> DataFrame:
    """Change of each pooled metric from one run of a model type to the next run that has it.

    ``metrics`` holds model_type, model_run_id, run_timestamp, metric_name and metric_value.
    """
    runs = Window.partitionBy("model_type", "metric_name").orderBy("run_timestamp", RUN)
    change = F.round(F.col("metric_value") - F.col("previous_value"), 6)
    worse = F.when(F.col("metric_name").isin(LOSSES), F.col("change") > 0).otherwise(F.col("change") < 0)
    return (metrics.withColumns({"previous_run_id": F.lag(RUN).over(runs), "previous_value": F.lag("metric_value").over(runs)})
            .filter("previous_run_id is not null").withColumn("change", change)
            .select("model_type", "metric_name", RUN, "run_timestamp", "metric_value", "previous_run_id", "previous_value",
                    "change", worse.alias("is_regression")))


def importance_stability(importance: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank correlation of feature importance between consecutive explained runs of a model type.

    Only features that both runs have count; with fewer than two the correlation is null.
    """
    explained = runs.select(RUN, "model_type", "run_timestamp").distinct().join(importance.select(RUN), RUN, "left_semi")
    order = Window.partitionBy("model_type").orderBy("run_timestamp", RUN)
    pairs = explained.withColumn("previous_run_id", F.lag(RUN).over(order)).filter("previous_run_id is not null").select(
        "model_type", RUN, "previous_run_id")
    now = pairs.join(importance.select(RUN, "feature_name", F.col("rank_position").alias("now")), RUN)
    before = importance.select(F.col(RUN).alias("previous_run_id"), "feature_name", F.col("rank_position").alias("before"))
    shared = now.join(before, ["previous_run_id", "feature_name"])
    in_pair = Window.partitionBy(RUN)
    apart = F.row_number().over(in_pair.orderBy("now")) - F.row_number().over(in_pair.orderBy("before"))
    summed = shared.withColumn("d2", (apart * apart).cast("double")).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("n"), F.sum("d2").alias("d2"))
    n = F.coalesce("n", F.lit(0))
    return pairs.join(summed, RUN, "left").select(
        "model_type", RUN, "previous_run_id", n.alias("features"),
        F.when(n >= 2, 1 - F.try_divide(6 * F.col("d2"), n * (n * n - 1))).alias("rank_correlation"))


def site_quality_trend(site_checks: DataFrame) -> DataFrame:
    """Failed checks per site, check type and batch, their change, and their slope over all the site's batches.

    A check that was written twice counts once, as it was written first. A batch without the site is no zero.
    """
    batch = ["site_code", "check_type", "run_timestamp"]
    once = (site_checks.withColumn("site_code", canonical_code("site_code")).groupBy(*batch, "column_name")
            .agg(F.min_by("passed", "site_check_id").alias("passed")))
    counts = once.groupBy(*batch).agg(F.count(F.lit(1)).alias("checks"), F.count_if(F.col("passed") == 0).alias("failed"))
    series = Window.partitionBy("site_code", "check_type")
    day = F.unix_micros(F.col("run_timestamp").cast("timestamp")) / 86_400e6
    slope = F.round(30 * F.regr_slope(F.col("failed").cast("double"), day).over(series), 6)
    return counts.select(*batch, "checks", "failed",
                         (F.col("failed") - F.lag("failed").over(series.orderBy("run_timestamp"))).alias("change"),
                         slope.alias("slope_30_days"))
