"""Line-level checks of landed intake: validation with a quarantine reason,
delivery lag per site, and cheap distinct-record estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heartscope import config
from heartscope.functions.parse import is_missing_text, parse_number

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
LATE_DAYS = 30

# Rules in the order they are tested; the first broken rule is the reason.
RULES = ["no_exam_time", "missing_label", "bad_code", "out_of_range", "unparseable"]


def line_reason(df: DataFrame) -> F.Column:
    """First broken field rule of a line, null when the line is valid."""
    num = parse_number("num")
    bad_code = None
    for f, allowed in config.ALLOWED_CODES.items():
        c = parse_number(f).try_cast("long")
        cond = c.isNotNull() & ~c.isin(allowed)
        bad_code = cond if bad_code is None else bad_code | cond
    out_rng = None
    for f, (lo, hi) in config.CLINICAL_RANGES.items():
        x = parse_number(f)
        cond = (x < lo) | (x > hi)
        out_rng = cond if out_rng is None else out_rng | cond
    unparse = None
    for f in config.CLINICAL_FIELDS:
        if f in ("ca", "thal"):
            continue
        cond = ~is_missing_text(f) & parse_number(f).isNull()
        unparse = cond if unparse is None else unparse | cond
    return (F.when(F.col("exam_time").isNull(), "no_exam_time")
            .when(num.isNull(), "missing_label")
            .when(F.coalesce(bad_code, F.lit(False)), "bad_code")
            .when(F.coalesce(out_rng, F.lit(False)), "out_of_range")
            .when(F.coalesce(unparse, F.lit(False)), "unparseable"))


def validate_lines(landed: DataFrame) -> DataFrame:
    """Every landed line with its reason (null when valid)."""
    return landed.select("*", line_reason(landed).alias("reason"))


def lag_seconds() -> F.Column:
    """received_at - exam_time in whole seconds, truncated toward zero."""
    micros = F.unix_micros("received_at") - F.unix_micros("exam_time")
    return (micros / F.lit(1_000_000)).cast("long")


def late_arrival_report(landed: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Lines, late lines, maximum and median lag per site.

    Counts per hour of lag tell in which hours a site's middle lines lie; only
    those hours are then looked at by the second. No task holds a site's lags.
    """
    lag, n = F.col("lag"), F.col("n")
    lags = (landed.filter(F.col("exam_time").isNotNull()).groupBy("site_code", lag_seconds().alias("lag"))
            .agg(F.count(F.lit(1)).alias("n")).withColumn("hour", F.floor(lag / HOUR_SECONDS)))
    hours = lags.groupBy("site_code", "hour").agg(
        F.sum("n").alias("n"), F.sum(F.when(lag > late_days * DAY_SECONDS, n).otherwise(0)).alias("late"),
        F.max("lag").alias("longest"))
    site = Window.partitionBy("site_code")
    ranked = hours.withColumns({
        "before": F.sum("n").over(site.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)) - n,
        "total": F.sum("n").over(site)})
    # Ranks count from 0; an odd number of lines has one middle line, which counts as both.
    lower, upper = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = ranked.filter((F.col("before") <= upper) & (F.col("before") + n > lower)).select(
        F.col("site_code").alias("of"), F.col("hour").alias("at"), "before", lower.alias("lower"), upper.alias("upper"))
    by_lag = Window.partitionBy("site_code", "hour").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    upto = lags.join(middle, lags.site_code.eqNullSafe(middle.of) & (lags.hour == middle.at)).withColumn(
        "upto", F.col("before") + F.sum("n").over(by_lag))
    medians = upto.groupBy(F.col("site_code").alias("of")).agg(
        ((F.min(F.when(F.col("upto") > F.col("lower"), lag)) + F.min(F.when(F.col("upto") > F.col("upper"), lag))) / 2)
        .alias("median_lag_seconds"))
    totals = hours.groupBy("site_code").agg(F.sum("n").alias("lines"), F.sum("late").alias("late_lines"),
                                            F.max("longest").alias("max_lag_seconds"))
    return totals.join(medians, totals.site_code.eqNullSafe(medians.of)).drop("of")


def approx_distinct_records_by_site(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct record ids per canonical site."""
    from heartscope.functions.parse import canonical_code

    return (lines.select(canonical_code("site_code").alias("site_code"), "record_id")
            .groupBy("site_code").agg(F.approx_count_distinct("record_id", rsd).alias("records_approx")))


def data_dictionary(current: DataFrame) -> DataFrame:
    """One row per clinical field: its meaning for readers beside what the current records hold."""
    fields = F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f).alias("field_name"),
                 F.lit(config.FEATURE_LABELS.get(f, config.TARGET_LABEL)).alias("display_name"),
                 F.lit(config.FIELD_HELP[f]).alias("help_text"),
                 F.lit("target" if f == config.TARGET_FIELD else
                       "categorical" if f in config.CATEGORICAL_FEATURES else "numeric").alias("role"))
        for i, f in enumerate(config.CLINICAL_FIELDS, 1)]))
    values = current.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field_name"), is_missing_text(f).alias("missing"), parse_number(f).alias("value"))
        for f in config.CLINICAL_FIELDS])))
    # Equal values are counted first, so that the second step sees each distinct value once.
    distinct = values.groupBy("field_name", "missing", "value").agg(F.count(F.lit(1)).alias("n"))
    n, missing, value = F.col("n"), F.col("missing"), F.col("value")
    held = distinct.groupBy("field_name").agg(
        F.sum(F.when(missing, n).otherwise(0)).alias("missing_count"),
        F.sum(F.when(~missing & value.isNull(), n).otherwise(0)).alias("unreadable_count"),
        F.count("value").alias("distinct_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("missing_count", "unreadable_count", "distinct_values")]
    return current.sparkSession.range(1).select(fields).join(held, "field_name", "left").select(
        "position", "field_name", "display_name", "help_text", "role", *counts, "min_value", "max_value")
