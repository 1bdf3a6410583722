"""Cohort profiling: class balance, cross-tabs, prevalence, correlations,
box statistics, histograms and kernel densities.

Group statistics are map-side-combined aggregates. Where a second pass needs
a group's statistics (whiskers, bins, density grids), the statistics table
has one row per (feature, class) and is broadcast.
Densities are computed from moments of the values in narrow boxes, so grid
points meet boxes and not values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heartscope import config
from heartscope.functions.labels import age_band
from heartscope.operators.joins import broadcast_if_small

T = "target_binary"


def labelled(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col(T).isNotNull())


def class_distribution(clean: DataFrame) -> DataFrame:
    counts = labelled(clean).groupBy(T).agg(F.count(F.lit(1)).alias("n"))
    # At most two rows (one per class), so the total window is tiny.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(T, "n", (100.0 * F.col("n") / total).alias("pct"))


def cohort_selection(sexes: list[str], chest_pain: list[str], age_lo, age_hi) -> F.Column:
    """Selection predicate: sex in sexes, cp in chest_pain, age in [age_lo, age_hi]; an empty pick matches nothing."""
    if not sexes or not chest_pain:
        return F.lit(False)
    return (F.col("sex").isin(list(sexes)) & F.col("cp").isin(list(chest_pain))
            & F.col("age").between(age_lo, age_hi))


def cohort_filter(clean: DataFrame, sexes, chest_pain, age_lo, age_hi) -> DataFrame:
    return clean.filter(F.coalesce(cohort_selection(sexes, chest_pain, age_lo, age_hi), F.lit(False)))


def cohort_kpis(clean: DataFrame, sexes, chest_pain, age_lo, age_hi) -> DataFrame:
    """Headline figures of a selection in one pass over the cohort."""
    sel = F.coalesce(cohort_selection(sexes, chest_pain, age_lo, age_hi), F.lit(False))
    def med(c):
        return F.median(F.when(sel, F.col(c))).try_cast("int")

    out = clean.agg(
        F.count_if(sel).alias("filtered"), F.count(F.lit(1)).alias("total"),
        F.count_if(sel & (F.col(T) == 1)).alias("positives"),
        F.count_if(sel & F.col(T).isNotNull()).alias("labelled"),
        med("age").alias("median_age"), med("chol").alias("median_chol"), med("thalach").alias("median_thalach"))
    return out.select("filtered", "total", "positives",
                      F.when(F.col("labelled") > 0, F.col("positives") / F.col("labelled")).alias("prevalence"),
                      "median_age", "median_chol", "median_thalach")


CROSSTAB_FEATURES = ["sex", "cp", "restecg", "slope", "thal", "fbs", "exang"]


def category_crosstab(clean: DataFrame, features: list[str] | None = None) -> DataFrame:
    """(feature, level, class) counts for every observed level, zero counts included."""
    features = features or CROSSTAB_FEATURES
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level"))
                      for f in features])
    long = labelled(clean).select(T, F.inline(pairs)).filter(F.col("level").isNotNull())
    wide = long.groupBy("feature", "level").agg(
        F.count_if(F.col(T) == 0).alias("n0"), F.count_if(F.col(T) == 1).alias("n1"))
    both = F.array(F.struct(F.lit(0).alias(T), F.col("n0").alias("n")),
                   F.struct(F.lit(1).alias(T), F.col("n1").alias("n")))
    return wide.select("feature", "level", F.inline(both))


def prevalence_by_age_band(clean: DataFrame) -> DataFrame:
    banded = clean.select(age_band("age").alias("age_band"), T).filter(
        F.col("age_band").isNotNull() & F.col(T).isNotNull())
    g = banded.groupBy("age_band").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(T) == 1).alias("positives"))
    g = g.withColumn("prevalence", F.col("positives") / F.col("n"))
    # One row per band (five bands), so the ranking window is tiny.
    w = Window.orderBy(F.col("prevalence").desc(), F.col("age_band").asc())
    return g.select("age_band", "n", "positives", "prevalence", (F.row_number().over(w) == 1).alias("is_highest"))


def prevalence_by_site_rollup(clean_with_site: DataFrame) -> DataFrame:
    """Rollup of (site, band) with site subtotals and a grand total; a null band is its own group."""
    d = labelled(clean_with_site).select("site_code", age_band("age").alias("age_band"), T)
    g = d.rollup("site_code", "age_band").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(T) == 1).alias("positives"),
        F.grouping("site_code").alias("gs"), F.grouping("age_band").alias("gb"))
    return g.select("site_code", "age_band", (F.col("gs") == 1).alias("is_total_site"),
                    (F.col("gb") == 1).alias("is_total_band"), "n", "positives",
                    (F.col("positives") / F.col("n")).alias("prevalence"))


CORRELATION_VARIABLES = ["age", "trestbps", "chol", "thalach", "oldpeak", "ca", "fbs", "exang", "target_binary"]


def correlation_matrix(clean: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null.

    One pass over the records sums up all pairs side by side; a pair without spread in either variable has no value.
    """
    v = variables or CORRELATION_VARIABLES
    numbers = clean.select(*[F.col(c).cast("double").alias(c) for c in v])
    sums = []
    for i, a in enumerate(v):
        sums.append(F.var_pop(a).alias(f"{a}/{a}"))
        for b in v[i + 1:]:
            # The three sums skip records where either value is null.
            sums.append(F.struct(F.regr_sxy(b, a).alias("xy"), F.regr_sxx(b, a).alias("xx"),
                                 F.regr_syy(b, a).alias("yy")).alias(f"{a}/{b}"))

    def value(i: int, j: int) -> F.Column:
        pair = F.col(f"`{v[min(i, j)]}/{v[max(i, j)]}`")
        if i == j:
            return F.when(pair > 0, F.lit(1.0))
        return F.when((pair["xx"] > 0) & (pair["yy"] > 0), pair["xy"] / F.sqrt(pair["xx"] * pair["yy"]))

    return numbers.agg(*sums).select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), value(i, j).alias("corr"))
        for i, a in enumerate(v) for j, b in enumerate(v)])))


def _long_values(df: DataFrame, features: list[str], group: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in features])
    return df.select(*group, F.inline(pairs)).filter(F.col("value").isNotNull())


def box_summary(long: DataFrame, keys: list[str], value: str = "value", few_groups: bool = False) -> DataFrame:
    """n, quartiles (linear interpolation), Tukey whiskers and outlier count per group.

    ``few_groups`` promises that the keys take few values, which saves counting the groups before a broadcast.
    """
    q = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select(*keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    v = F.col(value)
    # A value is outside the whiskers exactly when it is outside the fences.
    w = long.join(F.broadcast(q) if few_groups else broadcast_if_small(q), keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("outliers"))
    return q.join(w, keys).select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def box_stats(clean: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Box-plot statistics of each feature per label class."""
    features = features or config.CONTINUOUS
    return box_summary(_long_values(labelled(clean), features, [T]), ["feature", T], few_groups=True)


def cv_stability(metrics_long: DataFrame) -> DataFrame:
    """Box statistics of the per-fold values of each run and metric."""
    per_fold = metrics_long.filter(F.col("fold").isNotNull())
    b = box_summary(per_fold, ["model_run_id", "metric_name"], "metric_value")
    return b.select("model_run_id", "metric_name", F.col("n").alias("n_folds"), "q1", "median", "q3",
                    "lower_whisker", "upper_whisker")


def histogram_by_class(clean: DataFrame, features: list[str] | None = None, bins: int = 30) -> DataFrame:
    """Equal-width bins on each feature's labelled min..max; the maximum falls in the last bin."""
    features = features or config.CONTINUOUS
    long = _long_values(labelled(clean), features, [T])
    rng = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    rng = F.broadcast(rng)  # one row per feature
    guess = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1
    # The division may round across an edge, so the edges as reported decide.
    edge = F.col("lo") + guess * F.col("w")
    raw = (F.when(F.col("value") >= edge, guess + 1)
           .when(F.col("value") < F.col("lo") + (guess - 1) * F.col("w"), guess - 1).otherwise(guess))
    b = F.when(F.col("hi") == F.col("lo"), 1).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    counts = long.join(rng, "feature").groupBy("feature", b.alias("bin"), T).agg(F.count(F.lit(1)).alias("n"))
    skeleton = rng.select("feature", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")) \
        .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias(T))
    return (skeleton.join(counts, ["feature", "bin", T], "left")
            .select("feature", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"), T,
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


#: Values are summed up in boxes of this share of the bandwidth, each by this many moments. The density then differs
#: from the sum over all values by less than 1e-11 of itself, wherever it is above the smallest doubles.
BOX_SHARE, MOMENTS = 1 / 16, 16


def kde(values: DataFrame, group: list[str], points: int = 200) -> DataFrame:
    """Gaussian density per group on a grid from min - 3h to max + 3h, h = 0.9 * s * n^(-1/5).

    ``values`` has the group columns and a non-null ``value``. Groups with
    fewer than two values or zero spread have no rows. Groups are taken to be
    few (features, sexes, classes), as each has a grid of its own.

    The kernel of a value u bandwidths from its box's centre, seen from t bandwidths
    away, is exp(-t^2/2) * exp(-u^2/2) * exp(t*u). With exp(t*u) as a series, all that a
    box needs to keep of its values are sums of exp(-u^2/2) * u^k / k!, which merge by
    addition. So grid points meet boxes, whose number follows from spread and bandwidth,
    and not every distinct value.
    """
    stats = values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("mn"), F.max("value").alias("mx"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0)) \
        .withColumn("h", 0.9 * F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    stats = stats.withColumn("x0", F.col("mn") - 3 * F.col("h")) \
        .withColumn("step", ((F.col("mx") + 3 * F.col("h")) - (F.col("mn") - 3 * F.col("h"))) / (points - 1))
    stats = F.broadcast(stats)
    box = F.floor((F.col("value") - F.col("mn")) / (F.col("h") * BOX_SHARE))
    centre = F.col("mn") + (F.col("box") + 0.5) * F.col("h") * BOX_SHARE
    boxed = values.join(stats, group).withColumn("box", box) \
        .select(*group, "box", ((F.col("value") - centre) / F.col("h")).alias("u"))
    terms = [F.exp(-0.5 * F.col("u") * F.col("u"))]
    for k in range(1, MOMENTS):
        terms.append(terms[-1] * F.col("u") / k)
    boxes = boxed.groupBy(*group, "box").agg(*[F.sum(term).alias(f"m{k}") for k, term in enumerate(terms)])
    grid = F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    x = F.col("x0") + (F.col("point") - 1) * F.col("step")
    series = F.col(f"m{MOMENTS - 1}")
    for k in reversed(range(MOMENTS - 1)):
        series = series * F.col("t") + F.col(f"m{k}")
    # Where the first factor is too small for a double, the series may overflow.
    near = F.exp(-0.5 * F.col("t") * F.col("t"))
    seen = boxes.join(stats, group).select("*", grid).select("*", x.alias("x"), ((x - centre) / F.col("h")).alias("t"))
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    return seen.groupBy(*group, "point").agg(
        F.first("x").alias("x"), (F.sum(F.when(near > 0, near * series).otherwise(0.0)) / F.first(norm)).alias("density"),
        F.first("n").alias("n"))


def kde_by_class(clean: DataFrame, features: list[str] | None = None, points: int = 200) -> DataFrame:
    features = features or config.CONTINUOUS
    long = _long_values(labelled(clean), features, [T])
    return kde(long, ["feature", T], points).select("feature", T, "point", "x", "density")


def kde_by_age_sex(clean: DataFrame, points: int = 200) -> DataFrame:
    d = labelled(clean).filter(F.col("sex").isNotNull() & F.col("age").isNotNull()) \
        .select("sex", T, F.col("age").cast("double").alias("value"))
    return kde(d, ["sex", T], points).select("sex", T, "n", "point", "x", "density")


def filter_domains(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Age span and sorted label lists offered by the cohort and model filters."""
    c = clean.agg(
        F.min("age").cast("double").alias("amin"), F.max("age").cast("double").alias("amax"),
        F.array_sort(F.collect_set("sex")).alias("sexes"), F.array_sort(F.collect_set("cp")).alias("cps"))
    m = runs.agg(F.array_sort(F.collect_set("model_type")).alias("types"))
    null_arr = F.lit(None).cast("array<string>")
    null_d = F.lit(None).cast("double")
    part1 = c.select(F.inline(F.array(
        F.struct(F.lit("age").alias("filter"), F.col("amin").alias("min_value"), F.col("amax").alias("max_value"),
                 null_arr.alias("levels")),
        F.struct(F.lit("sex").alias("filter"), null_d.alias("min_value"), null_d.alias("max_value"),
                 F.col("sexes").alias("levels")),
        F.struct(F.lit("cp").alias("filter"), null_d.alias("min_value"), null_d.alias("max_value"),
                 F.col("cps").alias("levels")))))
    part2 = m.select(F.lit("model_type").alias("filter"), null_d.alias("min_value"), null_d.alias("max_value"),
                     F.col("types").alias("levels"))
    return part1.unionByName(part2)


def approx_feature_quantiles(clean_with_site: DataFrame, features: list[str] | None = None,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per site and feature (rank error about n / accuracy)."""
    features = features or config.CONTINUOUS
    long = _long_values(clean_with_site, features, ["site_code"])
    q = long.groupBy("site_code", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("site_code", "feature", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))
