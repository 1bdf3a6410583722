"""Evaluation of held-out predictions.

The building block is the score-count table: ``groupBy(keys, probability)``
with the positives and negatives at each distinct score. Every metric here is
derived from it: confusion counts and the Brier score are conditional sums;
ROC AUC, average precision and the curves are running sums over scores in
descending order, computed with a window per group. Because probabilities are
stored with six decimals, a group's table holds at most 1,000,001 rows at any
input size, so the window partitions stay bounded even for a run holding a
third of all rows. Ties are handled by grouping first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heartscope import config

RUN = "model_run_id"
P = "predicted_probability"
Y = "true_label"
METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "brier_score"]


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """One row per (run, record); rows equal in those keys are copies."""
    return preds.dropDuplicates([RUN, "record_id"])


def score_counts(preds: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, p) -> pos, neg: the score-count table of already de-duplicated rows."""
    return (preds.groupBy(*keys, F.col(P).alias("p"))
            .agg(F.count_if(F.col(Y) == 1).alias("pos"), F.count_if(F.col(Y) != 1).alias("neg")))


def rollup_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate a finer score-count table to ``keys``."""
    return counts.groupBy(*keys, "p").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def confusion_from_counts(counts: DataFrame, keys: list[str],
                          threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    hit = F.col("p") >= F.lit(threshold)
    return counts.groupBy(*keys).agg(
        F.sum(F.when(~hit, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).cast("long").alias("tp"))


def _ratio(a, b) -> F.Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def rate_columns(tn="tn", fp="fp", fn="fn", tp="tp") -> dict:
    """Accuracy, precision, recall and F1; a zero denominator gives 0."""
    tn, fp, fn, tp = (F.col(x) for x in (tn, fp, fn, tp))
    return {
        "accuracy": _ratio(tp + tn, tp + tn + fp + fn),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    }


def brier_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    p = F.col("p")
    sq = F.col("pos") * (p - 1) * (p - 1) + F.col("neg") * p * p
    return counts.groupBy(*keys).agg(
        (F.sum(sq) / F.sum(F.col("pos") + F.col("neg"))).alias("brier_score"))


def cumulative(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Running tp / fp over scores in descending order, with group totals P and N."""
    w = Window.partitionBy(*keys).orderBy(F.col("p").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    return counts.select(
        *keys, "p", "pos", "neg",
        F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"),
        F.sum("pos").over(whole).alias("tot_pos"), F.sum("neg").over(whole).alias("tot_neg"))


def auc_ap_from_cumulative(cum: DataFrame, keys: list[str]) -> DataFrame:
    """ROC AUC (ties count half) and average precision per group."""
    pos, neg, tp, fp = F.col("pos"), F.col("neg"), F.col("tp"), F.col("fp")
    auc_num = F.sum(neg.cast("double") * ((tp - pos).cast("double") + pos / 2.0))
    ap_num = F.sum(pos.cast("double") * tp / (tp + fp))
    g = cum.groupBy(*keys).agg(auc_num.alias("auc_num"), ap_num.alias("ap_num"),
                               F.first("tot_pos").alias("tot_pos"), F.first("tot_neg").alias("tot_neg"))
    both = (F.col("tot_pos") > 0) & (F.col("tot_neg") > 0)
    return g.select(
        *keys,
        F.when(both, F.col("auc_num") / (F.col("tot_pos").cast("double") * F.col("tot_neg"))).alias("roc_auc"),
        F.when(both, F.col("ap_num") / F.col("tot_pos")).alias("pr_auc"),
        "tot_pos", "tot_neg")


def metrics_from_counts(counts: DataFrame, keys: list[str],
                        threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Seven pooled metrics per group, wide, unrounded; AUC and AP null for one-class groups."""
    conf = confusion_from_counts(counts, keys, threshold)
    rates = rate_columns()
    conf = conf.select(*keys, *[rates[m].alias(m) for m in ["accuracy", "precision", "recall", "f1"]])
    ranks = auc_ap_from_cumulative(cumulative(counts, keys), keys).select(*keys, "roc_auc", "pr_auc")
    brier = brier_from_counts(counts, keys)
    return conf.join(ranks, keys).join(brier, keys)


def prediction_outcome(preds: DataFrame, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    from heartscope.functions.labels import outcome, predicted_class

    cls = predicted_class(P, threshold)
    return distinct_predictions(preds).select(
        RUN, "record_id", P, Y, cls.alias("predicted_class"), outcome(cls, F.col(Y)).alias("outcome"))


def confusion_matrix(preds: DataFrame, threshold: float = config.DEFAULT_THRESHOLD,
                     keys: list[str] | None = None) -> DataFrame:
    keys = keys or [RUN]
    hit = F.col(P) >= F.lit(threshold)
    y = F.col(Y) == 1
    return distinct_predictions(preds).groupBy(*keys).agg(
        F.count_if(~hit & ~y).alias("tn"), F.count_if(hit & ~y).alias("fp"),
        F.count_if(~hit & y).alias("fn"), F.count_if(hit & y).alias("tp"))


def classification_metrics(preds: DataFrame, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    rates = rate_columns()
    return confusion_matrix(preds, threshold).select(RUN, *[rates[m].alias(m) for m in rates])


def _run_counts(preds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    return score_counts(distinct_predictions(preds), keys or [RUN])


def roc_auc(preds: DataFrame) -> DataFrame:
    r = auc_ap_from_cumulative(cumulative(_run_counts(preds), [RUN]), [RUN])
    return r.filter(F.col("roc_auc").isNotNull()).select(RUN, "roc_auc")


def average_precision(preds: DataFrame) -> DataFrame:
    """Average precision per run with at least one positive (a run without negatives gives 1)."""
    cum = cumulative(_run_counts(preds), [RUN])
    ap = F.sum(F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp")))
    return (cum.groupBy(RUN).agg((ap / F.first("tot_pos")).alias("average_precision"), F.first("tot_pos").alias("tot_pos"))
            .filter(F.col("tot_pos") > 0).select(RUN, "average_precision"))


def brier_score(preds: DataFrame) -> DataFrame:
    b = distinct_predictions(preds).groupBy(RUN).agg(
        F.avg((F.col(P) - F.col(Y)) * (F.col(P) - F.col(Y))).alias("brier_score"))
    w = Window.orderBy(F.col("brier_score").asc(), F.col(RUN).asc())
    # The ranking window spans one row per run (a bounded registry), not the predictions.
    return b.select(RUN, "brier_score", F.row_number().over(w).alias("brier_rank"))


def cv_metrics_long(preds: DataFrame, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Seven metrics per (run, fold) and pooled per run (fold null), 6 decimals, long form."""
    fold_counts = score_counts(distinct_predictions(preds), [RUN, "fold"])
    per_fold = metrics_from_counts(fold_counts, [RUN, "fold"], threshold)
    pooled = metrics_from_counts(rollup_counts(fold_counts, [RUN]), [RUN], threshold) \
        .withColumn("fold", F.lit(None).cast("int"))
    wide = per_fold.unionByName(pooled)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric_name"), F.col(m).alias("metric_value"))
                      for m in METRIC_NAMES])
    return (wide.select(RUN, "fold", F.inline(pairs))
            .filter(F.col("metric_value").isNotNull())
            .select(RUN, "fold", "metric_name", F.round("metric_value", 6).alias("metric_value")))


def _roc_points_raw(counts: DataFrame, keys: list[str]) -> DataFrame:
    cum = cumulative(counts, keys).filter((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0))
    origin = (cum.groupBy(*keys).agg(F.first("tot_pos").alias("tot_pos"), F.first("tot_neg").alias("tot_neg"))
              .select(*keys, F.lit(1).alias("ord_a"), F.lit(None).cast("double").alias("p"),
                      F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"), "tot_pos", "tot_neg"))
    pts = cum.select(*keys, F.lit(2).alias("ord_a"), "p", "tp", "fp", "tot_pos", "tot_neg")
    return origin.unionByName(pts)


def roc_curve(preds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(fpr, tpr) from (0, 0) over scores descending; interior collinear points dropped."""
    keys = keys or [RUN]
    pts = _roc_points_raw(_run_counts(preds, keys), keys)
    w = Window.partitionBy(*keys).orderBy(F.col("ord_a"), F.col("p").desc())
    prev_tp, next_tp = F.lag("tp").over(w), F.lead("tp").over(w)
    prev_fp, next_fp = F.lag("fp").over(w), F.lead("fp").over(w)
    marked = pts.select(
        "*",
        (prev_tp.isNull() | next_tp.isNull()
         | ((prev_tp - 2 * F.col("tp") + next_tp) != 0)
         | ((prev_fp - 2 * F.col("fp") + next_fp) != 0)).alias("keep"))
    kept = marked.filter("keep")
    return kept.select(
        *keys, F.row_number().over(w).alias("point"),
        (F.col("fp") / F.col("tot_neg")).alias("fpr"), (F.col("tp") / F.col("tot_pos")).alias("tpr"))


def pr_curve(preds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(recall, precision) per distinct score descending, numbered from 1, plus point 0 at (0, 1)."""
    keys = keys or [RUN]
    cum = cumulative(_run_counts(preds, keys), keys).filter(F.col("tot_pos") > 0)
    w = Window.partitionBy(*keys).orderBy(F.col("p").desc())
    base = (F.col("tot_pos") / (F.col("tot_pos") + F.col("tot_neg"))).alias("baseline")
    pts = cum.select(*keys, F.row_number().over(w).alias("point"),
                     (F.col("tp") / F.col("tot_pos")).alias("recall"),
                     (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"), base)
    start = (cum.groupBy(*keys).agg(F.first("tot_pos").alias("tot_pos"), F.first("tot_neg").alias("tot_neg"))
             .select(*keys, F.lit(0).alias("point"), F.lit(0.0).alias("recall"),
                     F.lit(1.0).alias("precision"), base))
    return start.unionByName(pts)


def curve_area(roc: DataFrame, pr: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Trapezoid areas under the ROC (over fpr) and PR (over recall) points, in point order."""
    keys = keys or [RUN]

    def area(df, x, y, name):
        w = Window.partitionBy(*keys).orderBy("point")
        dx = F.col(x) - F.lag(x).over(w)
        ym = (F.col(y) + F.lag(y).over(w)) / 2
        return (df.select(*keys, (dx * ym).alias("piece"))
                .groupBy(*keys).agg(F.coalesce(F.sum("piece"), F.lit(0.0)).alias("area"))
                .select(*keys, F.lit(name).alias("curve"), "area"))

    return area(roc, "fpr", "tpr", "roc").unionByName(area(pr, "recall", "precision", "pr"))


def threshold_grid(steps: int = config.SWEEP_STEPS) -> list[float]:
    return [i / steps for i in range(1, steps)]


def threshold_sweep(preds: DataFrame, keys: list[str] | None = None,
                    steps: int = config.SWEEP_STEPS) -> DataFrame:
    """Counts and rates at thresholds i/steps, i = 1..steps-1 (class 1 when p >= t)."""
    keys = keys or [RUN]
    counts = _run_counts(preds, keys)
    grid = F.array(*[F.lit(t) for t in threshold_grid(steps)])
    hit = F.col("p") >= F.col("threshold")
    conf = (counts.select("*", F.explode(grid).alias("threshold"))
            .groupBy(*keys, "threshold").agg(
                F.sum(F.when(hit, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
                F.sum(F.when(hit, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
                F.sum(F.when(~hit, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
                F.sum(F.when(~hit, F.col("pos")).otherwise(0)).cast("long").alias("fn")))
    rates = rate_columns()
    return conf.select(
        *keys, "threshold", "tp", "fp", "tn", "fn",
        *[F.round(rates[m], 4).alias(m) for m in ["accuracy", "precision", "recall", "f1"]],
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("tpr"),
        _ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"))


def operating_point(sweep: DataFrame, chosen: float = config.DEFAULT_THRESHOLD,
                    keys: list[str] | None = None) -> DataFrame:
    """The sweep row nearest ``chosen`` per group (ties to the smaller threshold)."""
    keys = keys or [RUN]
    rest = [c for c in sweep.columns if c not in keys]
    best = F.min_by(F.struct(*rest), F.struct(F.abs(F.col("threshold") - F.lit(chosen)), F.col("threshold")))
    return sweep.groupBy(*keys).agg(best.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])


def sweep_long(sweep: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or [RUN]
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                      for m in ["precision", "recall", "f1"]])
    return sweep.select(*keys, "threshold", F.inline(pairs))


def calibration_curve(preds: DataFrame, runs: DataFrame, bins: int = 10) -> DataFrame:
    """Quantile-bin reliability table of every non-baseline run.

    Edges are the 1/bins .. (bins-1)/bins quantiles of the run's probabilities
    (linear interpolation, weighted by the score counts); a row's bin is the
    number of edges strictly below its probability. Empty bins give no row.
    """
    from heartscope.operators.joins import restrict_to_keys

    keep = runs.filter(F.col("model_type") != config.BASELINE_MODEL).select(RUN)
    counts = _run_counts(restrict_to_keys(preds, keep, RUN))
    qs = [i / bins for i in range(1, bins)]
    counts = counts.withColumn("cnt", F.col("pos") + F.col("neg"))
    edges = counts.groupBy(RUN).agg(
        F.percentile(F.col("p"), F.array(*[F.lit(q) for q in qs]), F.col("cnt")).alias("edges"))
    brier = brier_from_counts(counts, [RUN])
    binned = counts.join(edges, RUN).select(
        RUN, "p", "pos", "neg", "cnt",
        F.size(F.filter(F.col("edges"), lambda e: e < F.col("p"))).alias("bin"))
    return (binned.groupBy(RUN, "bin").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("p") * F.col("cnt")) / F.sum("cnt")).alias("prob_pred"),
        (F.sum("pos") / F.sum("cnt")).alias("prob_true"))
        .join(brier, RUN)
        .select(RUN, "bin", "n", "prob_pred", "prob_true", F.col("brier_score").alias("brier")))


def subgroup_metrics(scored: DataFrame, keys: list[str], min_rows: int = 10,
                     threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """n, ROC AUC and recall (3 decimals) per group with at least ``min_rows`` rows and both classes."""
    counts = score_counts(scored, keys)
    conf = confusion_from_counts(counts, keys, threshold)
    ranks = auc_ap_from_cumulative(cumulative(counts, keys), keys)
    out = ranks.join(conf, keys).select(
        *keys, (F.col("tot_pos") + F.col("tot_neg")).alias("n"),
        F.round("roc_auc", 3).alias("roc_auc"),
        F.round(_ratio(F.col("tp"), F.col("tp") + F.col("fn")), 3).alias("recall_at_threshold"))
    return out.filter((F.col("n") >= min_rows) & F.col("roc_auc").isNotNull())


def approx_roc_auc(preds: DataFrame, bins: int = 100_000) -> DataFrame:
    """ROC AUC from scores binned to ``bins`` equal-width bins of [0, 1].

    The score table then has at most ``bins + 1`` rows per run whatever the
    score precision, and pairs within one bin count half, so the error is
    bounded by the share of cross-class pairs sharing a bin.
    """
    b = F.least(F.greatest(F.floor(F.col(P) * bins), F.lit(0)), F.lit(bins)).cast("long")
    counts = (distinct_predictions(preds).groupBy(RUN, b.alias("p"))
              .agg(F.count_if(F.col(Y) == 1).alias("pos"), F.count_if(F.col(Y) != 1).alias("neg")))
    r = auc_ap_from_cumulative(cumulative(counts, [RUN]), [RUN])
    return r.filter(F.col("roc_auc").isNotNull()).select(RUN, F.col("roc_auc").alias("roc_auc_approx"))


def subgroup_calibration(scored: DataFrame, run_rows: DataFrame, keys: list[str], bins: int = 10) -> DataFrame:
    """Reliability table per subgroup on the run-wide quantile bins.

    ``scored`` has model_run_id, the subgroup ``keys``, probability and label;
    ``run_rows`` holds each run's predictions once. Bin edges are the run's
    1/bins .. (bins-1)/bins probability quantiles over all its rows, so subgroups
    of one run share bins and can be compared bin by bin.
    """
    counts = scored.groupBy(RUN, *keys, F.col(P).alias("p")).agg(
        F.count_if(F.col(Y) == 1).alias("pos"), F.count(F.lit(1)).alias("cnt"))
    qs = [i / bins for i in range(1, bins)]
    edges = (run_rows.groupBy(RUN, F.col(P).alias("p")).agg(F.count(F.lit(1)).alias("cnt")).groupBy(RUN)
             .agg(F.percentile(F.col("p"), F.array(*[F.lit(q) for q in qs]), F.col("cnt")).alias("edges")))
    binned = counts.join(edges, RUN).select(
        RUN, *keys, "p", "pos", "cnt", F.size(F.filter(F.col("edges"), lambda e: e < F.col("p"))).alias("bin"))
    return binned.groupBy(RUN, *keys, "bin").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("p") * F.col("cnt")) / F.sum("cnt")).alias("prob_pred"),
        (F.sum("pos") / F.sum("cnt")).alias("prob_true"))
