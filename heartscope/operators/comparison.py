"""Comparison of the latest models: thresholds for a wanted recall and paired AUC differences.

Both work on score counts (one row per distinct probability), so their windows stay
bounded by the six decimals of a stored probability, however many records a run holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heartscope.operators import runs as run_ops
from heartscope.operators import scores
from heartscope.operators.scores import P, RUN, Y

PAIR = ["model_a", "model_b"]


def threshold_for_recall(preds: DataFrame, runs: DataFrame, target_recall: float = 0.85) -> DataFrame:
    """Highest stored probability at which the latest run of a model type reaches ``target_recall``."""
    if not 0 < target_recall <= 1:
        raise ValueError("target_recall must be above 0 and at most 1")
    keys = ["model_type", RUN]
    cum = scores.cumulative(scores.score_counts(run_ops.latest_predictions(preds, runs), keys), keys)
    reached = cum.filter((F.col("tot_pos") > 0) & (F.col("tp") / F.col("tot_pos") >= F.lit(float(target_recall))))
    best = reached.groupBy(*keys).agg(F.max(F.struct("p", "tp", "fp", "tot_pos", "tot_neg")).alias("r")).select(*keys, "r.*")
    return best.select(
        *keys, F.col("p").alias("threshold"), "tp", "fp", (F.col("tot_pos") - F.col("tp")).alias("fn"),
        (F.col("tot_neg") - F.col("fp")).alias("tn"), (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("tot_pos")).alias("recall"))


def _shared_scores(preds: DataFrame, runs: DataFrame) -> DataFrame:
    """Records per pair of latest models, both probabilities and the label that both hold."""
    p = run_ops.latest_predictions(preds, runs)
    # One list per record and label holds at most one entry per model type.
    models = p.groupBy("record_id", Y).agg(F.array_sort(F.collect_list(F.struct("model_type", P))).alias("m"))
    pairs = F.flatten(F.transform("m", lambda a: F.transform(
        F.filter("m", lambda b: b.model_type > a.model_type),
        lambda b: F.struct(a.model_type.alias("model_a"), b.model_type.alias("model_b"),
                           a[P].alias("a"), b[P].alias("b")))))
    return (models.select((F.col(Y) == 1).alias("positive"), F.inline(pairs))
            .groupBy(*PAIR, "a", "b", "positive").agg(F.count(F.lit(1)).alias("n")))


def _wins(shared: DataFrame, side: str) -> DataFrame:
    """Twice the wins of a positive, and of a negative, at each score of one side."""
    counts = shared.groupBy(*PAIR, side).agg(F.sum(F.when(F.col("positive"), F.col("n")).otherwise(0)).alias("pos"),
                                             F.sum(F.when(F.col("positive"), 0).otherwise(F.col("n"))).alias("neg"))
    below = Window.partitionBy(*PAIR).orderBy(side).rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy(*PAIR).orderBy(F.col(side).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(*PAIR, side, (2 * F.sum("neg").over(below) - F.col("neg")).alias(f"pos_{side}"),
                         (2 * F.sum("pos").over(above) - F.col("pos")).alias(f"neg_{side}"))


def model_auc_comparison(preds: DataFrame, runs: DataFrame) -> DataFrame:
    """AUC difference of each pair of latest models on their shared records, with its paired standard error.

    Wins are counted in halves as whole numbers, so a difference that is the same
    for every record has a standard error of exactly 0. The sums are exact up to
    about a billion shared records of each class.
    """
    shared = _shared_scores(preds, runs)
    joined = shared.join(_wins(shared, "a"), [*PAIR, "a"]).join(_wins(shared, "b"), [*PAIR, "b"])
    pos, n = F.col("positive"), F.col("n")
    won = {s: F.when(pos, F.col(f"pos_{s}")).otherwise(F.col(f"neg_{s}")) for s in "ab"}
    d = (won["a"] - won["b"]).cast("decimal(19,0)")
    sums = []
    for label, mine in (("p", pos), ("n", ~pos)):
        sums += [F.sum(F.when(mine, n).otherwise(0)).alias(f"count_{label}"),
                 F.sum(F.when(mine, d * n)).cast("decimal(38,0)").alias(f"sum_{label}"),
                 F.sum(F.when(mine, d * d * n)).cast("decimal(38,0)").alias(f"squares_{label}")]
    total = joined.groupBy(*PAIR).agg(
        *sums, *[F.sum(F.when(pos, won[s].cast("decimal(19,0)") * n)).cast("double").alias(f"wins_{s}") for s in "ab"])

    def variance(label: str, others: str):
        """Sample variance of the mean win difference, over the number of rows."""
        m = F.col(f"count_{label}")
        spread = m.cast("decimal(19,0)") * F.col(f"squares_{label}") - F.col(f"sum_{label}") * F.col(f"sum_{label}")
        rows, against = m.cast("double"), 2.0 * F.col(f"count_{others}")
        return spread.cast("double") / (rows * (rows - 1) * against * against) / rows

    trials = 2.0 * F.col("count_p") * F.col("count_n")
    out = total.filter((F.col("count_p") >= 2) & (F.col("count_n") >= 2)).select(
        *PAIR, (F.col("count_p") + F.col("count_n")).alias("records"),
        (F.col("wins_a") / trials).alias("auc_a"), (F.col("wins_b") / trials).alias("auc_b"),
        (F.col("sum_p").cast("double") / trials).alias("auc_difference"),
        F.sqrt(variance("p", "n") + variance("n", "p")).alias("standard_error"))
    return out.withColumn("z_score", F.when(F.col("standard_error") > 0, F.col("auc_difference") / F.col("standard_error")))
