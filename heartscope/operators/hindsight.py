"""Stored predictions judged again: without leaked twins, and by today's diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartscope import config
from heartscope.operators import scores
from heartscope.operators.scores import RUN, P, Y


def _quality(preds: DataFrame, suffix: str, label: str = Y) -> DataFrame:
    """Area under the ROC curve and Brier score of each run, unrounded, named with ``suffix``."""
    counts = scores.score_counts(preds.select(RUN, P, F.col(label).alias(Y)), [RUN])
    areas = scores.auc_ap_from_cumulative(scores.cumulative(counts, [RUN]), [RUN])
    return areas.join(scores.brier_from_counts(counts, [RUN]), RUN).select(
        RUN, F.col("roc_auc").alias(f"roc_auc{suffix}"), F.col("brier_score").alias(f"brier{suffix}"))


def duplicate_leakage(preds: DataFrame, current: DataFrame) -> DataFrame:
    """Quality of each run with and without predictions whose record's twin was in the training folds.

    Twins are different records with the same clinical texts. A prediction leaked if
    the run predicts a twin of its record in another fold.
    """
    # Missing texts are left out of the JSON, so they differ from empty ones.
    named = current.select("record_id", F.sha2(F.to_json(F.struct(*config.CLINICAL_FIELDS)), 256).alias("content"))
    shared = named.groupBy("content").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = scores.distinct_predictions(preds).select(RUN, "record_id", "fold", P, Y)
    twins = rows.join(named.join(shared, "content"), "record_id").select(RUN, "record_id", "fold", "content")
    across = twins.groupBy(RUN, "content").agg(F.min("fold").alias("a"), F.max("fold").alias("b")).filter("a <> b")
    leaked = twins.join(across, [RUN, "content"]).select(RUN, "record_id", F.lit(True).alias("leaked"))
    marked = rows.join(leaked, [RUN, "record_id"], "left")
    totals = marked.groupBy(RUN).agg(F.count(F.lit(1)).alias("records"), F.count("leaked").alias("leaked_records"))
    return (totals.join(_quality(marked, ""), RUN).join(_quality(marked.filter("leaked is null"), "_clean"), RUN, "left")
            .select(RUN, "records", "leaked_records", "roc_auc", "roc_auc_clean", F.col("brier").alias("brier_score"),
                    "brier_clean"))


def restated_run_metrics(preds: DataFrame, clean: DataFrame) -> DataFrame:
    """Quality of each run by the labels it was trained with and by today's, over records that have one today."""
    today = clean.select("record_id", F.col("target_binary").alias("label"))
    rows = scores.distinct_predictions(preds).select(RUN, "record_id", P, Y).join(today, "record_id", "left")
    known = rows.filter("label is not null")
    totals = rows.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("label").isNull()).alias("unlabelled_records"),
        F.count_if(F.col("label") != F.col(Y)).alias("changed_labels"))
    return (totals.join(_quality(known, "_stored"), RUN, "left").join(_quality(known, "_restated", "label"), RUN, "left")
            .select(RUN, "records", "unlabelled_records", "changed_labels", "roc_auc_stored", "roc_auc_restated",
                    "brier_stored", "brier_restated"))
