"""Operators over the encodings that stored runs used (their slots)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartscope import config
from heartscope.operators import runs as run_ops
from heartscope.operators.attributions import distinct_attributions
from heartscope.operators.joins import broadcast_if_small
from heartscope.operators.scores import P, RUN

#: Stands for the constant term among a run's slots.
INTERCEPT = "__intercept__"


def slot_term(slot) -> Column:
    """What one slot adds to the score of a cleaned record."""
    x = F.lit(slot.fill_value)
    if slot.feature_name in config.FEATURES:
        field = F.col(slot.feature_name)
        known = field.try_cast("double") if slot.level is None else (field.cast("string") == slot.level).cast("double")
        x = F.coalesce(known, x)
    return F.lit(slot.coefficient or 0.0) * (x - F.lit(slot.center)) / F.lit(slot.scale or 1.0)


def score_records(clean: DataFrame, runs: DataFrame, slots: DataFrame) -> DataFrame:
    """Each cleaned record scored by the newest linear run of every model type.

    A linear run's slots (one per model input) become one expression, so that all
    runs score a record in the same pass and no record is shuffled for it.
    """
    linear = slots.filter(F.col("coefficient").isNotNull()).select(RUN).distinct()
    newest = run_ops.latest_run_per_model(runs.join(linear, RUN, "left_semi")).select(RUN, "model_type")
    encoding: dict = {}
    for slot in slots.dropDuplicates([RUN, "slot"]).join(newest, RUN).orderBy(RUN, "slot_no").collect():
        encoding.setdefault((slot.model_type, slot[RUN]), []).append(slot_term(slot))
    if not encoding:
        return clean.limit(0).select(F.lit("").alias("model_type"), F.lit(0).cast("long").alias(RUN), "record_id",
                                     F.lit(0.0).alias(P), F.lit(0).alias("predicted_class"))
    scored = F.array(*[
        F.struct(F.lit(model_type).alias("model_type"), F.lit(run).cast("long").alias(RUN),
                 F.round(1 / (1 + F.exp(-reduce(Column.__add__, terms))), 6).alias(P))
        for (model_type, run), terms in encoding.items()])
    return clean.select("record_id", F.inline(scored)).select(
        "model_type", RUN, "record_id", P, (F.col(P) >= 0.5).cast("int").alias("predicted_class"))


def attribution_layout_audit(attrs: DataFrame, slots: DataFrame) -> DataFrame:
    """Per explained run and feature: its slots, attributed records, and values without a slot of their own."""
    feature = [RUN, "feature_name"]
    layout = slots.filter(F.col("feature_name") != INTERCEPT).groupBy(*feature).agg(
        F.count(F.lit(1)).alias("slots"), F.collect_set("level").alias("levels"))
    layout = broadcast_if_small(layout)
    value = F.col("feature_value")
    found = (distinct_attributions(attrs).join(layout.select(*feature, "levels"), feature, "left")
             .groupBy(*feature).agg(
                 F.count(F.lit(1)).alias("records"),
                 F.count_if(value.isNotNull() & (F.size("levels") > 0) & ~F.array_contains("levels", value))
                 .alias("unencoded_records")))
    explained = layout.join(attrs.select(RUN).distinct(), RUN, "left_semi").drop("levels")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("slots", "records", "unencoded_records")}
    status = (F.when(n["slots"] == 0, "no slots").when(n["records"] == 0, "never attributed")
              .when(n["unencoded_records"] > 0, "unencoded values").otherwise("matched"))
    return found.join(explained, feature, "full").select(*feature, *[c.alias(k) for k, c in n.items()], status.alias("status"))
