"""How the risk model carries over to countries it never saw.

Each country is held out once: the model learns from all other countries'
records, encoded with their statistics alone, and scores the country's own.
Ranks of scores are found in narrow score bands first and inside a band then,
so that a country holding most of the records spreads over tasks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heartscope import config
from heartscope.operators import folds as fold_ops
from heartscope.operators import models
from heartscope.session import cut_lineage

T = "target_binary"
#: Score bands from 0 to 1.
BANDS = 10_000
RESULT_SCHEMA = ("country string, records long, positives long, train_records long, roc_auc double, "
                 "brier_score double, recall double")


def with_country(cohort: DataFrame, sites: DataFrame) -> DataFrame:
    """The cohort with each site's country, null for unlisted sites; a site listed twice takes the first by name."""
    countries = sites.groupBy("site_code").agg(F.min("country").alias("country"))
    return cohort.join(countries, "site_code", "left")


def held_out_quality(scored: DataFrame, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """ROC AUC (ties count half), Brier score and recall per fold of (fold, p, y); AUC is null for a single class."""
    pos, neg, p = F.col("pos"), F.col("neg"), F.col("p")
    counts = (scored.groupBy("fold", "p").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
              .withColumn("band", F.floor(p * BANDS)))
    earlier = (Window.unboundedPreceding, -1)
    bands = counts.groupBy("fold", "band").agg(F.sum("neg").alias("n")).select(
        "fold", "band", F.coalesce(F.sum("n").over(Window.partitionBy("fold").orderBy("band").rowsBetween(*earlier)),
                                   F.lit(0)).alias("below"))
    inside = F.coalesce(F.sum("neg").over(Window.partitionBy("fold", "band").orderBy("p").rowsBetween(*earlier)), F.lit(0))
    ranked = counts.join(bands, ["fold", "band"]).withColumn("beaten", F.col("below") + inside + neg / 2)
    return ranked.groupBy("fold").agg(
        F.try_divide(F.sum(pos * F.col("beaten")), F.sum(pos).cast("double") * F.sum(neg)).alias("roc_auc"),
        (F.sum(pos * (1 - p) * (1 - p) + neg * p * p) / F.sum(pos + neg)).alias("brier_score"),
        F.coalesce(F.try_divide(F.sum(F.when(p >= threshold, pos).otherwise(0)), F.sum(pos)), F.lit(0.0)).alias("recall"))


def external_validation(cohort: DataFrame, C: float = 1.0, parallelism: int = 4) -> DataFrame:
    """One row per country of the labelled cohort: its size and the quality of the model that never saw it.

    Records without a country form a group of their own. The quality is null
    where the other countries' records lack a class. Countries are few: their
    sizes and models pass through the driver.
    """
    spark = cohort.sparkSession
    labelled = cohort.filter(F.col(T).isNotNull())
    sizes = labelled.groupBy("country").agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col(T) == 1).alias("positives"))
    groups = sorted(sizes.collect(), key=lambda r: (r["country"] is None, r["country"] or ""))
    if not groups:
        return spark.createDataFrame([], RESULT_SCHEMA)
    total, positives = sum(r["records"] for r in groups), sum(r["positives"] for r in groups)
    numbered = spark.createDataFrame(
        [(fold, r["country"], r["records"], r["positives"], total - r["records"]) for fold, r in enumerate(groups, 1)],
        "fold int, held string, records long, positives long, train_records long")
    data = labelled.join(F.broadcast(numbered), F.col("country").eqNullSafe(F.col("held"))).select(
        "record_id", "fold", T, *config.FEATURES).persist(StorageLevel.MEMORY_AND_DISK)

    def scores_of(fold: int) -> DataFrame:
        keep = ["fold", F.col(T).cast("double").alias(T)]
        train = fold_ops.encode_vector(data.filter(F.col("fold") != fold), stats[fold], keep)
        held = fold_ops.encode_vector(data.filter(F.col("fold") == fold), stats[fold], keep)
        model = models.fit_logistic(train, total - groups[fold - 1]["records"], C)
        return cut_lineage(model.transform(held).select(
            "fold", vector_to_array("probability")[1].alias("p"), F.col(T).cast("int").alias("y")))

    learnable = [fold for fold, r in enumerate(groups, 1)
                 if 0 < positives - r["positives"] < total - r["records"]]
    try:
        stats = fold_ops.fold_statistics(data, len(groups)) if learnable else {}
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            scored = reduce(DataFrame.unionByName, pool.map(scores_of, learnable),
                            spark.createDataFrame([], "fold int, p double, y int"))
    finally:
        data.unpersist()
    return numbered.join(held_out_quality(scored), "fold", "left").select(
        F.col("held").alias("country"), "records", "positives", "train_records", "roc_auc", "brier_score", "recall")
