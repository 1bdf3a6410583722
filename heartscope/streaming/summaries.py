"""Summaries of landed micro-batches that are kept up to date group by group.

A stream lands its rows in a table with one ``batch_id=<n>`` partition for each
micro-batch. Beside it lies the summary in versions: ``through_batch=<n>`` covers all
batches up to n. An update finds the groups that later batches touch, sums these up
again from all of their rows, and takes the others over from the newest version. So
rows that came twice are told by looking at their group, and no streaming state grows
with the rows ever seen. An update that is stopped leaves the older version in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartscope.operators.joins import restrict_to_keys
from heartscope.sources import sinks


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Land a micro-batch that has rows; one that runs again after a stop replaces its own rows."""
    sinks.replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])


def updated_summary(spark: SparkSession, landed_path: str, summary_path: str, group: str,
                    summarise: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Bring the summary up to date with the landed batches and return it; None if nothing has landed.

    ``summarise`` takes whole groups of landed rows and returns rows that keep the
    column ``group``, which must not be null.
    """
    if not sinks.table_exists(spark, landed_path):
        return None
    landed = spark.read.parquet(landed_path)
    newest = landed.agg(F.max("batch_id")).first()[0]
    through, stored = -1, None
    if sinks.table_exists(spark, summary_path):
        versions = spark.read.parquet(summary_path)
        through = versions.agg(F.max("through_batch")).first()[0]
        stored = versions.filter(F.col("through_batch") == through).drop("through_batch")
    if newest <= through:
        return stored
    touched = landed.filter(F.col("batch_id") > through).select(group).distinct()
    fresh = summarise(restrict_to_keys(landed, touched, group))
    if stored is not None:
        fresh = fresh.unionByName(stored.join(touched, group, "left_anti"))
    sinks.replace_partitions(fresh.withColumn("through_batch", F.lit(newest).cast("long")), summary_path,
                             ["through_batch"])
    return spark.read.parquet(summary_path).filter(F.col("through_batch") == newest).drop("through_batch")
