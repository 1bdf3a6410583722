"""Ranks and quantiles over tables of any size, without a task that holds a whole group."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartscope.session import cut_lineage


def numbered(ordered: DataFrame, name: str) -> DataFrame:
    """The rows of a sorted table with their place, from 1, as column ``name``; no task sees more than its own rows."""
    # A row's number holds its sorted partition and, in the lower 33 bits, its rank there.
    rows = cut_lineage(ordered).withColumn(name, F.monotonically_increasing_id())
    part = F.shiftright(name, 33)
    sizes = {r["part"]: r["count"] for r in rows.groupBy(part.alias("part")).count().collect()}
    before = list(accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)), initial=1))
    place = F.element_at(F.lit(before), (part + 1).cast("int")) + F.col(name).bitwiseAND(F.lit(2**33 - 1))
    return rows.withColumn(name, place.cast("long"))


def exact_quantiles(values: DataFrame, keys: list[str], value: str, shares: list[float]) -> DataFrame:
    """``keys``, n (values of the group) and quantiles, an array with an exact quantile for each of ``shares``.

    A quantile lies at place share * (n - 1) of the sorted values, between its
    neighbours in proportion. All groups are sorted together, so a group of any size
    spreads over tasks, and the few places wanted are looked up by number. Null keys
    form a group; null values count for nothing.
    """
    rows = numbered(values.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("value"))
                    .orderBy(*keys, "value"), "place")
    groups = rows.groupBy(*keys).agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
    rank = F.array(*[F.lit(float(s)) * (F.col("n") - 1) for s in shares])
    wanted = groups.select("start", F.posexplode(rank).alias("nth", "rank")).withColumn(
        "part", F.col("rank") - F.floor("rank")).withColumn(
        "place", F.explode(F.array_distinct(F.array(F.col("start") + F.floor("rank"), F.col("start") + F.ceil("rank")))))
    low, high = F.min("value"), F.max("value")
    found = (wanted.join(rows.select("place", "value"), "place").groupBy("start", "nth", "part")
             .agg((low + (high - low) * F.col("part")).alias("quantile"))
             .groupBy("start").agg(F.array_sort(F.collect_list(F.struct("nth", "quantile")))["quantile"].alias("quantiles")))
    return groups.join(found, "start").select(*keys, "n", "quantiles")
