"""Removal of boilerplate lines that many sites share.

A line's spread is the number of distinct sites it appears on. Each line's
sites are summarised in a HyperLogLog sketch, and sketches merge by aggregation.
Where an estimate lies near the threshold, the line's sites are counted exactly.
One occurrence of each boilerplate line stays in the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartscope.llm.common import pinned, small, whole_row

#: The base-2 logarithm of a sketch's size; estimates then err by about 3 %.
SKETCH_LOG_SIZE = 10
#: Estimates within this share of the threshold are replaced by exact counts.
MARGIN = 0.15


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines (line, site, at) seen on ``min_sites`` sites or more: line, sites, first (the smallest ``at``).

    Null sites count as none. ``sites`` is exact near the threshold and an estimate beyond.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG_SIZE))).alias("sites"),
        F.min("at").alias("first")).filter(F.col("sites") >= min_sites * (1 - MARGIN))
    near = F.col("sites") <= min_sites * (1 + MARGIN)
    # Distinct before the join: a line then has a row for each site at most, however frequent it is.
    exact = (lines.select("line", "site").distinct().join(spread.filter(near), "line")
             .groupBy("line").agg(F.count("site").alias("sites"), F.first("first").alias("first")))
    return spread.filter(~near).unionByName(exact).filter(F.col("sites") >= min_sites)


def without_boilerplate(docs: DataFrame, min_sites: int = 5, id_col: str = "doc_id", text_col: str = "text",
                        site_col: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``, and all other columns as they were.

    A line is the text between newlines without white space at its ends;
    blank lines are never boilerplate. Of a boilerplate line, the occurrence in
    the row with the smallest id stays (null ids come last, then the earlier
    place counts), so no line vanishes from the corpus. Rows stay even when their
    text becomes empty. Null texts stay null. Rows equal in id and text are
    treated alike. An empty table gives an empty result.
    """
    row = whole_row(docs)
    name = F.xxhash64(F.col(id_col), F.col(text_col))
    placed = docs.select(F.col(id_col).alias("id"), name.alias("name"), F.col(site_col).cast("string").alias("site"),
                         F.posexplode(F.split(F.col(text_col), "\n")).alias("place", "line"))
    at = F.struct(F.col("id").isNull(), F.col("id"), F.col("name"), F.col("place"))
    lines = pinned(placed.withColumn("line", F.btrim("line", F.lit(" \t\r"))).filter("line <> ''").select(
        F.xxhash64("line").alias("line"), "site", at.alias("at")))
    # Sent to every task where it is small, since a very common line would otherwise gather in one.
    common = small(pinned(widespread_lines(lines, min_sites)), 200_000)
    drops = (lines.join(common, "line").filter(F.col("at") != F.col("first"))
             .groupBy(F.col("at.name").alias("in_row"), F.col("at.id").alias("in_id"))
             .agg(F.collect_set("at.place").alias("places")))
    kept = F.array_join(F.filter(F.split(F.col(f"row.`{text_col}`"), "\n"),
                                 lambda _, i: ~F.array_contains("places", i)), "\n")
    cleaned = F.when(F.col("places").isNull(), F.col(f"row.`{text_col}`")).otherwise(kept)
    return (docs.select(row.alias("row"), name.alias("name"), F.col(id_col).alias("id"))
            .join(drops, (F.col("name") == F.col("in_row")) & F.col("id").eqNullSafe(F.col("in_id")), "left")
            .select(*[cleaned.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]))
