"""Mixing of sources to target weights that change over training.

Each source's target is its weight's share of the mix, up to a number of passes
over the source; what a small source cannot take is shared again by weight. A
source's weight moves in a straight line from the start of training to its end.
Its integral says how much of the target is due at each time, and inverting that
gives every copy of a document its training position.

A source is laid out in hash order and cut into buckets. The running sums of the
buckets' sizes say how often a bucket is taken and when, so documents are neither
shuffled nor sorted to be counted, and a source of any size is split evenly.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heartscope.llm.common import WORD, pinned, whole_row

#: (start, end) weights of the first, second, third source and so on, repeating; their means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: A source has at most 1024 buckets, named by the top bits of a row's hash.
BUCKET_BITS = 10
#: Up to so many buckets of all sources go to every task; beyond, the join with the documents shuffles.
BROADCAST_ROWS = 500_000


def source_targets(sizes: DataFrame, schedules: tuple = SCHEDULES, total: float = 1.5,
                   max_passes: float = 2.0) -> DataFrame:
    """Targets for sources (source, source_size), one row each; adds start, end (weights) and target.

    Sources are numbered by code point, null last, and take the schedules in turn.
    Together they get ``total`` times all sizes, none more than ``max_passes`` times its own.
    """
    def pick(side: int) -> Column:
        values = F.array(*[F.lit(float(s[side])) for s in schedules])
        return F.element_at(values, (F.col("number") % len(schedules) + 1).cast("int"))

    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weighted = (sizes.withColumn("number", F.row_number().over(by_name) - 1)
                .withColumns({"start": pick(0), "end": pick(1)}).withColumn("weight", (F.col("start") + F.col("end")) / 2)
                .withColumn("most", F.col("source_size") * max_passes)
                .withColumn("level", F.col("most") / F.col("weight")))
    # A source is full if all get their due at its own level without using up the mix.
    up_to = everything.orderBy("level").rangeBetween(Window.unboundedPreceding, 0)
    mix = F.sum("source_size").over(everything) * total
    heavier = F.sum("weight").over(everything) - F.sum("weight").over(up_to)
    full = F.sum("most").over(up_to) + F.col("level") * heavier <= mix
    left = weighted.withColumns({"full": full, "mix": mix})
    share = ((F.col("mix") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
    return left.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.least("most", share * F.col("weight")))
                           ).select("source", "source_size", "start", "end", "target")


def bucket_plan(buckets: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each bucket (source, bucket, bucket_size) is taken: copies, and where it starts in its source.

    Whole passes take every bucket; the last, partial pass takes those whose
    middle lies before the point where the target is reached. Then one bucket is
    added to that pass or left out of it if that brings the source nearer to its
    target, which matters to sources of few or very unequal documents.
    """
    source = Window.partitionBy("source")
    before = source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    right = targets.withColumnRenamed("source", "of")
    placed = (buckets.join(right, buckets.source.eqNullSafe(right.of)).drop("of")
              .withColumns({"offset": F.coalesce(F.sum("bucket_size").over(before), F.lit(0)), "passes": passes})
              .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
              .withColumn("extra", (F.col("offset") + F.col("bucket_size") / 2 < F.col("rest")).cast("long")))
    missing = F.col("rest") - F.sum(F.col("extra") * F.col("bucket_size")).over(source)
    change = F.when(F.col("extra") == 1, -F.col("bucket_size")).otherwise(F.col("bucket_size"))
    weighed = placed.withColumns({"now": F.abs(missing), "then": F.abs(missing - change)})
    best = F.row_number().over(source.orderBy("then", "bucket")) == 1
    swapped = best & (F.col("then") < F.col("now")) & (F.col("rest") > 0)
    extra = F.when(swapped, 1 - F.col("extra")).otherwise(F.col("extra"))
    return weighed.withColumn("copies", F.col("passes") + extra).drop("passes", "rest", "extra", "now", "then")


def planned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            schedules: tuple = SCHEDULES, total: float = 1.5, max_passes: float = 2.0, seed: int = 7) -> DataFrame:
    """Each row with its part in the mix: row (all columns of ``docs``), size, source_size, target, copies, due.

    ``size`` is the text's number of words, 0 for null. ``due`` says which share
    of the source lies before the row. Rows without words are never taken. Null
    is a source like others. Rows equal in id share a bucket, and reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.select(whole_row(docs).alias("row"), F.col(source_col).alias("source"), size.alias("size"),
                       F.shiftrightunsigned(place, 64 - BUCKET_BITS).cast("int").alias("bucket"),
                       (F.shiftrightunsigned(place, 32 - BUCKET_BITS).bitwiseAND(F.lit(2**32 - 1)) / 2**32).alias("within"))
    buckets = pinned(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    plan = pinned(bucket_plan(buckets, source_targets(sizes, schedules, total, max_passes)))
    right = plan.withColumnsRenamed({"source": "of", "bucket": "at"})
    right = F.broadcast(right) if plan.count() <= BROADCAST_ROWS else right
    return rows.join(right, rows.source.eqNullSafe(right.of) & (rows.bucket == right.at)).select(
        "row", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("copies")).otherwise(0).alias("copies"),
        "start", "end", F.try_divide(F.col("offset") + F.col("within") * F.col("bucket_size"), "source_size").alias("due"))


def positions() -> Column:
    """Training positions (0 to 1) of a planned row's copies, first to last; empty for a row that is not taken."""
    passes = F.when(F.col("copies") > 0, F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).otherwise(
        F.array().cast("array<bigint>"))
    return F.transform(passes, position)


def position(nth: Column) -> Column:
    """When the copy of a planned row that the ``nth`` pass (from 0) takes is due."""
    # Solve start * t + (end - start) * t^2 / 2 = used * (start + end) / 2 for the time t, in a form safe for end = start.
    used = F.least(F.lit(1.0), F.try_divide((nth + F.col("due")) * F.col("source_size"), F.col("target")))
    area = used * (F.col("start") + F.col("end"))
    root = F.sqrt(F.col("start") * F.col("start") + (F.col("end") - F.col("start")) * area)
    return F.coalesce(F.try_divide(area, F.col("start") + root), F.lit(0.0))


def schedule(docs: DataFrame, **options) -> DataFrame:
    """The rows of :func:`planned` with ``positions``, sorted by the first; rows that are not taken come last."""
    first = F.try_element_at("positions", F.lit(1))
    return planned(docs, **options).withColumn("positions", positions()).orderBy(first.asc_nulls_last(), "due")


def curriculum(docs: DataFrame, position_col: str | None = None, **options) -> DataFrame:
    """The mix itself: every copy of every taken row of ``docs``, sorted by training position.

    ``options`` are those of :func:`planned`. With ``position_col``, the position
    (0 to 1) is added under that name.
    """
    out = planned(docs, **options).select("row", F.explode(positions()).alias("at")).orderBy("at")
    return out.select("row.*", *([F.col("at").alias(position_col)] if position_col else []))
