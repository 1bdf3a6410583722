"""Continuous landing of intake lines.

Both jobs read delivered lines as a file stream and write each micro-batch
into a batch-keyed delta table (``batch_id=<n>`` partitions, replaced as a
whole). A micro-batch that is replayed after a restart rewrites its own
partition, so the sink is exactly-once together with the stream checkpoint.
Readers reduce the delta table with an associative aggregate, so the result
does not depend on how lines were split into batches.

* current records: each batch is reduced to one row per record id
  (``max_by`` on the version order); the same reduction merges new batches
  into the stored current table.
* daily site counts: late lines (no exam time, or received more than 30
  days after the exam) go to a quarantine with their lag; on-time lines are
  kept by (source_file, line_no). When the stream is drained, the days that new
  lines fall on are counted again per site, copies once; other days keep their
  stored counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartscope import config
from heartscope.functions.parse import canonical_code, parse_number
from heartscope.sources import intake as intake_src
from heartscope.sources import sinks
from heartscope.sources.tables import INTAKE_SCHEMA
from heartscope.streaming.summaries import updated_summary, write_batch

LATE_SECONDS = 30 * 86_400


def file_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in a folder as a stream; ``source`` is the folder, or a file in it."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet") and not sinks.is_folder(spark, source):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def read_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, INTAKE_SCHEMA, max_files_per_trigger)


def fold_in_deltas(spark: SparkSession, out_dir: str) -> DataFrame:
    """Merge new deltas into the stored current-record table, and return it.

    Each version of the table is a ``through_batch=<n>`` partition that holds all
    batches up to n. So a merge reads the newest version and later deltas only,
    and one that is stopped leaves the older version in place.
    """
    deltas_path, stored_path = os.path.join(out_dir, "current_deltas"), os.path.join(out_dir, "current_records")
    if not sinks.table_exists(spark, deltas_path):
        return spark.createDataFrame([], INTAKE_SCHEMA)
    deltas = spark.read.parquet(deltas_path)
    newest = deltas.agg(F.max("batch_id")).first()[0]
    through, older = -1, deltas.limit(0)
    if sinks.table_exists(spark, stored_path):
        stored = spark.read.parquet(stored_path)
        through = stored.agg(F.max("through_batch")).first()[0]
        older = stored.filter(F.col("through_batch") == through)
    if newest > through:
        merged = intake_src.current_records(deltas.filter(F.col("batch_id") > through).select(*config.INTAKE_COLUMNS)
                                            .unionByName(older.select(*config.INTAKE_COLUMNS)))
        sinks.replace_partitions(merged.withColumn("through_batch", F.lit(newest).cast("long")), stored_path,
                                 ["through_batch"])
        through = newest
    return spark.read.parquet(stored_path).filter(F.col("through_batch") == through).select(*config.INTAKE_COLUMNS)


def run_intake_upsert(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, once: bool = True) -> DataFrame:
    """Stream lines into the current-record deltas; when drained, merge them into the current table and return it."""
    deltas = os.path.join(out_dir, "current_deltas")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_batch(intake_src.current_records(batch), deltas, batch_id)

    writer = (read_lines_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    if not once:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return fold_in_deltas(spark, out_dir)


def utc_date(ts: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86_400).cast("int"))


def _lag_seconds() -> F.Column:
    micros = F.unix_micros("received_at") - F.unix_micros("exam_time")
    return (micros / F.lit(1_000_000)).cast("long")


def _late() -> F.Column:
    micros = F.unix_micros("received_at") - F.unix_micros("exam_time")
    return F.col("exam_time").isNull() | (micros > F.lit(LATE_SECONDS * 1_000_000))


def daily_counts_from_lines(ontime: DataFrame) -> DataFrame:
    """(site, exam day) -> lines, distinct records, positive lines; copies of a line counted once."""
    d = ontime.dropDuplicates(["source_file", "line_no"])
    return d.groupBy("site_code", "exam_day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("record_id").alias("records"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("long").alias("positives"))


def run_daily_site_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream lines, quarantine late ones, and return the per-site daily counts when drained."""
    ontime_path = os.path.join(out_dir, "ontime_lines")
    late_path = os.path.join(out_dir, "late_quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(
            "source_file", "line_no", "record_id", canonical_code("site_code").alias("site_code"),
            "exam_time", "received_at", utc_date("exam_time").alias("exam_day"),
            (parse_number("num") >= 1).cast("int").alias("positive"),
            _late().alias("late"), _lag_seconds().alias("lag_seconds")).persist()
        try:
            ontime = b.filter(~F.col("late")).drop("late", "lag_seconds")
            late = b.filter(F.col("late")).drop("late").dropDuplicates(["source_file", "line_no"])
            for lines, path in ((ontime, ontime_path), (late, late_path)):
                if not lines.isEmpty():
                    write_batch(lines, path, batch_id)
        finally:
            b.unpersist()

    (read_lines_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(handle)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    counts = updated_summary(spark, ontime_path, os.path.join(out_dir, "daily_counts"), "exam_day",
                             daily_counts_from_lines)
    if counts is None:
        return spark.createDataFrame([], "site_code string, exam_day date, lines long, records long, positives long")
    return counts.select("site_code", "exam_day", "lines", "records", "positives")
