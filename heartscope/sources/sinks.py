"""Table sinks: full replace, append and per-partition replace.

A replacing write prepares the new table beside the old one and then swaps
folders, so a stop at any moment leaves the old table or the new one whole. The
replaced folder stays under its own name; how long to keep it is a matter for the
storage's retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Beside a table's folder: its complete successor until the swap, and tables that were replaced.
NEXT, REPLACED = ".next", ".replaced-"


class RowCountMismatch(RuntimeError):
    """The table read back after a write does not hold the rows written."""


def located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = located(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, hsource = located(spark, source)
    if not fs.rename(hsource, located(spark, target)[1]):
        raise OSError(f"{source} could not be renamed to {target}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``; finishes a swap that was stopped halfway."""
    fs, hpath = located(spark, path)
    if not fs.exists(hpath) and fs.exists(located(spark, f"{path}{NEXT}/_SUCCESS")[1]):
        _move(spark, path + NEXT, path)
    return fs.exists(hpath)


def _writer(df: DataFrame, mode: str, partition_by: list[str] | None):
    """A writer whose tasks hold few partitions each; large partitions are dealt to several tasks."""
    if not partition_by:
        return df.write.mode(mode)
    return df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  expected_rows: int | None = None) -> DataFrame:
    """Replace the table at ``path`` and return it read back.

    With ``expected_rows``, a new table that doesn't hold as many rows is an error and replaces nothing.
    """
    spark = df.sparkSession
    table_exists(spark, path)  # the leftover of a stopped swap is a table, not a draft
    _writer(df, "overwrite", partition_by).parquet(path + NEXT)
    if expected_rows is not None:
        check_count(spark.read.parquet(path + NEXT), expected_rows, path)
    fs, hpath = located(spark, path)
    if fs.exists(hpath):
        _move(spark, path, f"{path}{REPLACED}{uuid.uuid4().hex}")
    _move(spark, path + NEXT, path)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Append rows to the table at ``path``, keeping earlier rows."""
    _writer(df, "append", partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are."""
    _writer(df, "overwrite", partition_by).option("partitionOverwriteMode", "dynamic").parquet(path)
    return df.sparkSession.read.parquet(path)


def check_count(df: DataFrame, expected: int, what: str = "table") -> int:
    n = df.count()
    if n != expected:
        raise RowCountMismatch(f"{what}: read back {n} rows, expected {expected}")
    return n
