"""Delimited-text sources and sinks.

Text survives a write and a read unchanged: outer spaces, quotes, commas, line
breaks within a field and non-ASCII letters. Null and empty text are the same in
such files, and both come back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heartscope.operators.joins import broadcast_if_small

#: Quotes within a field are doubled, and no field is trimmed.
FORMAT = {"encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _reader(spark: SparkSession, header: bool):
    return spark.read.options(**FORMAT, header=header, multiLine=True, mode="FAILFAST")


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name) if f.dataType == T.StringType()
                       else F.col(f"`{f.name}`") for f in df.schema])


def read_raw_csv(spark: SparkSession, path: str, names: list[str], id_column: str = "record_id") -> DataFrame:
    """Headerless extracts as text columns, with each record's 1-based position in the whole delivery.

    Files count in the order of their names. A task reads a file from start to end,
    so a record's position in its file is its distance from the file's first
    record; only one number per file is aggregated, and no record is shuffled.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    located = _reader(spark, header=False).schema(schema).csv(path).select(
        F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_pos"), *names)
    files = located.groupBy("_file").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = located.join(broadcast_if_small(offsets), "_file")
    return _empty_as_null(numbered.select((F.col("_pos") + F.col("_shift")).alias(id_column), *names))


def read_header_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A text export with a header row, read with its declared columns; other columns are an error."""
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    found = _reader(spark, header=True).csv(path).columns
    if found != declared.fieldNames():
        raise ValueError(f"{path} has the columns {found}, not {declared.fieldNames()}")
    return _empty_as_null(_reader(spark, header=True).schema(declared).csv(path))


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """UTF-8 text files, replacing an earlier export."""
    df.write.mode("overwrite").options(**FORMAT, header=header, nullValue="", emptyValue="").csv(path)
