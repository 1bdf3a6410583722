"""Shared pieces of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heartscope.session import cut_lineage
from heartscope.sources.tables import read_table

#: A run of ASCII white space, and a word between such runs.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def pinned(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the session's shared checkpoint folder.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    warehouse = df.sparkSession.conf.get("spark.sql.warehouse.dir")
    return cut_lineage(df, f"{warehouse.rstrip('/')}/checkpoints")


def small(df: DataFrame, most: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows; it should be cheap to count."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """True for the rows of one fold: CRC-32 of the id's decimal text modulo ``folds``."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that an operator's own columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])
