"""Landing of delivered extract lines and the current-record table.

A delivered line is identified by (source_file, line_no); a file delivered
twice lands once. A screening record is identified by record_id; a later
correction (greater received_at, then greater (source_file, line_no)) replaces
the earlier version. The reduction is a ``max_by`` aggregate, which is
associative, commutative and idempotent: the current table does not depend on
the order or batching of lines, and re-applying lines changes nothing. It is
map-side combined, so a hot record or site never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartscope import config
from heartscope.functions.parse import canonical_code
from heartscope.sources import sinks
from heartscope.sources.tables import INTAKE_SCHEMA

VERSION_ORDER = ["received_at", "source_file", "line_no"]


def read_intake(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered lines with the explicit all-text schema of the clinical fields."""
    return spark.read.schema(INTAKE_SCHEMA).parquet(path)


def canonical_lines(lines: DataFrame) -> DataFrame:
    """Lines with site_code trimmed and upper-cased (ASCII letters only)."""
    return lines.select(
        *[canonical_code("site_code").alias("site_code") if c == "site_code" else F.col(c)
          for c in config.INTAKE_COLUMNS])


def landed_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct (source_file, line_no); clinical text kept verbatim."""
    return canonical_lines(lines).dropDuplicates(["source_file", "line_no"])


def current_records(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record_id: its latest version.

    Identical copies of a line cannot change a ``max_by``, so the landed-line
    de-duplication is not needed first; this is one map-side-combined shuffle.
    ``columns`` limits the carried columns (the scan then reads only those and
    the version order).
    """
    canon = canonical_lines(lines)
    wanted = columns or config.INTAKE_COLUMNS
    others = [c for c in config.INTAKE_COLUMNS if c != "record_id" and c in wanted]
    best = F.max_by(F.struct(*others), F.struct(*VERSION_ORDER))
    return (canon.groupBy("record_id").agg(best.alias("r"))
            .select("record_id", *[F.col(f"r.{c}").alias(c) for c in others]))


def current_ids(lines: DataFrame) -> DataFrame:
    """Ids that have a current version: every delivered record id."""
    return lines.select("record_id").distinct()


def upsert_current(current: DataFrame | None, new_lines: DataFrame) -> DataFrame:
    """Merge new lines into a current-record table: new ids are inserted, older versions replaced."""
    if current is None:
        return current_records(new_lines)
    return current_records(current.select(*config.INTAKE_COLUMNS).unionByName(
        new_lines.select(*config.INTAKE_COLUMNS)))


def ingest(spark: SparkSession, lines_path: str, out_path: str) -> DataFrame:
    """Land delivered lines as the raw intake table, replacing its previous content.

    The row count read back must equal the number of distinct (source_file, line_no).
    Rerunning after a stop rewrites the same rows.
    """
    landed = landed_lines(read_intake(spark, lines_path))
    expected = landed.select("source_file", "line_no").distinct().count()
    return sinks.replace_table(landed, out_path, expected_rows=expected)


def refresh_current(spark: SparkSession, new_lines: DataFrame, table_path: str,
                    checkpoint_fallback: str) -> DataFrame:
    """Upsert lines into the stored current-record table at ``table_path``.

    The merged table is checkpointed before the overwrite so the write never
    reads the files it replaces; a stop before the commit leaves the old
    table, and rerunning the same lines gives the same table.
    """
    from heartscope.session import cut_lineage

    existing = spark.read.parquet(table_path) if sinks.table_exists(spark, table_path) else None
    merged = cut_lineage(upsert_current(existing, new_lines), checkpoint_fallback)
    expected = merged.count()
    return sinks.replace_table(merged, table_path, expected_rows=expected)
