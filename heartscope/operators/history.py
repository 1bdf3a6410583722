"""What delivered lines say over time: versions of each record, and drifting column types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heartscope import config
from heartscope.functions.parse import is_missing_text, parse_number, trimmed
from heartscope.sources.intake import VERSION_ORDER

#: Types from narrow to wide.
TYPES = ("bigint", "double", "string")


def record_history(landed: DataFrame) -> DataFrame:
    """Every version of each record: its period of validity, the fields that changed, its lines and clinical texts.

    A line that repeats the clinical texts of the line before it belongs to the same
    version. The last version has no end.
    """
    fields = config.CLINICAL_FIELDS
    in_time = Window.partitionBy("record_id").orderBy(*VERSION_ORDER)
    texts = F.struct(*fields)
    before = landed.select("record_id", *VERSION_ORDER, *fields, F.lag(texts).over(in_time).alias("before"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"before.{f}")), F.lit(f)) for f in fields]))
    first = F.col("before").isNull()
    marked = before.withColumn("changed_fields", F.when(first, F.array().cast("array<string>")).otherwise(changed))
    starts = F.col("before").isNull() | (F.size("changed_fields") > 0)
    numbered = marked.withColumn("version", F.count_if(starts).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    opening = F.min_by(F.struct("received_at", "changed_fields", *fields), F.struct(*VERSION_ORDER))
    versions = numbered.groupBy("record_id", "version").agg(opening.alias("v"), F.count(F.lit(1)).alias("lines"))
    following = F.lead("v.received_at").over(Window.partitionBy("record_id").orderBy("version"))
    return versions.select("record_id", F.col("version").cast("int"), F.col("v.received_at").alias("valid_from"),
                           following.alias("valid_to"), "v.changed_fields", "lines", *[f"v.{f}" for f in fields])


def width(field: str) -> Column:
    """Place in :data:`TYPES` of the narrowest type that holds a text; null for missing ones."""
    text = trimmed(field)
    whole = text.rlike("^-?[0-9]+$") & text.try_cast("bigint").isNotNull()
    return F.when(~is_missing_text(field), F.when(whole, 0).when(parse_number(field).isNotNull(), 1).otherwise(2))


def extract_type_drift(landed: DataFrame) -> DataFrame:
    """The type that each site's texts of a clinical field have, beside the declared one, and the first that is wider."""
    values = landed.select("site_code", *VERSION_ORDER, F.inline(F.array(*[
        F.struct(F.lit(f).alias("field_name"), F.lit(0 if f == "num" else 1).alias("declared"), width(f).alias("width"),
                 trimmed(f).alias("text")) for f in config.CLINICAL_FIELDS])))
    drifted = F.col("width") > F.col("declared")
    earliest = F.min(F.when(drifted, F.struct(*VERSION_ORDER, "text")))
    found = values.groupBy("site_code", "field_name", "declared").agg(
        F.count("width").alias("filled_lines"), F.max("width").alias("widest"), F.count_if(drifted).alias("drifted_lines"),
        earliest.alias("first"))

    def named(place: str) -> Column:
        return F.get(F.array(*map(F.lit, TYPES)), F.col(place))

    return found.select("site_code", "field_name", "filled_lines", named("widest").alias("inferred_type"),
                        named("declared").alias("declared_type"), "drifted_lines",
                        F.col("first.received_at").alias("first_drift_at"), F.col("first.text").alias("example"))
