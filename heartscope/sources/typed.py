"""The raw intake table with declared types.

Landing keeps every delivered line. Clinical numbers become numbers, so that raw
values can be filtered and summed before any cleaning. Where a typed value does not
give the delivered text back, because of spaces, markers, junk or lost decimals, the
text is kept beside it. Typed values and kept texts together are the whole delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartscope import config
from heartscope.functions.parse import NUMBER_PATTERN, trimmed
from heartscope.sources import intake, sinks

#: Digits in all and after the point of each typed field; vessel count and thal stay text.
TYPES = {"age": (4, 1), "sex": (2, 1), "cp": (2, 1), "trestbps": (5, 1), "chol": (5, 1), "fbs": (2, 1), "restecg": (2, 1),
         "thalach": (5, 1), "exang": (2, 1), "oldpeak": (3, 1), "slope": (2, 1), "num": (10, 0)}


def typed(field: str) -> Column:
    """A text as a number of the field's type, half rounded away from zero; null if it is none or does not fit."""
    digits, scale = TYPES[field]
    text = F.when(trimmed(field).rlike(NUMBER_PATTERN), trimmed(field))
    # One digit beyond the scale decides the rounding, however many follow. Leading zeros take no room.
    decisive = F.regexp_replace(F.regexp_extract(text, rf"^-?[0-9]+(\.[0-9]{{1,{scale + 1}}})?", 0), "^(-?)0+(?=[0-9])", "$1")
    number = F.round(decisive.try_cast(f"decimal(38,{scale + 1})"), scale)
    return number.try_cast(f"decimal({digits},{scale})" if scale else "int")


def typed_lines(landed: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Landed lines with typed clinical fields, ``kept_texts`` (field, text) and ``loaded_at``."""
    values = landed.select("source_file", "line_no", "record_id", *[F.col(f).alias(f"{f}_text") for f in config.CLINICAL_FIELDS],
                           *[typed(f).alias(f) for f in TYPES])
    def kept(field: str) -> Column:
        text = F.col(f"{field}_text")
        lost = text.isNotNull() & ~text.eqNullSafe(F.col(field).cast("string"))
        return F.when(lost, F.struct(F.lit(field).alias("field"), text.alias("text")))

    return values.select("source_file", "line_no", "record_id",
                         *[F.col(f if f in TYPES else f"{f}_text").alias(f) for f in config.CLINICAL_FIELDS],
                         F.array_compact(F.array(*[kept(f) for f in config.CLINICAL_FIELDS if f in TYPES])).alias(
                             "kept_texts"), F.lit(loaded_at).alias("loaded_at"))


def delivered_text(field: str) -> Column:
    """The text that was delivered for a field of the typed table."""
    if field not in TYPES:
        return F.col(field)
    kept = F.filter("kept_texts", lambda k: k["field"] == field)
    return F.when(F.size(kept) > 0, F.get(kept, F.lit(0))["text"]).otherwise(F.col(field).cast("string"))


def land(lines: DataFrame, path: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Replace the typed raw table at ``path`` by all delivered lines, one row per file line, and read it back.

    A load that would lose or repeat a line replaces nothing.
    """
    expected = lines.select("source_file", "line_no").distinct().count()
    rows = typed_lines(intake.landed_lines(lines), loaded_at or dt.datetime.now(dt.timezone.utc))
    return sinks.replace_table(rows, path, expected_rows=expected)
