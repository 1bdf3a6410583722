"""Cleaning of current records into the typed, decoded, imputed cohort.

Rules: a field is a number only when, trimmed, it is an optional minus, ASCII
digits and optionally a point and digits. Integers are truncated toward zero,
``oldpeak`` is rounded half away from zero to one decimal, codes become labels
(unknown codes give null), ``ca`` gaps are filled with the median of all parsed
values and ``thal`` gaps with the most frequent code (smaller on ties), with an
audit flag per filled value. Out-of-range values stay; checks report them.

The two fill values are one global aggregate (a single row) that reaches the
driver as literals; everything else is one projection over the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartscope import config
from heartscope.functions.labels import age_band, decode, target_label
from heartscope.functions.parse import parse_int, parse_number, parse_rounded

CLEAN_COLUMNS = [
    "record_id", "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang",
    "oldpeak", "slope", "ca", "thal", "num", "target_binary", "ca_was_imputed", "thal_was_imputed",
]

_INT_FIELDS = ["age", "trestbps", "chol", "thalach", "fbs", "exang", "num"]


def fill_values(current: DataFrame) -> dict:
    """Median of parsed ``ca`` and most frequent truncated ``thal`` code over all records."""
    row = current.agg(
        F.median(parse_number("ca")).alias("ca_fill"),
        F.mode(parse_int("thal"), True).alias("thal_fill"),
    ).first()
    return {"ca": row["ca_fill"], "thal": row["thal_fill"]}


#: Cleaned columns that depend on the fill values, and columns made from a delivered field of another name.
FILLED = {"ca", "thal", "ca_was_imputed", "thal_was_imputed"}
_SOURCES = {"target_binary": "num", "ca_was_imputed": "ca", "thal_was_imputed": "thal"}


def source_fields(columns: list[str]) -> list[str]:
    """The columns of a current record that the given cleaned columns are made from."""
    return sorted({"record_id", *[_SOURCES.get(c, c) for c in columns]})


def clean_records(current: DataFrame, fills: dict | None = None, impute: bool = True,
                  columns: list[str] | None = None) -> DataFrame:
    """Typed cohort rows with label and imputation flags, one per current record.

    ``columns`` limits the result to some of them, beside the record id; it may
    name other columns of ``current`` to carry along (e.g. the site). ``current``
    then needs only their ``source_fields``, and fill values are found only for
    columns that use them.
    """
    columns = CLEAN_COLUMNS[1:] if columns is None else columns
    impute = impute and bool(FILLED.intersection(columns))
    fills = fill_values(current) if (impute and fills is None) else (fills or {"ca": None, "thal": None})
    ca_raw, thal_raw = parse_number("ca"), parse_int("thal")
    ca_fill, thal_fill = F.lit(fills["ca"]).cast("double"), F.lit(fills["thal"]).cast("int")
    cols = {f: parse_int(f) for f in _INT_FIELDS}
    cols |= {f: decode(parse_int(f), config.DECODE_MAPS[f]) for f in ["sex", "cp", "restecg", "slope"]}
    cols |= {
        "oldpeak": parse_rounded("oldpeak", 1),
        "ca": F.coalesce(ca_raw, ca_fill).try_cast("int"),
        "thal": decode(F.coalesce(thal_raw, thal_fill), config.THAL_LABELS),
        "target_binary": (parse_int("num") >= 1).cast("int"),
        "ca_was_imputed": (ca_raw.isNull() & ca_fill.isNotNull()).cast("int"),
        "thal_was_imputed": (thal_raw.isNull() & thal_fill.isNotNull()).cast("int"),
    }
    return current.select("record_id", *[cols.get(c, F.col(c)).alias(c) for c in columns])


def band_age(clean: DataFrame) -> DataFrame:
    return clean.select("record_id", "age", age_band("age").alias("age_band"))


def cohort_export(clean: DataFrame) -> DataFrame:
    """Cleaned cohort with label text and age band."""
    return clean.select(*CLEAN_COLUMNS, target_label("target_binary").alias("target_label"),
                        age_band("age").alias("age_band"))


def imputation_audit(clean: DataFrame) -> DataFrame:
    """One row per (column, record) whose value was filled."""
    flags = F.array(
        F.struct(F.lit("ca").alias("column_name"), F.col("ca_was_imputed").alias("flag")),
        F.struct(F.lit("thal").alias("column_name"), F.col("thal_was_imputed").alias("flag")))
    return (clean.select("record_id", F.inline(flags))
            .filter(F.col("flag") == 1).select("column_name", "record_id"))


def feature_value_text(feature: str) -> F.Column:
    """A cleaned feature as display text: labels as stored, integers as digits,
    ``oldpeak`` with one decimal, null as ''."""
    c = F.col(feature)
    if feature in config.CATEGORICAL_FEATURES:
        text = c
    elif feature == "oldpeak":
        text = F.format_string("%.1f", c)
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("")).otherwise(text)


def record_card(clean: DataFrame) -> DataFrame:
    """Each record as (feature_name, value_text) rows, one per feature."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature_name"), feature_value_text(f).alias("value_text"))
                      for f in config.FEATURES])
    return clean.select("record_id", F.inline(pairs))
