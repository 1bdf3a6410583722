"""Column expressions that turn delivered text into numbers.

All of them stay inside Spark's expression engine (no Python UDF), so they
are code-generated and pushed through whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional minus, ASCII digits, optionally a point and more digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text without the ASCII white space around it."""
    return F.trim(col_of(c), F.lit(" \t\n\x0b\f\r"))


def canonical_code(c) -> Column:
    """Trim white space and upper-case ASCII letters only (other letters unchanged)."""
    return F.translate(trimmed(c), _LOWER, _UPPER)


def parse_number(c) -> Column:
    """Trimmed text -> double when it is a plain decimal number, else null."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_int(c) -> Column:
    """Parsed number truncated toward zero to an int; null when not a number or too large."""
    return parse_number(c).try_cast("int")


def parse_rounded(c, scale: int = 1) -> Column:
    """Parsed number rounded half away from zero on its decimal text."""
    t = trimmed(c)
    exact = F.round(t.try_cast("decimal(38,18)"), scale).cast("double")
    return F.when(t.rlike(NUMBER_PATTERN), F.coalesce(exact, F.round(t.try_cast("double"), scale)))


def is_missing_text(c) -> Column:
    """Null, empty after trimming, or exactly '?' after trimming."""
    t = trimmed(c)
    return c_isnull(c) | (t == "") | (t == "?")


def c_isnull(c) -> Column:
    return col_of(c).isNull()
