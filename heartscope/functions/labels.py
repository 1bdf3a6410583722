"""Column expressions for codes, bands and outcome labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from heartscope import config
from heartscope.functions.parse import col_of


def literal_map(mapping: dict) -> Column:
    """A dictionary as a literal MapType column (small, compiled into the plan)."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def decode(code, mapping: dict) -> Column:
    """Code -> label; unknown or null codes give null."""
    return F.try_element_at(literal_map(mapping), col_of(code))


def age_band(age, edges=None, labels=None) -> Column:
    """Right-closed bands: (e0, e1] -> labels[0], ...; outside (e0, e_last] gives null."""
    edges = edges or config.AGE_BAND_EDGES
    labels = labels or config.AGE_BAND_LABELS
    a = col_of(age)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (a > lo) & (a <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def risk_band(probability, edges=None, labels=None) -> Column:
    """Gauge band of a probability in percent; bands are closed on the left, the top edge included."""
    edges = edges or config.RISK_BAND_EDGES
    labels = labels or config.RISK_BAND_LABELS
    pct = col_of(probability) * 100
    expr = None
    last = len(labels) - 1
    for i, (lo, hi, label) in enumerate(zip(edges[:-1], edges[1:], labels)):
        cond = (pct >= lo) & ((pct < hi) if i < last else (pct <= hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def target_label(target) -> Column:
    t = col_of(target)
    return F.when(t == 1, "disease").when(t == 0, "no disease")


def predicted_class(probability, threshold: float = config.DEFAULT_THRESHOLD) -> Column:
    """Class 1 when probability >= threshold (0.5 exactly gives 1)."""
    return (col_of(probability) >= F.lit(threshold)).cast("int")


def outcome(pred_class, label) -> Column:
    p, y = col_of(pred_class), col_of(label)
    return (F.when((p == 1) & (y == 1), "true_positive")
            .when((p == 1) & (y == 0), "false_positive")
            .when((p == 0) & (y == 0), "true_negative")
            .when((p == 0) & (y == 1), "false_negative"))


def direction(value) -> Column:
    v = col_of(value)
    return F.when(v > 0, "increases risk").when(v < 0, "decreases risk").when(v == 0, "neutral")


def display_name(name) -> Column:
    """snake_case -> Title Case."""
    return F.initcap(F.translate(col_of(name), "_", " "))


def feature_label(feature) -> Column:
    """Display name of a feature, falling back to the feature code."""
    return F.coalesce(F.try_element_at(literal_map(config.FEATURE_LABELS), col_of(feature)), col_of(feature))


def value_label(feature, value) -> Column:
    """Plain-language value: a known label, else a unit template, else the value itself."""
    f, v = col_of(feature), col_of(value)
    known = F.try_element_at(
        literal_map({f"{k[0]}={k[1]}": lab for k, lab in config.VALUE_LABELS.items()}),
        F.concat(f, F.lit("="), v))
    unit = None
    for feat, template in config.FEATURE_UNITS.items():
        pre, post = template.split("{}")
        cond = f == feat
        piece = F.concat(F.lit(pre), v, F.lit(post))
        unit = F.when(cond, piece) if unit is None else unit.when(cond, piece)
    readable = F.translate(v, "_", " ")
    return F.when(v.isNull() | (v == ""), F.lit("")).otherwise(F.coalesce(known, unit, readable))
