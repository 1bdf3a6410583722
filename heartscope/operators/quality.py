"""Data-quality checks over current records.

Every check is a row ``(column_name, check_type, check_value, check_detail,
passed)``; table-level checks use the column name ``__table__``. All counting
checks of a batch share one scan: a single wide aggregate (optionally grouped,
e.g. by site) computes the missing, category, value, range and outlier
counts; duplicates are one more grouped count. Quartile fences come from an
exact ``percentile`` aggregate, which keeps one counter per distinct value,
not every value. Failed checks never raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartscope import config
from heartscope.functions.parse import is_missing_text, parse_number

TABLE = "__table__"
CHECK_COLUMNS = ["column_name", "check_type", "check_value", "check_detail", "passed"]


def _code(field: str) -> F.Column:
    """Parsed number truncated toward zero (wide type, so large codes still count)."""
    return parse_number(field).try_cast("long")


def _fences(current: DataFrame, group: list[str]) -> DataFrame:
    aggs = [F.percentile(parse_number(f), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q_{f}")
            for f in config.CONTINUOUS]
    q = current.groupBy(*group).agg(*aggs) if group else current.agg(*aggs)
    out = list(group)
    for f in config.CONTINUOUS:
        q1, q3 = F.col(f"q_{f}")[0], F.col(f"q_{f}")[1]
        out += [(q1 - 1.5 * (q3 - q1)).alias(f"lo_{f}"), (q3 + 1.5 * (q3 - q1)).alias(f"hi_{f}")]
    return q.select(*out)


def _fmt(x: F.Column) -> F.Column:
    """One decimal, rounded half away from zero on the number's shortest decimal text (no negative zero)."""
    return F.format_string("%.1f", F.round(x, 1) + F.lit(0.0))


def _int_text(v) -> str:
    return str(int(v)) if float(v) == int(v) else str(v)


def check_rows(current: DataFrame, group: list[str] | None = None,
               expected_rows: int | None = None, per_group_row_count: bool = False,
               types: list[str] | None = None, broadcast_max_groups: int = 100_000) -> DataFrame:
    """All 35 checks as rows, per group when ``group`` is given.

    ``expected_rows`` drives the row-count check. With ``per_group_row_count``
    the row-count check reports each group's count and always passes.
    ``types`` restricts the batch to some check types (and skips the passes
    the others would need).
    """
    group = list(group or [])
    types = list(types or config.CHECK_TYPE_ORDER)
    want_iqr = "outlier_iqr" in types
    want_dup = "duplicate_rows" in types
    fences = _fences(current, group) if want_iqr else None
    if not want_iqr:
        data = current
    elif group:
        from heartscope.operators.joins import broadcast_if_small
        data = current.join(broadcast_if_small(fences, broadcast_max_groups), group, "inner")
    else:
        f = fences.first()
        data = current.select("*", *[F.lit(f[c]).cast("double").alias(c) for c in fences.columns])

    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in config.CLINICAL_FIELDS:
        aggs.append(F.count_if(is_missing_text(f)).alias(f"miss_{f}"))
    for f, allowed in config.ALLOWED_CODES.items():
        code = _code(f)
        aggs.append(F.array_sort(F.collect_set(F.when(~code.isin(allowed), code))).alias(f"cat_{f}"))
    for f, allowed in config.ALLOWED_STRINGS.items():
        aggs.append(F.count_if(F.col(f).isNull() | ~F.col(f).isin(allowed)).alias(f"val_{f}"))
    for f, (lo, hi) in config.CLINICAL_RANGES.items():
        x = parse_number(f)
        aggs.append(F.count_if((x < lo) | (x > hi)).alias(f"rng_{f}"))
    for f in config.CONTINUOUS if want_iqr else []:
        x = parse_number(f)
        aggs.append(F.count_if((x < F.col(f"lo_{f}")) | (x > F.col(f"hi_{f}"))).alias(f"iqr_{f}"))
        aggs.append(F.first(F.col(f"lo_{f}")).alias(f"lo_{f}"))
        aggs.append(F.first(F.col(f"hi_{f}")).alias(f"hi_{f}"))
    wide = data.groupBy(*group).agg(*aggs) if group else data.agg(*aggs)

    if want_dup:
        dup = (current.groupBy(*group, *config.CLINICAL_FIELDS).count()
               .groupBy(*group).agg(F.sum(F.col("count") - 1).alias("dups")))
        wide = wide.join(dup, group, "left") if group else _attach_scalar(wide, dup, "dups")
    else:
        wide = wide.withColumn("dups", F.lit(0).cast("long"))

    def row(column, ctype, value, detail, passed):
        return F.struct(F.lit(column).alias("column_name"), F.lit(ctype).alias("check_type"),
                        value.cast("double").alias("check_value"), detail.alias("check_detail"),
                        passed.cast("int").alias("passed"))

    n = F.col("n_rows")
    if per_group_row_count or expected_rows is None:
        rc = row(TABLE, "row_count", n, F.format_string("%d records", n), F.lit(1))
    else:
        rc = row(TABLE, "row_count", n, F.lit(f"Expected {expected_rows} rows"), n == F.lit(expected_rows))
    rows = [rc]
    d = F.coalesce(F.col("dups"), F.lit(0))
    rows.append(row(TABLE, "duplicate_rows", d, F.lit("Copies after the first, ignoring record_id"), d == 0))
    for f in config.CLINICAL_FIELDS:
        m = F.col(f"miss_{f}")
        rows.append(row(f, "missing_count", m,
                        F.format_string("Records without a value: %d", m), F.lit(1)))
    for f in config.ALLOWED_CODES:
        bad = F.col(f"cat_{f}")
        rows.append(row(f, "unexpected_category", F.size(bad),
                        F.when(F.size(bad) == 0, "Unexpected values: none").otherwise(
                            F.concat(F.lit("Unexpected values: "),
                                     F.array_join(F.transform(bad, lambda x: x.cast("string")), ", "))),
                        F.size(bad) == 0))
    for f in config.ALLOWED_STRINGS:
        v = F.col(f"val_{f}")
        rows.append(row(f, "unexpected_value", v,
                        F.format_string("Records with any other text than the allowed: %d", v), v == 0))
    for f, (lo, hi) in config.CLINICAL_RANGES.items():
        v = F.col(f"rng_{f}")
        rows.append(row(f, "out_of_range", v, F.lit(f"Plausible from {_int_text(lo)} to {_int_text(hi)}"), v == 0))
    for f in config.CONTINUOUS if want_iqr else []:
        v = F.col(f"iqr_{f}")
        lo, hi = F.col(f"lo_{f}"), F.col(f"hi_{f}")
        detail = F.when(lo.isNull(), F.lit("No values")).otherwise(
            F.concat(F.lit("Outside ["), _fmt(lo), F.lit(", "), _fmt(hi), F.lit("] (Tukey 1.5*IQR)")))
        rows.append(row(f, "outlier_iqr", v, detail, F.lit(1)))
    out = wide.select(*group, F.inline(F.array(*rows)))
    if len(types) < len(config.CHECK_TYPE_ORDER):
        out = out.filter(F.col("check_type").isin(types))
    return out


def _attach_scalar(wide: DataFrame, one_row: DataFrame, name: str) -> DataFrame:
    value = one_row.first()
    return wide.withColumn(name, F.lit(value[name] if value is not None else 0).cast("long"))


def select_checks(checks: DataFrame, check_type: str) -> DataFrame:
    return checks.filter(F.col("check_type") == check_type).select(*CHECK_COLUMNS)


def stamp_batch(checks: DataFrame, run_timestamp) -> DataFrame:
    """Give every check of a batch the same whole-second timestamp."""
    ts = F.lit(run_timestamp).cast("timestamp")
    return checks.select(F.date_trunc("second", ts).alias("run_timestamp"), *CHECK_COLUMNS)


def latest_batch(history: DataFrame) -> DataFrame:
    """Checks of the newest batch; a batch written twice keeps the smallest check_id per check.

    Raises when the history is empty.
    """
    newest = history.agg(F.max("run_timestamp").alias("ts")).first()["ts"]
    if newest is None:
        raise RuntimeError("the quality history holds no check batch")
    batch = history.filter(F.col("run_timestamp") == F.lit(newest))
    best = F.min_by(F.struct(*[c for c in history.columns if c not in ("column_name", "check_type")]),
                    F.col("check_id"))
    return (batch.groupBy("column_name", "check_type").agg(best.alias("r"))
            .select("r.check_id", "r.run_timestamp", "column_name", "check_type",
                    "r.check_value", "r.check_detail", "r.passed"))


def summary(batch: DataFrame) -> DataFrame:
    """Checks, passes and failures per type plus a total row (check_type null)."""
    return (batch.rollup("check_type")
            .agg(F.count(F.lit(1)).alias("checks"),
                 F.count_if(F.col("passed") == 1).alias("passed"),
                 F.count_if(F.col("passed") == 0).alias("failed"))
            .select("check_type", "checks", "passed", "failed"))


def report_rows(batch: DataFrame, audit: DataFrame) -> DataFrame:
    """The checks of a batch as report lines: the check itself, then type_order, finding, status, action, n_filled.

    ``status`` is ``ok`` if there is nothing to see, ``open`` for a failed check
    and ``note`` for a finding that fails none; ``action`` is null when all is ok.
    ``n_filled`` counts the records whose missing value was filled in; the
    imputation audit lists them.
    """
    from heartscope.functions.labels import literal_map

    def text_of(i: int):
        return F.try_element_at(literal_map({k: v[i] for k, v in config.REPORT_TEXTS.items()}), F.col("check_type"))

    filled = audit.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_filled"))
    order = literal_map({k: i for i, k in enumerate(config.CHECK_TYPE_ORDER)})
    quiet = (F.col("check_value") == 0) | (F.col("check_type") == "row_count")
    status = F.when(F.col("passed") == 0, "open").when(quiet, "ok").otherwise("note")
    return (batch.join(filled, "column_name", "left")
            .withColumn("n_filled", F.when(F.col("check_type") == "missing_count", F.coalesce("n_filled", F.lit(0))))
            .select("check_id", "run_timestamp", *CHECK_COLUMNS, F.try_element_at(order, F.col("check_type")).alias("type_order"),
                    F.concat_ws(" ", F.col("check_value").cast("long"), text_of(0)).alias("finding"),
                    status.alias("status"), F.when(status != "ok", text_of(1)).alias("action"), "n_filled"))
