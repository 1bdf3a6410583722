"""Hand-computed cases for cleaning, bands and quality checks (made-up records)."""

import datetime as dt

from heartscope.operators import clean as clean_ops
from heartscope.operators import quality
from heartscope.plans import queries
from heartscope.sources import intake as intake_src
from tests.builders import intake


def checks_of(spark, rows, **kw):
    cur = intake_src.current_records(intake(spark, rows))
    return {(r["column_name"], r["check_type"]): r
            for r in quality.check_rows(cur, expected_rows=kw.get("expected", len(rows))).collect()}


def test_row_count_fails_when_announced_records_are_missing(spark, sf_small):
    held = queries.dq_row_count(spark, sf_small).collect()[0]
    assert held["passed"] == 1
    short = queries.dq_row_count(spark, sf_small, expected_rows=int(held["check_value"]) + 1).collect()[0]
    assert (short["check_value"], short["passed"]) == (held["check_value"], 0)


def test_age_bands_are_right_closed(spark):
    df = spark.createDataFrame([(i, a) for i, a in enumerate([0, 39, 40, 120, 121, None])], "record_id long, age int")
    bands = [r["age_band"] for r in clean_ops.band_age(df).orderBy("record_id").collect()]
    assert bands == [None, "<40", "40-49", "70+", None, None]
