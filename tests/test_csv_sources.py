"""Delimited-text sources: raw extracts with gap-free ids, header exports, their profile.

The extract lines are made up for the test.
"""

import os
import tempfile

import pytest
from heartscope.plans import jobs
from heartscope.sources import csv_files


def test_text_survives_a_delivery(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up fields with everything that delimited text can trip over.
    odd = [' padded ', 'say "hi"', "a,b", "two\nlines", "cr\rin", "both\r\nends", "\\", 'end\\"', "ünï", '"', "'", "#", None, "", "\t"]
    rows = [(t, None, "x") for t in odd] + [(None, None, None), ("", "", "")]
    table = spark.createDataFrame(rows, "a string, b string, c string").coalesce(1)
    csv_files.write_csv(table, os.path.join(folder, "one"), header=False)
    back = csv_files.read_raw_csv(spark, os.path.join(folder, "one"), ["a", "b", "c"]).orderBy("record_id").collect()
    assert [tuple(r) for r in back] == [(i, *(v or None for v in row)) for i, row in enumerate(rows, 1)]


def test_header_export_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    rows = [("a, with comma", 1, 0.1 + 0.2), ("line\nbreak", 2, None), (" 007 ", 3, 1e-300), (None, 4, -5.0)]
    schema = "s string, n long, x double"
    csv_files.write_csv(spark.createDataFrame(rows, schema), out)
    assert sorted(map(tuple, csv_files.read_header_csv(spark, out, schema).collect()), key=lambda r: r[1]) == rows
    for other in ("s string, n long", "s string, m long, x double"):
        with pytest.raises(ValueError):
            csv_files.read_header_csv(spark, out, other)
    csv_files.write_csv(spark.createDataFrame([], schema), out)
    assert csv_files.read_header_csv(spark, out, schema).count() == 0


def test_bundle_profile(spark):
    table = spark.createDataFrame([(1, "a", 0.0), (2, "a", -0.0), (3, None, None)], "n long, s string, x double")
    got = [tuple(r) for r in jobs.profile_columns("t", table).orderBy("position").collect()]
    assert got == [("t", "n", 1, "bigint", 3, 0, 3), ("t", "s", 2, "string", 3, 1, 1), ("t", "x", 3, "double", 3, 1, 1)]
