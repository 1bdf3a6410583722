"""Stored tables survive stopped writes, stay apart and take in new rows."""

import os

import pytest
from pyspark.sql import functions as F

from heartscope.functions.parse import parse_number
from heartscope.operators import profile, quality
from heartscope.plans import jobs
from heartscope.session import output_root
from heartscope.sources import sinks
from tests import builders


def test_stopped_replacement_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.replace_table(spark.range(3), path)
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        sinks.replace_table(broken, path)
    assert spark.read.parquet(path).count() == 3
    with pytest.raises(sinks.RowCountMismatch):
        sinks.replace_table(spark.range(5), path, expected_rows=6)
    assert spark.read.parquet(path).count() == 3
    assert sinks.replace_table(spark.range(5), path).count() == 5


def test_swap_stopped_between_renames_is_finished(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(4).write.parquet(path + sinks.NEXT)
    assert sinks.table_exists(spark, path)
    assert spark.read.parquet(path).count() == 4


def test_folders_with_one_name_have_outputs_of_their_own(spark):
    assert output_root(spark, "/a/data") != output_root(spark, "/b/data")
    assert output_root(spark, "/a/data/") == output_root(spark, "/a/data")


def test_attribution_store_takes_in_new_rows(spark, tmp_path):
    path = str(tmp_path / "store")
    schema = "model_run_id long, record_id long, feature_name string, feature_value string, shap_value double"
    first = [(1, 1, "age", None, 0.5)]
    jobs.seed_attribution_store(spark, spark.createDataFrame(first, schema), path)
    jobs.seed_attribution_store(spark, spark.createDataFrame([*first, (2, 1, "age", "50", 0.1)], schema), path)
    store = jobs.read_store(spark, path)
    assert store.count() == 2 and dict(store.dtypes)["model_run_id"] == "bigint"


def test_white_space_around_numbers(spark):
    got = spark.createDataFrame([("\t63.0 \n",), ("6 3",)], "x string").select(parse_number("x").alias("x")).collect()
    assert [r.x for r in got] == [63.0, None]


def test_histogram_bins_hold_the_values_between_their_edges(spark):
    rows = [(v, v % 2) for v in range(7, 78)]
    table = spark.createDataFrame([(float(v), t) for v, t in rows], f"age double, {profile.T} int")
    for r in profile.histogram_by_class(table, ["age"]).collect():
        last = r["bin"] == 30
        inside = [v for v, t in rows if t == r[profile.T] and r.bin_lo <= v and (v < r.bin_hi or last)]
        assert r["n"] == len(inside), r


def test_report_lines(spark):
    batch = spark.createDataFrame(
        [(1, "2025-01-01", "ca", "missing_count", 3.0, "d", 1), (2, "2025-01-01", "cp", "unexpected_category", 1.0, "d", 0),
         (3, "2025-01-01", "age", "out_of_range", 0.0, "d", 1)],
        "check_id long, run_timestamp string, column_name string, check_type string, check_value double, "
        "check_detail string, passed int")
    audit = spark.createDataFrame([("ca", i) for i in range(30)], "column_name string, record_id long")
    got = {r.column_name: r for r in quality.report_rows(batch, audit).collect()}
    assert {k: r.status for k, r in got.items()} == {"ca": "note", "cp": "open", "age": "ok"}
    assert got["ca"].n_filled == 30 and got["age"].action is None and got["cp"].action


def test_added_column_reads_null_in_old_rows(spark, tmp_path):
    path = str(tmp_path / "store")
    old = spark.createDataFrame([(1, 7, "age", 0.1), (1, 7, "age", 0.1)],
                                "model_run_id long, record_id long, feature_name string, shap_value double")
    sinks.replace_table(old, path, ["model_run_id"])
    newer = builders.attributions(spark, [(2, 7, "age", "63", 0.2)])
    written = {f: f.stat().st_mtime_ns for f in (tmp_path / "store").rglob("*.parquet")}
    for _ in range(2):
        rows = sorted(map(tuple, jobs.add_feature_values(spark, path, newer).collect()))
        assert rows == [(1, 7, "age", None, 0.1), (1, 7, "age", None, 0.1), (2, 7, "age", "63", 0.2)]
    assert written.items() <= {f: f.stat().st_mtime_ns for f in (tmp_path / "store").rglob("*.parquet")}.items()
    assert spark.read.option("mergeSchema", "true").parquet(path).filter("feature_value is null").count() == 2
    assert sorted(map(tuple, spark.read.parquet(path).select(*old.columns).filter("model_run_id = 1").collect())) == [
        (1, 7, "age", 0.1), (1, 7, "age", 0.1)]
