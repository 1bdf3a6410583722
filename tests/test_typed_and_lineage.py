"""The typed raw table gives every delivered text back; the lineage audit names runs by their record sets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from heartscope.operators import lineage
from heartscope.plans import queries
from heartscope.sources import  typed
from tests import builders


def test_audit_names_missing_and_foreign_record_sets(spark):
    def rows(sets):
        return spark.createDataFrame([(run, r) for run, records in sets.items() for r in records], "model_run_id long, record_id long")

    at = dt.datetime(2026, 1, 1)
    runs = builders.runs(spark, [(i, at, t, 42, None, None, 2, None) for i, t in enumerate(
        ["dummy", "random_forest", "logistic_regression", "dummy", "dummy"], 1)])
    given = {1: [1, 2, 3], 2: [1, 2, 3, 4], 3: [5, 6], 4: [7], 9: [8, 9], 8: [8, 9]}
    stores = {"predictions": {1: [3, 2, 1, 1], 2: [1, 2, 3, 4], 3: [8, 9, 9], 4: [7]},
              "metrics": {1: [1, 2, 3], 2: [1, 2], 3: [5, 6, 7], 4: [7], 5: [7]},
              "attributions": {2: [5, 6], 3: [5, 6], 4: [7], 9: [1]}}
    found = lineage.run_lineage_audit(runs, rows(given), {name: rows(sets) for name, sets in stores.items()})
    assert sorted(map(tuple, found.collect())) == [
        (2, "attributions", 4, 4, 2, 3), (2, "metrics", 4, 2, 0, None), (3, "metrics", 2, 0, 1, None),
        (3, "predictions", 2, 2, 2, 8), (5, "metrics", 0, 0, 1, 4)]


def test_audit_of_the_stored_tables_is_a_plan_without_a_join_of_facts(spark, sf_small):
    found = queries.run_lineage_audit(spark, sf_small)
    assert found.filter(F.col("missing_records") + F.col("foreign_records") == 0).isEmpty() and not found.isEmpty()
