"""Joins and key checks that stay within bounded memory, on rows made up for the tests."""

import datetime as dt

import pytest

from heartscope.operators import attributions, joins, runs
from tests import builders


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_cards_are_not_broadcast(spark):
    attrs = builders.attributions(spark, [(1, 1, "age", None, 0.1), (1, 2, "age", "40", 0.2), (1, 3, "age", None, 0.3)])
    card = spark.createDataFrame([(1, "age", "50"), (2, "age", "60")], "record_id long, feature_name string, value_text string")
    found = attributions.backfill_feature_values(attrs, card)
    assert "Broadcast" not in plan(found)
    assert {r.record_id: r.feature_value for r in found.collect()} == {1: "50", 2: "40", 3: None}


@pytest.fixture
def stored(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    at = dt.datetime(2026, 1, 1)
    registry = builders.runs(spark, [(1, at, "dummy", 42, None, None, 2, None), (2, at, "dummy", 42, None, None, None, None)])
    rows = [(run, record, 1, 0, 0.5, 1) for run in (1, 2, 3) for record in range(20)]
    return registry, builders.predictions(spark, rows + rows[:5] + [(1, 30, 3, 2, 1.5, 0)])


def test_pruned_predictions_are_dealt_into_bounded_tasks(spark, stored):
    registry, preds = stored
    kept = runs.cascade_prune(preds, registry, spark.range(1, 100).withColumnRenamed("id", "record_id").filter("record_id <> 30"))
    assert sorted((r.model_run_id, r.record_id) for r in kept.collect()) == [(run, i) for run in (1, 2) for i in range(1, 20)]
    # 46 rows belong to known runs.
    assert "Broadcast" not in plan(kept) and "hashpartitioning(record_id" in plan(kept) and ", 5), REPARTITION_BY_NUM" in plan(kept)
