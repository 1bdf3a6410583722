"""Record versions, type drift, leaked twins and restated labels on small rows made up for the tests."""

import datetime as dt

import pytest

from heartscope.operators import hindsight
from tests import builders


def at(day):
    return dt.datetime(2026, 1, day)


def test_labels_of_today_judge_the_same_rows(spark):
    clean = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "record_id long, target_binary int")
    rows = [(1, 1, 1, 0, 0.1, 0), (1, 2, 1, 1, 0.9, 1), (1, 3, 1, 1, 0.9, 1), (1, 4, 1, 1, 0.9, 1), (2, 4, 1, 1, 0.9, 1)]
    found = {r.model_run_id: r for r in hindsight.restated_run_metrics(builders.predictions(spark, rows), clean).collect()}
    one = found[1]
    assert (one.records, one.unlabelled_records, one.changed_labels, one.roc_auc_stored, one.roc_auc_restated) == (4, 2, 2, 1, 0)
    assert (found[2].records, found[2].unlabelled_records, found[2].brier_stored) == (1, 1, None)
