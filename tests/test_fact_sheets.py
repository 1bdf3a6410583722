"""Field descriptions, model comparison and record scoring on small hand-computed tables."""

import datetime as dt

import pytest
from heartscope.operators import comparison
from tests import builders


def _runs(spark, *types):
    return builders.runs(spark, [(i, dt.datetime(2026, 1, i), t, 42, None, None, 10, None) for i, t in enumerate(types, 1)])


def test_equal_scores_have_no_standard_error(spark):
    scores = [(1, 0.9, 1), (2, 0.6, 1), (3, 0.6, 0), (4, 0.1, 0)]
    rows = [(run, rec, 1, int(p >= 0.5), p if run < 3 else 0.0, y) for run in (1, 2, 3) for rec, p, y in scores]
    got = {(r.model_a, r.model_b): r for r in comparison.model_auc_comparison(
        builders.predictions(spark, rows), _runs(spark, "a", "b", "c")).collect()}
    assert (got["a", "b"].auc_difference, got["a", "b"].standard_error, got["a", "b"].z_score) == (0.0, 0.0, None)
    # Against a constant score, wins differ by 1/2 or 1/4 per record: variance 1/32 in both classes.
    assert (got["a", "c"].auc_a, got["a", "c"].auc_b) == (0.875, 0.5)
    assert got["a", "c"].standard_error == pytest.approx((1 / 32) ** 0.5)


def test_threshold_meets_recall_exactly(spark):
    rows = [(1, i, 1, 1, i / 20, 1) for i in range(1, 21)] + [(2, 1, 1, 0, 0.0, 1), (2, 2, 1, 0, 0.0, 0), (3, 1, 1, 0, 0.2, 0)]
    args = builders.predictions(spark, rows), _runs(spark, "a", "b", "c")
    got = {r.model_type: r for r in comparison.threshold_for_recall(*args).collect()}
    assert (got["a"].threshold, got["a"].recall) == (0.2, 0.85)
    assert (got["b"].threshold, got["b"].recall, got["b"].precision) == (0.0, 1.0, 0.5)
    assert "c" not in got
    with pytest.raises(ValueError):
        comparison.threshold_for_recall(*args, target_recall=0)
