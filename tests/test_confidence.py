"""Confidence intervals of metrics (all rows are made up for the tests)."""

import datetime as dt

import numpy as np
import pytest

from heartscope.operators import confidence, scores
from heartscope.plans import queries
from tests.builders import predictions, runs

DAY = dt.datetime(2026, 1, 1)


def tables(spark, rows, tasks=3):
    registry = runs(spark, [(run, DAY + dt.timedelta(days=run), kind, 42, None, None, 5, None)
                            for run, kind in ((1, "two_runs"), (2, "two_runs"), (3, "one_class"))])
    return predictions(spark, rows).repartition(tasks), registry


def made_up(run, n, seed=0):
    random = np.random.default_rng(seed)
    labels = random.integers(0, 2, n)
    chances = np.round(np.clip(random.normal(0.35 + 0.3 * labels, 0.2), 0, 1), 2)
    return [(run, i, i % 5, int(p >= 0.5), float(p), int(y)) for i, (p, y) in enumerate(zip(chances, labels, strict=True))]


def test_bounds_agree_with_resampled_rows(spark):
    rows = made_up(2, 150)
    preds, registry = tables(spark, rows + rows[:40] + made_up(1, 20, 5))
    got = {r.metric_name: r for r in confidence.metric_confidence(preds, registry).collect()}
    assert set(got) == set(scores.METRIC_NAMES) and {r.model_run_id for r in got.values()} == {2}

    p, y = np.array([r[4] for r in rows]), np.array([r[5] for r in rows])
    random, drawn = np.random.default_rng(7), {"accuracy": [], "roc_auc": [], "brier_score": [], "recall": []}
    for _ in range(3000):
        at = random.integers(0, len(rows), len(rows))
        q, z = p[at], y[at]
        drawn["accuracy"].append(((q >= 0.5) == z).mean())
        drawn["recall"].append((q[z == 1] >= 0.5).mean())
        drawn["brier_score"].append(((q - z) ** 2).mean())
        apart = q[z == 1][:, None] - q[z == 0][None, :]
        drawn["roc_auc"].append((apart > 0).mean() + (apart == 0).mean() / 2)
    for name, values in drawn.items():
        lower, upper = np.quantile(values, [0.025, 0.975])
        assert got[name].lower == pytest.approx(lower, abs=(upper - lower) / 8), name
        assert got[name].upper == pytest.approx(upper, abs=(upper - lower) / 8), name
        assert got[name].lower < got[name].value < got[name].upper


def test_one_class_empty_tables_and_reruns(spark):
    single = [(3, i, 0, 1, 0.7, 1) for i in range(4)]
    first, second = (sorted(map(tuple, confidence.metric_confidence(*tables(spark, rows, tasks), resamples=130).collect()))
                     for rows, tasks in ((single + made_up(2, 30), 1), (made_up(2, 30)[::-1] + single * 2, 7)))
    assert first == second
    only = {r[2]: r[3:] for r in first if r[0] == "one_class"}
    assert set(only) == set(scores.METRIC_NAMES) - {"roc_auc", "pr_auc"}
    assert only["recall"] == (1.0, 1.0, 1.0)
    assert confidence.metric_confidence(*tables(spark, [])).count() == 0
    with pytest.raises(ValueError, match="resamples"):
        confidence.metric_confidence(*tables(spark, []), resamples=0)


def test_values_are_those_of_the_evaluation(spark, sf_small):
    wide = {r.model_run_id: r for r in queries.evaluate_latest_runs(spark, sf_small).collect()}
    got = queries.metric_confidence(spark, sf_small).collect()
    assert {r.model_run_id for r in got} == set(wide)
    for r in got:
        assert r.value == pytest.approx(wide[r.model_run_id][r.metric_name], abs=1e-9)
        assert r.lower <= r.upper
