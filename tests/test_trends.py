"""Trend operators on hand-computed rows."""

import pytest
from pyspark.sql import functions as F

from heartscope.operators import trends


def test_metric_drift(spark):
    rows = [("a", 1, "2025-01-01", "roc_auc", 0.7), ("a", 2, "2025-02-01", "roc_auc", 0.65),
            ("a", 1, "2025-01-01", "brier_score", 0.2), ("a", 3, "2025-03-01", "brier_score", 0.25), ("b", 4, "2025-01-01", "roc_auc", 0.6)]
    table = spark.createDataFrame(rows, "model_type string, model_run_id long, run_timestamp string, metric_name string, metric_value double")
    got = {(r.metric_name, r.model_run_id): r for r in trends.fold_metric_drift(table).collect()}
    assert set(got) == {("roc_auc", 2), ("brier_score", 3)}
    assert (got["roc_auc", 2].change, got["roc_auc", 2].is_regression) == (-0.05, True)
    assert (got["brier_score", 3].previous_run_id, got["brier_score", 3].is_regression) == (1, True)


def test_importance_stability(spark):
    names = [f"f{i:02}" for i in range(13)]
    orders = {1: names, 2: [names[1], names[0], *names[2:]], 3: names[1::-1] + names[:1:-1], 4: ["new"]}
    ranks = [(run, f, i + 1) for run, order in orders.items() for i, f in enumerate(order)]
    importance = spark.createDataFrame(ranks, "model_run_id long, feature_name string, rank_position int")
    runs = spark.createDataFrame([(r, "m", f"2025-0{r}-01") for r in (1, 2, 3, 4, 5)], "model_run_id long, model_type string, run_timestamp string")
    got = {r.model_run_id: r for r in trends.importance_stability(importance, runs).collect()}
    assert got[2].rank_correlation == pytest.approx(0.994505, abs=1e-6)
    assert -1 <= got[3].rank_correlation <= 1
    assert (got[4].features, got[4].rank_correlation) == (0, None)
    assert 5 not in got


def test_site_trend(spark):
    days = {"2025-01-01": 1, "2025-01-31": 2, "2025-03-02": 3}
    rows = [(100 * n + i, t, " s1" if i else "S1", f"c{i}", "missing_count", 0 if i < n else 1)
            for t, n in days.items() for i in range(4)]
    rows += [(999, "2025-01-01", "S1", "c3", "missing_count", 0), (1000, "2025-01-01", "S2", "c0", "row_count", 1)]
    table = spark.createDataFrame(rows, "site_check_id long, run_timestamp string, site_code string, column_name string, "
                                        "check_type string, passed int").withColumn("run_timestamp", F.to_timestamp("run_timestamp"))
    got = sorted(trends.site_quality_trend(table).collect(), key=lambda r: (r.site_code, r.run_timestamp))
    assert [(r.checks, r.failed, r.change, r.slope_30_days) for r in got] == [
        (4, 1, None, 1.0), (4, 2, 1, 1.0), (4, 3, 1, 1.0), (1, 0, None, None)]
