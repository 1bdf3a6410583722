"""Hand-computed evaluation cases (made-up scores)."""

import datetime as dt

import pytest

from heartscope.operators import isotonic, runs as run_ops, scores
from heartscope.operators.attributions import top_drivers
from heartscope.functions.labels import direction
from tests.builders import attributions, predictions, runs

EXAMPLE = [(1, 1, 1, 0, 0.1, 0), (1, 2, 1, 0, 0.4, 0), (1, 3, 1, 0, 0.35, 1), (1, 4, 1, 1, 0.8, 1)]


def one(df, col):
    return df.collect()[0][col]


def test_auc_ap_brier_of_the_small_example(spark):
    p = predictions(spark, EXAMPLE + EXAMPLE[:1])
    assert one(scores.roc_auc(p), "roc_auc") == pytest.approx(0.75)
    assert one(scores.average_precision(p), "average_precision") == pytest.approx(0.833333, abs=1e-6)
    assert one(scores.brier_score(p), "brier_score") == pytest.approx(0.158125)


def test_constant_score_has_auc_half_and_ties_count_half(spark):
    p = predictions(spark, [(1, i, 1, 0, 0.3, i % 2) for i in range(10)])
    assert one(scores.roc_auc(p), "roc_auc") == pytest.approx(0.5)


def test_probability_half_is_class_one(spark):
    p = predictions(spark, [(1, 1, 1, 1, 0.5, 1), (1, 2, 1, 0, 0.4999999, 0)])
    out = {r["record_id"]: r for r in scores.prediction_outcome(p).collect()}
    assert out[1]["predicted_class"] == 1 and out[1]["outcome"] == "true_positive"
    assert out[2]["outcome"] == "true_negative"
    m = scores.classification_metrics(p).collect()[0]
    assert m["accuracy"] == 1.0


def test_known_counts_give_known_rates(spark):
    rows = []
    rid = 0
    for cls, label, n in [(1, 1, 110), (1, 0, 19), (0, 0, 145), (0, 1, 29)]:
        for _ in range(n):
            rid += 1
            rows.append((1, rid, 1, cls, 0.9 if cls else 0.1, label))
    m = scores.classification_metrics(predictions(spark, rows)).collect()[0]
    assert (round(m["accuracy"], 6), round(m["precision"], 6), round(m["recall"], 6), round(m["f1"], 6)) == \
        (0.841584, 0.852713, 0.791367, 0.820896)


def test_one_class_fold_has_no_rank_metrics(spark):
    rows = [(1, 1, 1, 0, 0.2, 0), (1, 2, 1, 0, 0.3, 0), (1, 3, 2, 0, 0.2, 0), (1, 4, 2, 1, 0.9, 1)]
    long = scores.cv_metrics_long(predictions(spark, rows)).collect()
    fold1 = {r["metric_name"] for r in long if r["fold"] == 1}
    assert "roc_auc" not in fold1 and "pr_auc" not in fold1 and "accuracy" in fold1
    pooled = {r["metric_name"] for r in long if r["fold"] is None}
    assert {"roc_auc", "pr_auc"} <= pooled


def test_roc_area_equals_auc(spark):
    import random

    rng = random.Random(4)
    rows = [(r, i, 1, 0, round(rng.random(), 2), rng.randint(0, 1)) for r in (1, 2) for i in range(200)]
    p = predictions(spark, rows)
    auc = {r["model_run_id"]: r["roc_auc"] for r in scores.roc_auc(p).collect()}
    area = {r["model_run_id"]: r["area"] for r in scores.curve_area(scores.roc_curve(p), scores.pr_curve(p))
            .filter("curve = 'roc'").collect()}
    for run in auc:
        assert area[run] == pytest.approx(auc[run], abs=1e-12)


def test_subgroups_need_ten_rows_and_both_classes(spark):
    rows = [("a", 0.1 * (i % 9), i % 2) for i in range(9)] + [("b", 0.1 * (i % 9), i % 2) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, predicted_probability double, true_label int")
    out = scores.subgroup_metrics(df, ["g"]).collect()
    assert [r["g"] for r in out] == ["b"]


def test_isotonic_map_is_monotone_and_keeps_the_positive_rate(spark):
    import random

    rng = random.Random(9)
    rows = [(1, i, 1, 0, round(rng.random(), 3), int(rng.random() < 0.4)) for i in range(300)]
    p = predictions(spark, rows)
    m = isotonic.calibration_map(p).orderBy("score").collect()
    cal = [r["calibrated"] for r in m]
    assert all(a <= b + 1e-12 for a, b in zip(cal, cal[1:]))
    counts = {}
    for _, _, _, _, s, y in rows:
        counts.setdefault(s, []).append(y)
    weighted = sum(r["calibrated"] * len(counts[r["score"]]) for r in m) / len(rows)
    assert weighted == pytest.approx(sum(y for *_, y in rows) / len(rows), abs=1e-9)


def test_zero_attribution_is_neutral_and_not_a_driver(spark):
    a = attributions(spark, [(1, 1, "age", "63", 0.0), (1, 1, "sex", "male", 0.2), (1, 1, "cp", "x", -0.1)])
    d = {(r["direction"], r["feature_name"]) for r in top_drivers(a).collect()}
    assert d == {("up", "sex"), ("down", "cp")}
    assert a.select(direction("shap_value").alias("d")).filter("shap_value = 0").collect()[0]["d"] == "neutral"


def test_record_summary_keeps_records_without_runs(spark):
    clean = spark.createDataFrame([(1, 50, "male", "asymptomatic", 1)],
                                  "record_id long, age int, sex string, cp string, target_binary int")
    empty_runs = runs(spark, [])
    out = run_ops.record_summary_view(clean, predictions(spark, []), empty_runs).collect()
    assert len(out) == 1 and out[0]["model_run_id"] is None


def test_latest_run_ties_go_to_the_greater_id(spark):
    ts = dt.datetime(2026, 1, 1)
    r = runs(spark, [(1, ts, "dummy", 42, None, None, 10, None), (2, ts, "dummy", 42, None, None, 10, None)])
    assert run_ops.latest_run_per_model(r).collect()[0]["model_run_id"] == 2


def test_register_run_writes_sorted_json(spark):
    ts = dt.datetime(2026, 1, 1)
    r = runs(spark, [(5, ts, "dummy", 42, None, None, 10, None)])
    out = run_ops.register_run(r, "logistic_regression", 42, None, {"solver": "lbfgs", "C": 1.0}, 10, None, ts)
    new = out.filter("model_run_id = 6").collect()[0]
    assert new["hyperparameters"] == '{"C": 1.0, "solver": "lbfgs"}'
    empty = run_ops.register_run(runs(spark, []), "dummy", 1, None, None, None, None, ts)
    assert empty.collect()[0]["model_run_id"] == 1
