"""Exact quantiles against NumPy's, on values made up for the test."""

import numpy as np
import pytest

from heartscope.operators import ranks


def test_quantiles_of_hot_tiny_and_null_groups(spark):
    deal = np.random.default_rng(4)
    groups = {"hot": deal.normal(size=5000).round(2), "one": [7.5], "two": [1.0, -2.0], None: deal.exponential(size=31), "": [0.0] * 9}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("hot", None), ("none", None)]
    shares = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    given = spark.createDataFrame(rows, "name string, x double").repartition(7)
    found = {r.name: r for r in ranks.exact_quantiles(given, ["name"], "x", shares).collect()}
    assert set(found) == set(groups)
    for name, values in groups.items():
        assert found[name].n == len(values)
        assert found[name].quantiles == pytest.approx(np.quantile(values, shares).tolist(), abs=1e-12)
    assert ranks.exact_quantiles(given.limit(0), ["name"], "x", shares).count() == 0


def test_places_count_up_in_order(spark):
    given = spark.range(1000).selectExpr("id % 37 as a", "id").repartition(6).orderBy("a", "id")
    rows = sorted((r.place, r.a, r.id) for r in ranks.numbered(given, "place").collect())
    assert [r[0] for r in rows] == list(range(1, 1001)) and [r[1:] for r in rows] == sorted(r[1:] for r in rows)
