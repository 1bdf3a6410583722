"""Densities from summed moments equal the sum over all values."""

import math

import numpy as np
import pytest

from heartscope.operators import profile


def _direct(v, x):
    h = 0.9 * np.std(v, ddof=1) * len(v) ** -0.2
    z = (x[:, None] - v[None, :]) / h
    return np.exp(-0.5 * z * z).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))


def test_densities_match_the_direct_sum_also_far_from_all_values(spark):
    rng = np.random.default_rng(7)
    groups = {
        "smooth": rng.normal(120, 15, 3000),
        "whole numbers": np.round(rng.normal(50, 9, 3000)),
        "outliers": np.concatenate([rng.normal(0, 1e-3, 2000), [900.0, -40.0]]),
        "two": np.array([1.0, 2.0]),
        "one": np.array([1.0]),
        "constant": np.full(5, 3.0),
    }
    rows = [(name, float(x)) for name, v in groups.items() for x in v]
    got = profile.kde(spark.createDataFrame(rows, "name string, value double"), ["name"]).toPandas()
    assert set(got["name"]) == {"smooth", "whole numbers", "outliers", "two"}
    for name, part in got.groupby("name"):
        part, v = part.sort_values("point"), groups[name]
        assert list(part["point"]) == list(range(1, 201)) and set(part["n"]) == {len(v)}
        expected = _direct(v, part["x"].to_numpy())
        assert part["density"].to_numpy() == pytest.approx(expected, rel=1e-9, abs=1e-290)
