"""Queries without reference SQL, checked against direct computations in pandas and NumPy."""

import math
import numpy as np
import pytest
from heartscope.operators.clean import CLEAN_COLUMNS
from heartscope.plans import queries


def _median(v):
    v = np.sort(v)
    return (v[(len(v) - 1) // 2] + v[len(v) // 2]) / 2


def test_approximate_auc_is_within_half_a_percent(spark, sf_small):
    exact = {r["model_run_id"]: r["roc_auc"] for r in queries.roc_auc(spark, sf_small).collect()}
    approx = {r["model_run_id"]: r["roc_auc_approx"] for r in queries.approx_roc_auc(spark, sf_small).collect()}
    assert set(exact) == set(approx)
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.005 * exact[k]


def test_approximate_distinct_records_within_five_percent(spark, sf_small):
    import duckdb

    got = {r["site_code"]: r["records_approx"] for r in queries.approx_distinct_records_by_site(spark, sf_small).collect()}
    exact = dict(duckdb.sql(
        f"SELECT upper(trim(site_code)), count(DISTINCT record_id) FROM '{sf_small}/intake_lines.parquet' GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for k in exact:
        assert abs(got[k] - exact[k]) <= 0.05 * exact[k]
