"""Properties of folds, fold-local encoding, cross-validated models and linear attributions."""

import datetime as dt
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from heartscope.operators import transfer
from heartscope.plans import queries


@pytest.fixture(scope="module")
def cohort(spark, sf_small):
    return queries._clean(spark, sf_small).persist()


def test_held_out_countries_never_teach_their_own_model(spark, cohort):
    placed = cohort.withColumn("country", F.when(F.col("record_id") % 3 > 0, F.concat(F.lit("C"), F.col("record_id") % 3)))
    rows = {r["country"]: r for r in transfer.external_validation(placed).collect()}
    total = cohort.filter("target_binary is not null").count()
    assert set(rows) == {None, "C1", "C2"} and sum(r["records"] for r in rows.values()) == total
    assert all(r["records"] + r["train_records"] == total and r["roc_auc"] > 0.6 for r in rows.values())
    # Turning a country's labels round turns its AUC round, as the scores stay the same.
    turned = placed.withColumn("target_binary", F.when(F.col("country") == "C1", 1 - F.col("target_binary"))
                               .otherwise(F.col("target_binary")))
    other = {r["country"]: r for r in transfer.external_validation(turned).collect()}
    assert other["C1"]["roc_auc"] == pytest.approx(1 - rows["C1"]["roc_auc"], abs=1e-9)
    # A single country has nothing to learn from.
    alone = transfer.external_validation(placed.filter("country = 'C1'")).collect()
    assert [(r["train_records"], r["roc_auc"], r["brier_score"], r["recall"]) for r in alone] == [(0, None, None, None)]
    assert transfer.external_validation(placed.limit(0)).count() == 0


def test_held_out_quality_matches_the_score_metrics(spark):
    rows = [(1, 0.2, 0), (1, 0.2, 1), (1, 0.70001, 1), (1, 0.70002, 0), (1, 0.9, 1), (2, 0.6, 1), (3, 0.1, 0)]
    got = {r["fold"]: r for r in transfer.held_out_quality(spark.createDataFrame(rows, "fold int, p double, y int")).collect()}
    assert got[1]["roc_auc"] == pytest.approx(3.5 / 6)  # of six pairs, three are in order and one is a tie
    assert got[1]["recall"] == pytest.approx(2 / 3)
    assert got[1]["brier_score"] == pytest.approx(sum((p - y) ** 2 for f, p, y in rows if f == 1) / 5)
    assert (got[2]["roc_auc"], got[2]["recall"], got[3]["roc_auc"], got[3]["recall"]) == (None, 1.0, None, 0.0)
