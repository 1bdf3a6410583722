"""Streams give the batch answer for any split and survive restarts; jobs rerun idempotently.

All intake lines here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

from heartscope.plans import refresh
from heartscope.streaming import predictions as stream_preds
from tests.builders import intake, predictions


def _land(spark, rows, folder, parts):
    df = intake(spark, rows)
    for k in range(parts):
        df.filter(f"line_no % {parts} = {k}").coalesce(1).write.mode("append").parquet(folder)


def test_prediction_monitor_counts_repeats_once_across_batches(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(base, "landing")
    rows = [(1, i, 1, 0, i / 10, i % 2) for i in range(10)]
    predictions(spark, rows[:6]).coalesce(1).write.parquet(src, mode="append")
    predictions(spark, rows[4:]).coalesce(1).write.parquet(src, mode="append")
    out = stream_preds.run_prediction_monitor(spark, src, os.path.join(base, "o"), os.path.join(base, "c"),
                                              max_files_per_trigger=1).collect()[0]
    assert out["tn"] + out["fp"] + out["fn"] + out["tp"] == 10
    brier = sum((p - y) ** 2 for *_, p, y in rows) / 10
    assert abs(out["brier_score"] - brier) < 1e-12


def test_refresh_resumes_after_a_failure(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    try:
        refresh.refresh(spark, sf_small, out, "r1", fail_after="current_records")
    except RuntimeError:
        pass
    ledger = refresh.refresh(spark, sf_small, out, "r1").collect()
    stages = sorted((r["stage_order"], r["stage"]) for r in ledger)
    assert [s for _, s in stages] == refresh.STAGES


def _drop_last_commit(ckpt):
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last
