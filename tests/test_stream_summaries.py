"""Stored summaries follow landed batches and read only the groups that changed (all rows are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F
from heartscope.streaming import predictions as stream_preds
from heartscope.streaming.summaries import updated_summary, write_batch
from tests.builders import predictions


def test_only_groups_with_new_rows_are_summed_up_again(spark, tmp_path):
    landed, summary, read = str(tmp_path / "landed"), str(tmp_path / "summary"), []

    def totals(rows):
        read.append(sorted(r["day"] for r in rows.select("day").distinct().collect()))
        return rows.dropDuplicates(["day", "id"]).groupBy("day").agg(F.sum("v").alias("total"))

    def land(rows, batch):
        write_batch(spark.createDataFrame(rows, "day long, id long, v long"), landed, batch)
        return {r["day"]: r["total"] for r in updated_summary(spark, landed, summary, "day", totals).collect()}

    assert updated_summary(spark, landed, summary, "day", totals) is None
    assert land([(1, 1, 5), (2, 1, 7)], 0) == {1: 5, 2: 7}
    assert land([(2, 1, 7), (2, 2, 1), (3, 1, 4)], 1) == {1: 5, 2: 8, 3: 4}
    assert land([(2, 1, 7), (2, 2, 1), (3, 1, 4)], 1) == {1: 5, 2: 8, 3: 4}  # the batch ran again after a stop
    assert read == [[1, 2], [2, 3]]


def test_several_batches_since_the_last_update_are_all_taken_in(spark, tmp_path):
    landed, summary = str(tmp_path / "landed"), str(tmp_path / "summary")

    def count(rows):
        return rows.groupBy("day").count()

    for batch in range(4):
        write_batch(spark.createDataFrame([(batch // 2,)], "day long"), landed, batch)
        if batch in (0, 3):
            got = updated_summary(spark, landed, summary, "day", count)
    assert sorted(map(tuple, got.collect())) == [(0, 2), (1, 2)]


def test_monitor_keeps_scores_of_runs_without_news(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))

    def run(*rows):
        predictions(spark, list(rows)).coalesce(1).write.mode("append").parquet(src)
        got = stream_preds.run_prediction_monitor(spark, src, out, ckpt).collect()
        return {r["model_run_id"]: (r["tn"], r["fp"], r["fn"], r["tp"], r["brier_score"]) for r in got}

    first, second = (1, 1, 1, 1, 0.5, 1), (1, 2, 1, 1, 0.75, 0)
    assert run(first) == {1: (0, 0, 0, 1, 0.25)}
    assert run((2, 1, 1, 0, 0.25, 1), (2, 1, 1, 0, 0.25, 1)) == {1: (0, 0, 0, 1, 0.25), 2: (0, 0, 1, 0, 0.5625)}
    assert run(first, second) == {1: (0, 1, 0, 1, (0.25 + 0.5625) / 2), 2: (0, 0, 1, 0, 0.5625)}
