"""Running confusion counts and Brier scores per run over landing prediction exports.

Each micro-batch lands its predictions and then sums up again the runs that they
belong to, exact repeats once. A run's exports arrive within a short time, so an update
reads the runs of the day and not the archive, and no streaming state has to remember
every prediction ever seen. Restarting from the checkpoint neither loses nor double
counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartscope import config
from heartscope.sources.tables import PREDICTIONS_SCHEMA
from heartscope.streaming.intake import file_stream
from heartscope.streaming.summaries import updated_summary, write_batch

RESULT_SCHEMA = "model_run_id long, tn long, fp long, fn long, tp long, brier_score double"


def monitor_aggregate(preds: DataFrame, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion counts and Brier score of each run; a repeated prediction counts once."""
    hit = F.col("predicted_probability") >= F.lit(threshold)
    y = F.col("true_label") == 1
    err = F.col("predicted_probability") - F.col("true_label")
    return preds.dropDuplicates(["model_run_id", "record_id"]).groupBy("model_run_id").agg(
        F.count_if(~hit & ~y).alias("tn"), F.count_if(hit & ~y).alias("fp"),
        F.count_if(~hit & y).alias("fn"), F.count_if(hit & y).alias("tp"),
        F.avg(err * err).alias("brier_score"))


def run_prediction_monitor(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all exports that have landed; the runs' scores, which are also stored after each micro-batch."""
    landed, scores = os.path.join(out_dir, "predictions"), os.path.join(out_dir, "run_scores")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch(batch.select("model_run_id", "record_id", "predicted_probability", "true_label"), landed, batch_id)
        updated_summary(spark, landed, scores, "model_run_id", monitor_aggregate)

    (file_stream(spark, source, PREDICTIONS_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(take_in)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    found = updated_summary(spark, landed, scores, "model_run_id", monitor_aggregate)
    if found is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return found.select("model_run_id", "tn", "fp", "fn", "tp", "brier_score")
