"""Nightly refresh: landed lines -> current records -> checks and cleaned cohort
-> evaluation -> reporting datasets.

Each stage reads the previous stage's stored table and writes its own with a
replacing (idempotent) write; a ledger records finished stages per refresh
id. Rerunning a refresh after a failure skips the finished stages and resumes
with the first unfinished one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heartscope.operators import clean as clean_ops
from heartscope.plans import jobs
from heartscope.sources import intake, sinks
from heartscope.sources.tables import read_table, table_file

STAGES = ["ingest", "current_records", "quality_and_clean", "evaluation", "export"]
LEDGER_SCHEMA = "refresh_id string, stage string, finished_at timestamp, row_count long"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    if sinks.table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def input_id(lines: DataFrame) -> str:
    """Names a refresh by what was delivered, so that new lines start a new one and a rerun resumes."""
    newest, n = lines.agg(F.max("received_at").cast("string"), F.count(F.lit(1))).first()
    return f"{newest or 'empty'}, {n} lines"


def refresh(spark: SparkSession, data_dir: str, out_dir: str, refresh_id: str | None = None,
            fail_after: str | None = None) -> DataFrame:
    """Run (or resume) one refresh; returns its ledger rows in stage order.

    ``fail_after`` stops the run with an error after the named stage, which
    lets a test exercise the resume path.
    """
    refresh_id = refresh_id or input_id(read_table(spark, data_dir, "intake_lines"))
    ledger_path = os.path.join(out_dir, "_ledger")
    done = {r["stage"] for r in _ledger(spark, ledger_path).filter(F.col("refresh_id") == refresh_id)
            .select("stage").collect()}
    paths = {s: os.path.join(out_dir, s) for s in STAGES}
    history = os.path.join(out_dir, "dq_history")

    def run(stage: str) -> int:
        if stage == "ingest":
            return intake.ingest(spark, table_file(data_dir, "intake_lines"), paths[stage]).count()
        if stage == "current_records":
            current = intake.current_records(spark.read.parquet(paths["ingest"]))
            return sinks.replace_table(current, paths[stage], expected_rows=current.count()).count()
        if stage == "quality_and_clean":
            if not sinks.table_exists(spark, history):
                sinks.replace_table(read_table(spark, data_dir, "dq_checks"), history)
            current = spark.read.parquet(paths["current_records"])
            expected = spark.read.parquet(paths["ingest"]).select("record_id").distinct().count()
            started = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
            clean, _ = jobs.dq_clean_run(spark, current, expected, started, history, paths[stage])
            return clean.count()
        if stage == "evaluation":
            metrics = jobs.evaluate_latest_runs(read_table(spark, data_dir, "predictions"),
                                                read_table(spark, data_dir, "model_runs"), paths[stage] + "_sides")
            return sinks.replace_table(metrics, paths[stage]).count()
        if stage == "export":
            clean = spark.read.parquet(paths["quality_and_clean"]).select(*clean_ops.CLEAN_COLUMNS)
            counts = jobs.export_dashboard_bundle(
                spark, read_table(spark, data_dir, "predictions"), read_table(spark, data_dir, "model_runs"),
                read_table(spark, data_dir, "attributions"), clean, paths[stage])
            return sinks.replace_table(counts, paths[stage] + "_counts").count()
        raise ValueError(stage)

    for stage in STAGES:
        if stage in done:
            continue
        n = run(stage)
        row = spark.createDataFrame(
            [(refresh_id, stage, dt.datetime.now(dt.timezone.utc), int(n))], LEDGER_SCHEMA)
        sinks.append_table(row, ledger_path)
        if fail_after == stage:
            raise RuntimeError(f"refresh stopped after stage {stage}")
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    return (spark.read.parquet(ledger_path).filter(F.col("refresh_id") == refresh_id)
            .select("refresh_id", "stage", order.alias("stage_order"), "finished_at", "row_count"))
