"""Readers for the stored tables of the screening program.

Each table is Parquet in one folder (``<dir>/<name>.parquet``). Reads are lazy,
so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from heartscope import config

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()

INTAKE_SCHEMA = T.StructType(
    [T.StructField("record_id", _L), T.StructField("site_code", _S), T.StructField("source_file", _S),
     T.StructField("line_no", _I), T.StructField("exam_time", _TS), T.StructField("received_at", _TS)]
    + [T.StructField(f, _S) for f in config.CLINICAL_FIELDS])

SITES_SCHEMA = T.StructType([
    T.StructField("site_code", _S), T.StructField("site_name", _S), T.StructField("country", _S),
    T.StructField("opened_on", T.DateType()), T.StructField("beds", _I)])

RUNS_SCHEMA = T.StructType([
    T.StructField("model_run_id", _L), T.StructField("run_timestamp", _TS), T.StructField("model_type", _S),
    T.StructField("random_seed", _I), T.StructField("git_sha", _S), T.StructField("hyperparameters", _S),
    T.StructField("cv_folds", _I), T.StructField("notes", _S)])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("model_run_id", _L), T.StructField("record_id", _L), T.StructField("fold", _I),
    T.StructField("predicted_class", _I), T.StructField("predicted_probability", _D),
    T.StructField("true_label", _I)])

ATTRIBUTIONS_SCHEMA = T.StructType([
    T.StructField("model_run_id", _L), T.StructField("record_id", _L), T.StructField("feature_name", _S),
    T.StructField("feature_value", _S), T.StructField("shap_value", _D)])

DQ_SCHEMA = T.StructType([
    T.StructField("check_id", _L), T.StructField("run_timestamp", _TS), T.StructField("column_name", _S),
    T.StructField("check_type", _S), T.StructField("check_value", _D), T.StructField("check_detail", _S),
    T.StructField("passed", _I)])

SCHEMAS = {
    "intake_lines": INTAKE_SCHEMA,
    "screening_sites": SITES_SCHEMA,
    "model_runs": RUNS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "attributions": ATTRIBUTIONS_SCHEMA,
    "dq_checks": DQ_SCHEMA,
}


def table_file(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no inference)."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_file(data_dir, name))


class Tables:
    """Lazy handles on the stored tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
