"""Small hand-built tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from heartscope.sources.tables import ATTRIBUTIONS_SCHEMA, INTAKE_SCHEMA, PREDICTIONS_SCHEMA, RUNS_SCHEMA

BASE = dict(age="63.0", sex="1.0", cp="1.0", trestbps="145.0", chol="233.0", fbs="1.0", restecg="2.0",
            thalach="150.0", exang="0.0", oldpeak="2.3", slope="3.0", ca="0.0", thal="6.0", num="0")


def intake(spark, rows):
    return spark.createDataFrame(rows, INTAKE_SCHEMA)


def predictions(spark, rows):
    """rows: (run, record, fold, class, probability, label)."""
    return spark.createDataFrame(rows, PREDICTIONS_SCHEMA)


def runs(spark, rows):
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def attributions(spark, rows):
    return spark.createDataFrame(rows, ATTRIBUTIONS_SCHEMA)
