"""Isotonic calibration maps fitted per group.

The fit runs on the score-count table (one row per distinct score with its
positive and row counts), so a group's input is bounded by its number of
distinct scores. Each group is fitted with the pool-adjacent-violators
algorithm inside ``applyInPandas``; groups are distributed across tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from heartscope.operators import scores


def pava(y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Weighted least-squares non-decreasing fit of ``y`` (already ordered by score)."""
    n = len(y)
    vals = np.empty(n)
    wts = np.empty(n)
    counts = np.empty(n, dtype=np.int64)
    top = -1
    for i in range(n):
        top += 1
        vals[top], wts[top], counts[top] = y[i], w[i], 1
        while top > 0 and vals[top - 1] > vals[top]:
            tw = wts[top - 1] + wts[top]
            vals[top - 1] = (vals[top - 1] * wts[top - 1] + vals[top] * wts[top]) / tw
            wts[top - 1] = tw
            counts[top - 1] += counts[top]
            top -= 1
    return np.repeat(vals[: top + 1], counts[: top + 1])


def _fit_group(keys_cols: list[str]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score", kind="mergesort")
        n = (pdf["pos"] + pdf["neg"]).to_numpy(dtype=float)
        rate = pdf["pos"].to_numpy(dtype=float) / n
        g = np.clip(pava(rate, n), 0.0, 1.0)
        out = pdf[keys_cols + ["score"]].copy()
        out["calibrated"] = g
        return out
    return fit


def fit_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Calibrated value per (keys, score) from a table with columns keys, score, pos, neg."""
    schema = ", ".join([f"{k} {t}" for k, t in counts.select(*keys).dtypes] + ["score double", "calibrated double"])
    return counts.groupBy(*keys).applyInPandas(_fit_group(keys), schema)


def calibration_map(preds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Monotone map from each run's stored scores to observed outcomes."""
    keys = keys or [scores.RUN]
    counts = scores.score_counts(scores.distinct_predictions(preds), keys).withColumnRenamed("p", "score")
    return fit_counts(counts, keys)
