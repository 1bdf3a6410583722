"""Bootstrap confidence intervals of the headline metrics.

A resample of a run's predictions is one draw of how often each pair of score and
label occurs, so resamples start from score counts: as probabilities are stored with
six decimals, a task holds at most two million counts, however many records a run has.
Resamples are dealt into blocks that spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartscope import config
from heartscope.operators import runs as run_ops
from heartscope.operators import scores
from heartscope.operators.scores import METRIC_NAMES, RUN

#: Resamples that one task draws.
BLOCK = 50


def headline_metrics(p: np.ndarray, pos: np.ndarray, neg: np.ndarray, threshold: float) -> list[float]:
    """The metrics of ``METRIC_NAMES`` from the positives and negatives at each score, highest score first.

    Ratios without a denominator are 0; the two ranking metrics need both classes and are NaN otherwise.
    """
    tp, fp = np.cumsum(pos), np.cumsum(neg)
    all_pos, all_neg, called = tp[-1], fp[-1], np.searchsorted(-p, -threshold, side="right")
    hits, alarms = (tp[called - 1], fp[called - 1]) if called else (0, 0)

    def ratio(a: float, b: float) -> float:
        return a / b if b else 0.0

    auc = ap = np.nan
    if all_pos and all_neg:
        auc = (neg * (tp - pos / 2)).sum() / all_pos / all_neg
        ap = (pos * (tp / np.maximum(tp + fp, 1))).sum() / all_pos
    total = all_pos + all_neg
    return [ratio(hits + all_neg - alarms, total), ratio(hits, hits + alarms), ratio(hits, all_pos),
            ratio(2 * hits, hits + alarms + all_pos), auc, ap, (pos * (1 - p) ** 2 + neg * p**2).sum() / total]


def metric_confidence(preds: DataFrame, runs: DataFrame, resamples: int = 2000, seed: int = 42, level: float = 0.95,
                      threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Each headline metric of the latest run per model type with the bounds that hold ``level`` of its resamples.

    A resample draws as many records as the run has, with replacement. Resamples of
    one class say nothing about the ranking metrics and are left out there. Equal
    seeds give equal bounds, however the predictions are stored; rows delivered twice
    count once, and a metric that the run itself lacks has no row.
    """
    if resamples < 1 or not 0 < level < 1:
        raise ValueError("resamples must be positive and level between 0 and 1")
    keys = ["model_type", RUN]
    counts = scores.score_counts(run_ops.latest_predictions(preds, runs), keys)

    def draw(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        model_type, run, block = key
        table = table.sort_values("p", ascending=False)
        p, cells = table["p"].to_numpy(), table[["pos", "neg"]].to_numpy().ravel()
        random = np.random.default_rng([seed, int(run) % 2**64, int(block)])
        size = min(BLOCK, resamples - block * BLOCK)

        def metrics() -> Iterator[list[float]]:
            for _ in range(size):
                drawn = random.multinomial(cells.sum(), cells / cells.sum()).reshape(-1, 2)
                yield headline_metrics(p, drawn[:, 0], drawn[:, 1], threshold)

        found = pd.DataFrame(list(metrics()), columns=METRIC_NAMES).melt(var_name="metric_name", value_name="drawn")
        own = dict(zip(METRIC_NAMES, headline_metrics(p, cells[::2], cells[1::2], threshold), strict=True))
        return found.assign(model_type=model_type, value=found["metric_name"].map(own), **{RUN: run}).dropna()

    blocks = F.explode(F.sequence(F.lit(0), F.lit((resamples - 1) // BLOCK))).alias("block")
    drawn = counts.select("*", blocks).groupBy(*keys, "block").applyInPandas(
        draw, f"model_type string, {RUN} long, metric_name string, drawn double, value double")
    tail = (1 - level) / 2
    bounds = F.percentile("drawn", F.array(F.lit(tail), F.lit(1 - tail)))
    return drawn.groupBy(*keys, "metric_name").agg(F.max("value").alias("value"), bounds.alias("bounds")).select(
        *keys, "metric_name", "value", F.col("bounds")[0].alias("lower"), F.col("bounds")[1].alias("upper"))
