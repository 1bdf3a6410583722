"""Join helpers: broadcast only behind a size check, and tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it holds at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` provably holds at most ``max_rows`` rows.

    The check runs a bounded count (it stops after ``max_rows + 1`` rows).
    Larger sides are left to the shuffle join that AQE picks, with skew-join
    splitting of hot keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A key list up to this size is pushed to the scan as a literal IN filter.
PUSHDOWN_MAX_KEYS = 10_000


def restrict_to_keys(facts: DataFrame, keys: DataFrame, key: str, max_keys: int = PUSHDOWN_MAX_KEYS) -> DataFrame:
    """Rows of ``facts`` whose ``key`` appears in ``keys``.

    A bounded key list (e.g. the latest run of each model type) becomes a
    literal IN filter, which reaches the Parquet scan for row-group and
    partition pruning; a longer list falls back to a semi join.
    """
    ids = [r[0] for r in keys.select(key).distinct().limit(max_keys + 1).collect()]
    if len(ids) <= max_keys:
        return facts.filter(F.col(key).isin(ids))
    return facts.join(keys.select(key).distinct(), key, "left_semi")


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df`` as a side that joins by a sorted shuffle, whatever size is expected of it.

    For tables made from few or well-compressed columns, or with several rows per
    source row: they can hold many times what their files suggest, and a broadcast
    would put all of it into the memory of the driver and of every executor.
    """
    return df.hint("merge")


# Rows that a task of a table dealt by task_count gets on average.
ROWS_PER_TASK = 250_000


def task_count(df: DataFrame, rows_per_task: int | None = None) -> int:
    """Number of tasks over which to ``repartition`` a table, so that each sorts or groups a bounded number of rows.

    Shuffles without a number are packed into tasks by compressed size. Repetitive
    keys compress so well that a task's memory then follows the table's size.
    """
    return max(1, -(-df.count() // (rows_per_task or ROWS_PER_TASK)))
