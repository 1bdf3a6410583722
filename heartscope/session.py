"""Session settings and storage locations.

Jobs that write tables put them under one output root. On a cluster the root
is a shared folder named by ``spark.heartscope.output.dir`` (or, if unset, the
session's ``spark.sql.warehouse.dir``); nothing is written to a machine-local
temporary folder. Lineage is cut with ``checkpoint()`` into the folder the
session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.heartscope.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "heartscope",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE on, no UI)."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _slug(path: str) -> str:
    """A folder name for an input folder: readable, and different for folders that only share their last part."""
    whole = path.rstrip("/")
    base = os.path.basename(whole) or "data"
    return re.sub(r"[^A-Za-z0-9_.-]", "_", base) + "-" + hashlib.sha256(whole.encode()).hexdigest()[:12]


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables written by jobs over ``data_dir``."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "heartscope")
    return os.path.join(root.rstrip("/"), _slug(data_dir))


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return os.path.join(output_root(spark, data_dir), name)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    d = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if not jdir.isDefined():
            spark.sparkContext.setCheckpointDir(d)
        return d
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; only where none is set, use ``fallback``."""
    d = checkpoint_dir(spark)
    if d:
        return d
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def cut_lineage(df: DataFrame, fallback_dir: str | None = None) -> DataFrame:
    """Reliable checkpoint (survives executor loss) into the shared checkpoint folder.

    Where the session names none, ``fallback_dir`` or a folder in the warehouse takes its place.
    """
    warehouse = df.sparkSession.conf.get("spark.sql.warehouse.dir")
    ensure_checkpoint_dir(df.sparkSession, fallback_dir or f"{warehouse.rstrip('/')}/checkpoints")
    return df.checkpoint(eager=True)
