"""Publishing several datasets as one version.

The datasets of a version lie in a folder of their own, which is never written
again. A version is out once its number exists as a small file naming that folder;
creating this file is a single step. Readers look up the newest number once and read
everything from its folder, so they never mix versions, and an attempt that stops
early leaves no trace for them. A number can be taken by one publisher only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from heartscope.sources import sinks


def published(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of each published version, by number."""
    if not sinks.is_folder(spark, f"{root}/versions"):
        return {}
    # A file without its line's end is still being written.
    found = spark.read.text(f"{root}/versions", wholetext=True).select("value", "_metadata.file_name").filter(
        F.col("value").endswith("\n"))
    return {int(r["file_name"]): f"{root}/{r['value'].strip()}" for r in found.collect()}


def publish(spark: SparkSession, root: str, write: Callable[[str], object]) -> int:
    """Let ``write`` fill a new folder, publish it as the next version and return its number.

    If ``write`` fails, readers keep the version they have. If another publisher
    takes the number first, the next free one is used.
    """
    name = f"data-{uuid.uuid4().hex}"
    write(f"{root}/{name}")
    number = max(published(spark, root), default=0) + 1
    while not _claim(spark, f"{root}/versions/{number}", f"{name}\n"):
        number += 1
    return number


def _claim(spark: SparkSession, path: str, line: str) -> bool:
    """Create a file that must not exist yet; false if it does."""
    fs, hpath = sinks.located(spark, path)
    try:
        out = fs.create(hpath, False)
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    out.write(bytearray(line.encode()))
    out.close()
    return True
