"""Importance resampling of documents towards a target distribution.

Documents whose word n-grams are typical of the target texts are drawn more often
than others. N-grams are hashed into buckets; a bucket's gain is the logarithm of
how much more frequent it is in the target than in the corpus, and a document's
weight the sum of its n-grams' gains. Adding Gumbel noise to the weights and taking
the highest sums draws without replacement in proportion to the weights.

Separators collapse to single spaces, so that a regular expression with overlapping
matches finds the n-grams as stretches of the text, ready to be hashed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import floor, log
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartscope.llm.common import pinned
from heartscope.operators.ranks import numbered

#: Lower-cases A to Z and turns all other ASCII characters but digits and a to z into spaces.
_FOLDED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def ngram_pattern(words: int) -> regex.Pattern:
    """Runs of ``words`` whole words in a text whose words are set apart by single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (words - 1))


def bucketed(text: str | None, patterns: list[regex.Pattern], buckets: int) -> list[np.ndarray]:
    """Buckets of all n-grams of a text, an array for each pattern."""
    line = b" ".join((text or "").encode().translate(_FOLDED).split())
    return [np.fromiter(map(zlib.crc32, map(itemgetter(0), p.finditer(line, overlapped=True))), np.uint32) % buckets
            for p in patterns]


def features(docs: DataFrame, id_col: str, text_col: str, words: int, buckets: int) -> DataFrame:
    """Each row's id, n_words, n_features and the buckets of its n-grams of 1 to ``words`` words (little-endian numbers)."""
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("n_words long, n_features long, buckets binary")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        patterns = [ngram_pattern(n) for n in range(1, words + 1)]
        for texts in batches:
            rows = [bucketed(t, patterns, buckets) for t in texts]
            yield pd.DataFrame({"n_words": [len(r[0]) for r in rows], "n_features": [sum(map(len, r)) for r in rows],
                                "buckets": [np.concatenate(r).astype(kind).tobytes() for r in rows]})

    return docs.select(F.col(id_col).alias("id"), found.asNondeterministic()(F.col(text_col)).alias("found")).select(
        "id", "found.*")


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all rows fall into each bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), kind), minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in found.select("buckets").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, every bucket counted once more."""
    all_target, all_corpus = int(target.sum()) + len(target), int(corpus.sum()) + len(corpus)
    return np.array([floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for t, s in zip(target.tolist(), corpus.tolist(), strict=True)])


def noise(id_col: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, words: int = 1,
              buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh all of ``docs`` by likeness to the texts of ``target`` and draw ``percent`` per cent of them.

    Columns: the id, n_features (n-grams of 1 to ``words`` words, repeats counted),
    weight, score (weight and noise, both in thousandths) and rank: 1, 2, 3 and so on
    for the drawn documents by falling score, ties to the smaller id, null for all
    others. Only documents of ``min_words`` words or more can be drawn.

    Words are runs of digits, letters and characters beyond ASCII, compared with A to
    Z in lower case. Null counts as empty; a text without words weighs 0. Repeated
    rows rank one after the other. Other columns are ignored. An empty target lowers
    the weight of frequent words; an empty table gives an empty result.
    """
    found = pinned(features(docs, id_col, text_col, words, buckets))
    gain = gains(bucket_counts(features(target, text_col, text_col, words, buckets), buckets),
                 bucket_counts(found, buckets))
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("long")
    def weigh(rows: pd.Series) -> pd.Series:
        return pd.Series([int(gain[np.frombuffer(row, kind)].sum()) for row in rows], dtype="int64")

    able = F.col("n_words") >= min_words
    drawn = found.filter(able).count() * percent // 100
    scored = found.select("id", "n_features", able.alias("able"), weigh("buckets").alias("weight")).withColumn(
        "score", F.col("weight") + noise(F.col("id"), seed))
    ranked = numbered(scored.orderBy(F.desc("able"), F.desc("score"), "id"), "rank")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
