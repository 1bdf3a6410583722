"""Text quality by compression against dictionaries of good and bad text.

Two Zstandard dictionaries are built from labelled texts. A text like the good
ones compresses better with theirs, one like the bad ones with the other. The
difference of the two sizes, divided by the text's size, is calibrated to a
probability on labelled texts that the dictionaries have not seen, together with
how far the text can be compressed at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartscope.llm.common import pinned

LEVEL = 3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    #: Mean and spread of each measure, and its weight after the constant's.
    scale: np.ndarray
    weights: np.ndarray


def measures(texts: Iterable[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """How much smaller the good dictionary makes each text, by its size, and the logarithm of its compression ratio.

    The ratio tells texts that repeat themselves, which either dictionary makes
    tiny. A few bytes are added to sizes, so that empty and very short texts
    lean neither way.
    """
    coders = []
    for content in (bad, good):
        if not content:
            coders.append(zstandard.ZstdCompressor(level=LEVEL, write_content_size=False))
            continue
        shared = zstandard.ZstdCompressionDict(content)
        shared.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_dict_id=False))
    sizes = []
    for text in texts:
        data = (text or "").encode()
        sizes.append((*(len(c.compress(data)) for c in coders), len(data)))
    with_bad, with_good, plain = np.array(sizes, float).reshape(-1, 3).T
    return np.stack([(with_bad - with_good) / (plain + 200),
                     np.log((np.minimum(with_bad, with_good) + 20) / (plain + 20))], axis=1)


def chance(x: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + (x - scale[0]) / scale[1] @ weights[1:], -30, 30)))


def calibrated(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression by Newton's method, with a slight pull of the weights to zero."""
    scale = np.stack([x.mean(axis=0), x.std(axis=0) + 1e-9])
    rows, weights = np.c_[np.ones(len(x)), (x - scale[0]) / scale[1]], np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = chance(x, scale, weights)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, rows.T @ (good - p) - 0.01 * weights)
    return scale, weights


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = 3000, max_chars: int = 16_000_000,
        dictionary_bytes: int = 112_640, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    At most ``max_texts`` documents of each label are used, those with the
    smallest id hashes, and of these as many different texts and no more than
    ``max_chars`` characters; a third of them calibrate the score. Null and empty
    texts and null labels teach nothing. Without a text of either label there is
    nothing to tell apart, and every text scores 0.5.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).join(
        docs.select(F.col(id_col).alias("id")), "id")
    given = docs.filter(F.length(text_col) > 0).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                                       F.xxhash64(text_col).alias("hash"))
    # Chosen by id alone, so that no other document's text is moved.
    chosen = [marked.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(max_texts).distinct()
              for label in (1, 0)]
    texts = pinned(given.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("label", "hash", "text"))
    by_label = {}
    for label in (1, 0):
        # Sizes first, so that only texts within the budget are moved.
        of_label = texts.filter(F.col("label") == label)
        sizes = of_label.select("hash", F.length("text").alias("n")).distinct().orderBy("hash").limit(max_texts).collect()
        held = Budget(max_chars)
        taken = [r["hash"] for r in sizes if held.take(r["n"])]
        found = of_label.filter(F.col("hash").isin(taken)).groupBy("hash").agg(F.min("text").alias("text")).collect()
        # The order of rows may vary between runs; which texts calibrate must not.
        by_label[label] = [r["text"] for r in sorted(found, key=lambda r: r["hash"])]
    if not all(by_label.values()):
        return QualityModel(b"", b"", np.array([[0.0, 0.0], [1.0, 1.0]]), np.zeros(3))
    shared = {label: dictionary([t.encode() for i, t in enumerate(texts) if i % 3], dictionary_bytes)
              for label, texts in by_label.items()}
    unseen = [(t, label) for label, texts in by_label.items() for t in texts[::3]]
    x = measures((t for t, _ in unseen), shared[1], shared[0])
    return QualityModel(shared[1], shared[0], *calibrated(x, np.array([label for _, label in unseen], float)))


def dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few or too short to train one."""
    try:
        return zstandard.train_dictionary(size, texts, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(texts)[-size:]


class Budget:
    def __init__(self, total: int):
        self.left = total

    def take(self, n: int) -> bool:
        fits = n <= self.left
        self.left -= n if fits else 0
        return fits


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance (0 to 1) that a text has label 1. Null counts as empty; both labels weigh alike."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(chance(measures(texts, model.good, model.bad), model.scale, model.weights))

    return score.asNondeterministic()(text)
