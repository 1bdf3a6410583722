"""Quality rules for documents: counts of words, symbols and repeats, and compression bands.

Texts of a given length compress about equally well whatever they say. Text that
repeats itself compresses better than its like, and encoded or random characters
hardly at all. The band of each length is learnt from the ratios of all different
texts. A document is held to it as a whole and in chunks of a fixed size, which
show odd stretches that a long text would hide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heartscope.llm.common import pinned

LEVEL = 3
CHUNK = 4096
#: The largest share of a document that may lie in chunks outside their band.
ODD_CHUNKS = 0.25
#: A band reaches so many quartile distances beyond the quartiles, and at least this share beyond the median.
REACH, LEAST = 3.0, 0.1

WHITE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"


def repeated_words(words: list[bytes], run: int = 3) -> int:
    """How many words lie in runs of ``run`` words that the text has twice or more."""
    windows = len(words) - run + 1
    if windows < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs = ids[:windows]
    for place in range(1, run):
        runs = np.unique(runs * len(number) + ids[place:place + windows], return_inverse=True)[1]
    often, repeated = np.bincount(runs)[runs] > 1, np.zeros(len(words), bool)
    for place in range(run):
        repeated[place:place + windows] |= often
    return int(repeated.sum())


def length_class(size: Column) -> Column:
    """Half octaves of a size in bytes."""
    return F.floor(2 * F.log2(size + 1)).cast("int")


def ratio(piece: Column) -> Column:
    return piece["size"] / piece["packed"]


def compression_bands(pieces: DataFrame) -> dict[int, tuple[float, float]]:
    """Lowest and highest usual ratio of each length class, from the texts (``whole``: size, packed) and their ``chunks``.

    Pieces alike in both sizes count once, so that copies do not set the band.
    """
    piece = F.explode(F.concat(F.array("whole"), "chunks"))
    different = pieces.select(piece.alias("piece")).select("piece.*").distinct().withColumn(
        "class", length_class(F.col("size")))
    # Rounded, so that a class has a bounded number of different values.
    ratios = F.percentile(F.round(F.col("size") / F.col("packed"), 2), F.array(*map(F.lit, (0.25, 0.5, 0.75))))
    bands = {}
    for r in different.groupBy("class").agg(ratios.alias("at")).collect():
        first, middle, third = r["at"]
        reach = REACH * (third - first)
        bands[r["class"]] = (min(first - reach, middle * (1 - LEAST)), max(third + reach, middle * (1 + LEAST)))
    return bands


def outside(piece: Column, bands: dict[int, tuple[float, float]]) -> Column:
    """Whether a text's ratio lies outside the band of its length; false for lengths without a band."""
    if not bands:
        return F.lit(False)
    known = F.create_map(*[F.lit(v) for k, band in bands.items() for v in (k, list(band))])
    band = F.try_element_at(known, length_class(piece["size"]))
    return F.coalesce(~ratio(piece).between(band[0], band[1]), F.lit(False))


def measured(text: str | None, coder: zstandard.ZstdCompressor) -> tuple:
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    whole, *chunks = [(len(d), len(coder.compress(d))) for d in (data, *(data[i:i + CHUNK] for i in range(
        0, len(data), CHUNK)))]
    return (len(words), len(text or "") - len(data) + len(data.translate(None, WHITE)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            whole, chunks)


def quality_rules(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Each document's counts, and whether it is fit for training.

    Columns: the id, n_words, word_chars (code points in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in three-word runs found twice or more), ratio (of plain
    to compressed size), odd_chunks (share of the text in chunks outside their
    band), base_failed (fewer than ``min_words`` words, or more than ``max_repeated`` per
    cent of them repeated) and kept. A document is kept if it passes that test, lies
    in the band of its length, and three quarters of it in chunks that do so, too.

    Words are runs without ASCII white space. Null counts as empty, and empty texts
    fail. Repeated rows and null ids get their own rows; other columns are ignored;
    an empty table gives an empty result.
    """
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        for texts in batches:
            rows = [measured(t, coder) for t in texts]
            yield pd.DataFrame({
                **{name: [r[i] for r in rows] for i, name in enumerate(counts)},
                **{name: [r[5][i] for r in rows] for i, name in enumerate(("size", "packed"))},
                "chunk_sizes": [[n for n, _ in r[6]] for r in rows], "chunks_packed": [[n for _, n in r[6]] for r in rows]})

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join([*(f"{c} long" for c in (*counts, "size", "packed")), "chunk_sizes array<long>, chunks_packed array<long>"])
    pieces = pinned(docs.select(F.col(id_col).alias("id"), F.pandas_udf(measure, schema).asNondeterministic()(
        F.col(text_col)).alias("found")).select(
        "id", *[f"found.{c}" for c in counts], F.struct("found.size", "found.packed").alias("whole"),
        F.arrays_zip(F.col("found.chunk_sizes").alias("size"), F.col("found.chunks_packed").alias("packed")).alias("chunks")))
    bands = compression_bands(pieces)
    strange = F.aggregate(F.filter("chunks", lambda c: outside(c, bands)), F.lit(0).cast("long"), lambda n, c: n + c["size"])
    odd = F.coalesce(F.try_divide(strange, F.col("whole.size")), F.lit(0.0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return pieces.select(F.col("id").alias(id_col), *counts, ratio(F.col("whole")).alias("ratio"), odd.alias("odd_chunks"),
                         failed.alias("base_failed"),
                         (~failed & ~outside(F.col("whole"), bands) & (odd <= ODD_CHUNKS)).alias("kept"))
