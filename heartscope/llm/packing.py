"""Best-fit packing of documents into training sequences of a fixed length.

Documents are tokenised and cut into pieces no longer than a sequence. Packing
is planned on the histogram of piece lengths, not on the pieces: from the longest
length down, all pieces of a length go to the sequences with the least room that
still holds them, as many sequences at a time as share the same room. The plan's
size depends on the sequence length alone. Pieces then take their places by
joining on their rank within their length.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heartscope.llm.common import pinned
from heartscope.operators.ranks import numbered

#: Memory that a task spends on the ids of words it has met, and how many parts of words it remembers.
KEPT_BYTES, KEPT_PARTS = 96_000_000, 150_000
#: What a remembered word takes beside its letters and ids.
ENTRY_BYTES = 200
#: A word of Latin letters and the ASCII punctuation after it.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordIds:
    """Token ids of texts, word by word.

    The tokenizer lower-cases, drops white space and never joins tokens over it,
    nor over the border of letters and punctuation, so each distinct word needs
    tokenising only once. Texts that may hold a special token are tokenised whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[bytes, bytes] = {}
        self.held = 0
        self.part = lru_cache(maxsize=KEPT_PARTS)(self._part)
        # How the tokenizer writes the bytes of letters outside ASCII.
        self.spelling = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0]
                         for c in range(0xDF, 0x100) if chr(c).isalpha()}

    def _part(self, letters: str) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(letters.translate(self.spelling))],
                        "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word.lower()):
            return b"".join(map(self.part, filter(None, plain.groups())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str) -> np.ndarray:
        """Little-endian unsigned 32-bit ids."""
        if "<|" in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        words, known = text.encode().lower().split(), self.ids
        found = list(map(known.get, words))
        if None in found:
            for i, word in enumerate(words):
                if found[i] is None:
                    found[i] = known.get(word)
                    if found[i] is None:
                        found[i] = known[word] = self._word(word.decode())
                        self.held += len(word) + len(found[i]) + ENTRY_BYTES
            if self.held > KEPT_BYTES:
                self.forget()
        return np.frombuffer(b"".join(found), "<u4")

    def forget(self) -> None:
        """Free the memory that met words take."""
        self.ids.clear()
        self.part.cache_clear()
        self.held = 0


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return WordIds(path)


def best_fit_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts`` pieces of each length: length, first, n, sequence_id, offset.

    The pieces of a length with rank ``first`` to ``first + n - 1`` (from 0) take
    ``n`` sequences counted from ``sequence_id``, each at ``offset``.
    """
    # By the room left: runs of sequences, each its first number and how many.
    runs: dict[int, list[tuple[int, int]]] = {}
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        fitting = [room for room in runs if room >= length]
        heapq.heapify(fitting)
        while left:
            while fitting and not runs.get(fitting[0]):
                runs.pop(heapq.heappop(fitting), None)
            if fitting:
                room = fitting[0]
                start, n = runs[room].pop()
            else:  # as many new sequences as these pieces fill together
                room, start, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            take = min(n, left)
            if take < n:
                runs.setdefault(room, []).append((start + take, n - take))
            plan.append((length, rank, take, start, capacity - room))
            rank, left, rest = rank + take, left - take, room - length
            if rest:
                if rest not in runs and rest >= length:
                    heapq.heappush(fitting, rest)
                runs.setdefault(rest, []).append((start, take))
    return pd.DataFrame(sorted(plan), columns=["length", "first", "n", "sequence_id", "offset"], dtype="int64")


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str,
           order_col: str | None = None) -> DataFrame:
    """Pieces with their rank within (task, length): doc_id, piece, start, length, ids_crc32, task, rank, place.

    ``place`` is the document's value of ``order_col``, null without one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer)
        try:
            yield from cut_with(ids_of, batches)
        finally:  # the process may go on to other tasks
            ids_of.forget()

    def cut_with(ids_of: WordIds, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text, place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.append(ids_of(text or ""), np.array(end_id, "<u4"))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)],
                                 place))
                    seen[len(part)] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types,
                                                                                strict=True)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("rank", pa.int64()),
                        ("place", pa.float64())])
    place = F.col(order_col) if order_col else F.lit(None)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col), place.cast("double").alias("place")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long, place double")


def in_order(placed: DataFrame) -> DataFrame:
    """Number the sequences of placed pieces anew, from 0, by the mean ``place`` of their pieces."""
    by_place = placed.groupBy("sequence_id").agg(F.avg("place").alias("mean")).orderBy("mean", "sequence_id")
    ranked = numbered(by_place.select(F.col("sequence_id").alias("old")), "new")
    return placed.join(ranked, placed.sequence_id == F.col("old")).select(
        *[(F.col("new") - 1).alias(c) if c == "sequence_id" else F.col(c) for c in placed.columns])


def packed(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
           text_col: str = "text", order_col: str | None = None) -> DataFrame:
    """Where each piece of each document goes.

    Columns: doc_id, piece (from 0), start (its document's ids before it),
    length, ids_crc32 (of its little-endian unsigned 32-bit ids), sequence_id and
    offset (its place there; sequences have no gaps). ``tokenizer`` is the path of
    a word-level tokenizer file that every executor can read. ``end_id`` ends each
    document, so null and empty texts are pieces of one token. Documents longer
    than ``capacity`` are cut into pieces of that length and a rest. Repeated rows
    and null ids are packed like others; other columns are ignored; an empty table
    gives an empty result. With ``order_col``, a number, sequences are numbered by
    the mean of their pieces' documents' values.
    """
    # Kept once: ranks depend on how tasks met the rows.
    cut = pieces(docs, tokenizer, capacity, end_id, id_col, text_col, order_col)
    cut = pinned(cut if order_col else cut.drop("place"))
    by_task = pinned(cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(histogram, capacity)
    keys = plan["length"].to_numpy() << 48 | plan["first"].to_numpy()
    places = cut.sparkSession.sparkContext.broadcast((keys, plan.to_numpy()))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts, rows = places.value
        row = rows[np.searchsorted(starts, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + rank.to_numpy() - row[:, 1], "offset": row[:, 4]})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    placed = (cut.join(earlier, ["length", "task"]).withColumn("at", place("length", F.col("rank") + F.col("earlier")))
              .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset",
                      *(["place"] if order_col else [])))
    return in_order(placed).drop("place") if order_col else placed
