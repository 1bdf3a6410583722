"""Masked pseudo-likelihood of documents under a small bidirectional network.

The network sees the two words on each side of a word and predicts the word's
class; within its class a word has its share of the corpus, by its exact count.
Classes gather words that stand between the same frequent neighbours. Counts are
a table that grows with the corpus: its most frequent words go to every task, the
others are joined with the documents that use them. The network knows words by
hash, as neighbours and to find their class.

Documents are dealt by id into rounds, and within a round into groups whose number
follows from the corpus, not from the tasks that read it. Each group trains on all
its words, in a fixed order, from the network that the last round left; the round's
network is the groups' mean, where a word's part is weighted by how often each group
met that word. Runs on other clusters thus give the same scores, up to rounding.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from heartscope.llm.common import pinned

WORDS, CLASSES, HIDDEN = 8192, 64, 16
SIDES = (-2, -1, 1, 2)
BATCH, RATE = 2048, 0.3
#: Neighbours told apart on either side when classes are made: the most frequent, all others, and a text's edge.
NEIGHBOURS = 64
#: Words whose counts every task holds, and distinct words that a task counts before it passes them on.
FREQUENT, COUNTED = 200_000, 500_000
#: Rounds of training, each over its own share of the documents.
ROUNDS = 6
#: A round has a group for every so many words in the square root of the corpus: with a hundred times the words,
#: ten times the groups train ten times as long.
ROOT = 700
#: Numbers in one row while the tasks' arrays are added up.
ROW = 16_384


class Network(NamedTuple):
    """``near`` holds what a word at each side adds to the hidden layer; the last word stands for a text's edge."""

    near: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def of(cls, flat: np.ndarray) -> Network:
        shapes = [(len(SIDES), WORDS + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]
        ends = np.cumsum([np.prod(s) for s in shapes])
        return cls(*(part.reshape(s).copy() for part, s in zip(np.split(flat, ends[:-1]), shapes, strict=True)))

    @classmethod
    def start(cls) -> Network:
        random = np.random.default_rng(5)
        size = len(SIDES) * (WORDS + 1) * HIDDEN + HIDDEN + HIDDEN * CLASSES + CLASSES
        return cls.of((random.standard_normal(size) * 0.1).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self])

    def look(self, around: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer and log-chances of the classes for words with these neighbours."""
        total = self.bias + self.near[0][around[0]]
        for side in range(1, len(SIDES)):
            total += self.near[side][around[side]]
        hidden = np.tanh(total)
        logits = hidden @ self.out + self.out_bias
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return hidden, logits

    def learn(self, around: list[np.ndarray], classes: np.ndarray, moved: np.ndarray) -> None:
        """One step of gradient descent.

        The gradients of a word met several times add up. ``moved`` (side, word)
        sums their squares from 1 on and shortens the steps of frequent words.
        """
        hidden, logits = self.look(around)
        error = np.exp(logits)
        error[np.arange(len(classes)), classes] -= 1
        back = (error @ self.out.T) * (1 - hidden * hidden)
        self.out[...] -= hidden.T @ error / len(classes)
        self.out_bias[...] -= error.mean(axis=0)
        self.bias[...] -= back.mean(axis=0)
        for side, words in enumerate(around):
            order = np.argsort(words.astype(np.uint16), kind="stable")
            ordered = words[order]
            first = np.flatnonzero(np.diff(ordered, prepend=-1))
            met, step = ordered[first], np.add.reduceat(back[order], first)
            moved[side, met] += (step * step).mean(axis=1)
            self.near[side][met] -= RATE * step / np.sqrt(moved[side, met])[:, None]


class Model(NamedTuple):
    network: np.ndarray
    #: Class of each hashed word, and the logarithm of all words in each class.
    class_of: np.ndarray
    log_total: np.ndarray
    #: Every word of the corpus (word, n), and those that tasks hold.
    counts: DataFrame
    frequent: dict[bytes, int]


def spelled(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORDS


def windows(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Batches of (text number, word, words around it) over all hashed words of the texts."""
    numbers, words, edge = [], [], np.full(2, WORDS)
    for i, ids in enumerate(texts):
        words += [edge, ids]
        numbers += [np.full(2, -1), np.full(len(ids), i)]
    number, word = np.concatenate([*numbers, np.full(2, -1)]), np.concatenate([*words, edge])
    at = np.nonzero(number >= 0)[0]
    for start in range(0, len(at), BATCH):
        here = at[start:start + BATCH]
        yield number[here], word[here], [word[here + side] for side in SIDES]


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each distinct word occurs in a column of texts: word (UTF-8), n."""
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(spelled(text.as_py()))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return pinned(texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, most: int) -> dict[bytes, int]:
    """Counts of the most frequent words, ``most`` at most; words of about the same count are in together or not at all."""
    level = F.floor(F.log2("n") * 8)
    held, lowest = 0, None
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        held += r["count"]
        if held > most:
            break
        lowest = r["level"]
    if lowest is None:
        return {}
    found = counts.filter(level >= lowest).select("word", "n").toArrow()
    return dict(zip(found["word"].to_pylist(), found["n"].to_pylist(), strict=True))


def hashed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every text's hashed words (``ids``, two bytes each) with ``deal``, a hash of its id, or of the text where the id is null."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [hashed(spelled(text.as_py())).astype(np.uint16).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["deal", "ids"])

    deal = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    return pinned(docs.select(deal.alias("deal"), F.col(text_col)).mapInArrow(read, "deal long, ids binary"))


def added_up(texts: DataFrame, gather: Callable[[Iterator[list[np.ndarray]]], np.ndarray]) -> np.ndarray | None:
    """Sum of the arrays that ``gather`` makes of hashed texts (``ids``); none without rows.

    It is called for each run of rows with the same ``team``. Tasks' arrays meet in
    branches first, about as many as each branch has tasks.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
        for batch in batches:
            ids = (np.frombuffer(i.as_buffer(), np.uint16).astype(np.int64) for i in batch.column(1))
            for team, rows in groupby(zip(batch.column(0).to_pylist(), ids, strict=True), itemgetter(0)):
                yield team, [i for _, i in rows]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = sum((gather(ids for _, ids in team) for _, team in groupby(runs(batches), itemgetter(0))), np.zeros(1))
        branch = math.isqrt(TaskContext.get().partitionId())
        if len(flat) > 1:
            yield from rows({(i, branch): flat[i * ROW:(i + 1) * ROW] for i in range(-(-len(flat) // ROW))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, branch, values in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2), strict=True):
                sums[part, branch] = sums.get((part, branch), 0) + values.values.to_numpy()
        yield from rows(sums)

    def rows(sums: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (part, branch), values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([branch], pa.int32()),
                                              pa.array([values], pa.list_(pa.float64()))], ["part", "branch", "values"])

    schema = "part int, branch int, values array<double>"
    branches = texts.select("team", "ids").mapInArrow(parts, schema).repartition("part", "branch").mapInArrow(add, schema)
    found = branches.withColumn("branch", F.lit(0)).repartition("part").mapInArrow(add, schema).collect()
    return np.concatenate([r["values"] for r in sorted(found, key=lambda r: r["part"])]) if found else None


def word_classes(texts: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Class of each hashed word, from the words next to it in all texts."""
    column = np.full(WORDS + 1, NEIGHBOURS - 2)
    frequent = np.argsort(-counts, kind="stable")
    column[frequent[:NEIGHBOURS - 2]] = np.arange(NEIGHBOURS - 2)
    column[WORDS] = NEIGHBOURS - 1

    def gather(batches: Iterator[list[np.ndarray]]) -> np.ndarray:
        met = np.zeros(WORDS * 2 * NEIGHBOURS)
        for ids in batches:
            for _, word, (_, left, right, _) in windows(ids):
                np.add.at(met, word * 2 * NEIGHBOURS + column[left], 1.0)
                np.add.at(met, (word * 2 + 1) * NEIGHBOURS + column[right], 1.0)
        return met

    met = added_up(texts.withColumn("team", F.lit(0)), gather)
    met = np.zeros((WORDS, 2 * NEIGHBOURS)) if met is None else met.reshape(WORDS, -1)
    # Each word goes to the class whose neighbours explain its own best; the most frequent words start the classes.
    usual = (met.sum(axis=0) + 1) / (met.sum() + met.shape[1])
    around = met[frequent[:CLASSES]]
    for _ in range(30):
        chances = around + 10 * usual
        class_of = (met @ np.log(chances / chances.sum(axis=1, keepdims=True)).T).argmax(axis=1)
        around = np.zeros((CLASSES, met.shape[1]))
        np.add.at(around, class_of, met)
    return class_of


class Progress(NamedTuple):
    """A network in training, with the sums that shorten its steps (side, word)."""

    network: Network
    moved: np.ndarray

    @classmethod
    def start(cls) -> Progress:
        return cls(Network.start(), np.ones((len(SIDES), WORDS + 1), np.float32))

    def weighted(self, met: np.ndarray) -> np.ndarray:
        """All numbers in one array, each times its weight, and the weights: how often each word was met, and all words."""
        near, *rest = self.network
        return np.concatenate([(near * met[:, None]).ravel(), (self.moved * met).ravel(), met,
                               *(r.ravel() * met[:WORDS].sum() for r in rest)])

    def mean(self, total: np.ndarray) -> Progress:
        """The mean of what groups gave as ``weighted``; a word that none of them met stays as it is here."""
        near, *rest = self.network
        sizes = np.cumsum([near.size, self.moved.size, WORDS + 1, *(r.size for r in rest)])
        near_sum, moved_sum, met, *sums = np.split(total, sizes[:-1])
        weight, words = np.maximum(met, 1), met[:WORDS].sum()
        if not words:
            return self
        near = np.where(met[:, None] > 0, near_sum.reshape(near.shape) / weight[:, None], near).astype(np.float32)
        moved = np.where(met > 0, moved_sum.reshape(self.moved.shape) / weight, self.moved).astype(np.float32)
        return Progress(Network(near, *((t / words).reshape(r.shape).astype(np.float32)
                                        for t, r in zip(sums, rest, strict=True))), moved)


def trained(texts: DataFrame, class_of: np.ndarray, words: float) -> Network:
    """The network after all rounds over hashed texts that hold ``words`` words."""
    groups = max(1, math.ceil(math.sqrt(words) / ROOT))
    progress = Progress.start()

    def one_round(start: Progress) -> Callable[[Iterator[list[np.ndarray]]], np.ndarray]:
        def train(batches: Iterator[list[np.ndarray]]) -> np.ndarray:
            network, moved = Network(*(p.copy() for p in start.network)), start.moved.copy()
            met = np.zeros(WORDS + 1)
            for ids in batches:
                for _, word, around in windows(ids):
                    network.learn(around, class_of[word], moved)
                    met += np.bincount(word, minlength=WORDS + 1)
                met[WORDS] += len(ids)
            return Progress(network, moved).weighted(met)
        return train

    for number in range(ROUNDS):
        dealt = texts.filter(F.pmod("deal", F.lit(ROUNDS)) == number).withColumn(
            "team", F.pmod(F.shiftright("deal", 8), F.lit(groups)).cast("int"))
        total = added_up(dealt.repartitionById(groups, "team").sortWithinPartitions("team", "deal", "ids"), one_round(progress))
        progress = progress if total is None else progress.mean(total)
    return progress.network


def fit(docs: DataFrame, text_col: str = "text", frequent: int = FREQUENT, id_col: str = "doc_id") -> Model:
    """Train on every word of every text. Null and empty texts teach nothing; an empty table leaves the start network.

    Tasks hold the counts of up to ``frequent`` words, which changes no score. Rows
    that repeat an id train in the same group.
    """
    counts = word_counts(docs.select(text_col))
    texts = hashed_texts(docs, id_col, text_col)
    by_hash = np.zeros(WORDS)
    for r in counts.groupBy((F.crc32("word") % WORDS).alias("id")).agg(F.sum("n").alias("n")).collect():
        by_hash[r["id"]] = r["n"]
    class_of = word_classes(texts, by_hash)
    network = trained(texts, class_of, by_hash.sum())
    log_total = np.log(np.bincount(class_of, by_hash, CLASSES) + 1)
    return Model(network.flat(), class_of, log_total, counts, most_frequent(counts, frequent))


def pseudo_likelihood(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_words``, ``log_likelihood`` (summed over words) and ``per_word`` (null without words).

    A word that the corpus lacks counts as met once.
    """
    flat, class_of, log_total = model.network, model.class_of, model.log_total
    frequent = docs.sparkSession.sparkContext.broadcast(model.frequent)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, count_of = Network.of(flat), frequent.value.get
        for batch in batches:
            ids, others, total = [], [], np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column(1)):
                words = spelled(text.as_py())
                counts = np.fromiter(map(count_of, words, repeat(0)), np.int64, len(words))
                total[i] = np.log(np.maximum(counts, 1)).sum()
                others.append([words[k] for k in np.flatnonzero(counts == 0)])
                ids.append(hashed(words))
            for number, word, around in windows(ids):
                classes = class_of[word]
                chance = network.look(around)[1][np.arange(len(word)), classes] - log_total[classes]
                total += np.bincount(number, chance, len(total))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(i) for i in ids], pa.int64()), pa.array(total),
                                              pa.array(others, pa.list_(pa.binary()))], ["id", "n_words", "known", "others"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col))
    schema = (StructType([given.schema["id"]]).add("n_words", "long").add("known", "double")
              .add("others", ArrayType(BinaryType())))
    # Kept once, so that a row's number stays its own.
    rows = pinned(given.mapInArrow(score, schema).withColumn("number", F.monotonically_increasing_id()))
    # The logarithm of 1 adds nothing.
    rest = (rows.select("number", F.explode("others").alias("word")).join(model.counts.filter("n > 1"), "word")
            .groupBy("number").agg(F.sum(F.log("n")).alias("rest")))
    total = F.col("known") + F.coalesce("rest", F.lit(0.0))
    return rows.join(rest, "number", "left").select(
        F.col("id").alias(id_col), "n_words", total.alias("log_likelihood"),
        F.try_divide(total, F.col("n_words")).alias("per_word"))
