"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns
each unit vector, and its bucket is the signed axis nearest to the result. Each
table has its own rotation. A query looks into the buckets of its nearest axes in
every table, and all vectors found there are ranked by their exact cosine.

Equal vectors are searched as one. Vectors lie in blocks of bounded size; every
query visits every block and leaves it with its few best, so no pairs are stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heartscope.llm.common import pinned


def turned(x: np.ndarray, table: int) -> np.ndarray:
    """Rows of ``x`` under the pseudo-rotation of a table, beside their negatives: one column for each signed axis."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    y = np.zeros((len(x), size), np.float32)
    y[:, :x.shape[1]] = x
    signs = np.random.default_rng([3, table]).choice(np.array([-1, 1], np.float32), (3, size))
    for flip in signs:
        y *= flip
        half = 1
        while half < size:
            pairs = y.reshape(len(x), -1, 2, half)
            y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
        y /= np.sqrt(np.float32(size))
    return np.hstack([y, -y])


class Block:
    """Hash tables over some vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, tables: int):
        self.ids, self.vectors, self.norms = ids, vectors, np.linalg.norm(vectors, axis=1)
        self.buckets = []
        for table in range(tables):
            axis = turned(vectors / self.norms[:, None], table).argmax(axis=1)
            order = np.argsort(axis, kind="stable")
            self.buckets.append((order, np.searchsorted(axis[order], np.arange(2 * len(turned(vectors[:1], table)[0])))))

    def nearest(self, queries: np.ndarray, k: int, probes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and cosines of the best ``k`` found for each query."""
        norms = np.linalg.norm(queries, axis=1)
        nearest_axes = [np.argsort(-turned(queries / norms[:, None], t), axis=1, kind="stable")[:, :probes]
                        for t in range(len(self.buckets))]
        for i, query in enumerate(queries):
            found = np.zeros(len(self.ids), bool)
            for (order, start), axes in zip(self.buckets, nearest_axes, strict=True):
                for axis in axes[i]:
                    found[order[start[axis]:start[axis + 1]]] = True
            rows = np.nonzero(found)[0]
            if len(rows) < k:  # too few in the nearest buckets: look into all of them
                rows = np.arange(len(self.ids))
            cosines = self.vectors[rows] @ query / (self.norms[rows] * norms[i])
            best = np.lexsort((self.ids[rows], -cosines))[:k]
            yield self.ids[rows[best]], cosines[best]


def nearest_neighbours(vectors: DataFrame, query: str, k: int = 5, tables: int = 16, probes: int = 5,
                       block_rows: int = 25_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors found for each row that the condition ``query`` selects.

    Columns: query_id, rank (from 1), vec_id, score (cosine in double precision);
    ties go to the smaller id. A query with fewer than ``k`` others gets them all.
    Vectors that are null, zero or hold null or non-finite components take no part,
    nor do rows without an id; vectors of different lengths are never compared.
    Repeated rows count once. Other columns are ignored.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col(id_col).isNotNull() & sound & F.exists(vector_col, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                    F.coalesce(F.expr(query), F.lit(False)).alias("asks")))
    # Of equal vectors no answer can hold more than k beside the query's own, so their smallest ids are enough.
    by_vector = Window.partitionBy("vector").orderBy("id")
    alike = pinned(rows.select("vector", "id", F.dense_rank().over(by_vector).alias("n")).filter(F.col("n") <= k + 1)
                   .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
                   .select(F.col("ids")[0].alias("first"), "ids", "vector"))
    asking = pinned(rows.filter("asks").select(F.col("id").alias("query_id"), "vector").distinct()
                    .join(alike.select("first", "vector"), "vector").select("query_id", "first", "vector"))
    blocks = max(1, -(-alike.count() // block_rows))
    members = alike.select(F.pmod(F.xxhash64("first"), F.lit(blocks)).alias("block"), F.size("vector").alias("length"),
                           F.lit(False).alias("asks"), "first", "vector")
    visits = asking.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                           F.size("vector").alias("length"), F.lit(True).alias("asks"), "first", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, block = None, [], None
        for batch in batches:
            number, length, asks, first = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            values, ends = batch.column(4).flatten().to_numpy(), np.cumsum(length)
            cuts = np.nonzero((np.diff(number) != 0) | (np.diff(length) != 0) | (asks[1:] != asks[:-1]))[0] + 1
            for a, b in zip([0, *cuts], [*cuts, len(first)], strict=True):
                if a == b:
                    continue
                part = first[a:b], values[ends[a] - length[a]:ends[b - 1]].reshape(b - a, -1)
                if (number[a], length[a]) != key:
                    key, held, block = (number[a], length[a]), [], None
                if not asks[a]:
                    held.append(tuple(map(np.copy, part)))
                    continue
                if block is None and held:
                    block = Block(*map(np.concatenate, zip(*held, strict=True)), tables)
                if block is not None:
                    found = list(block.nearest(part[1], k + 1, probes))
                    sizes = [len(ids) for ids, _ in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(part[0], sizes)), pa.array(np.concatenate([i for i, _ in found])),
                         pa.array(np.concatenate([c for _, c in found]))], ["asker", "near", "score"])

    order = ["block", "length", "asks"]
    once = visits.dropDuplicates(["block", "first"])
    found = (members.unionByName(once).repartition("block").sortWithinPartitions(*order)
             .mapInArrow(search, "asker long, near long, score double"))
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "near")
    few = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    answers = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (few.join(alike.select(F.col("first").alias("near"), "ids"), "near")
            .join(asking.select("query_id", F.col("first").alias("asker")), "asker")
            .select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(answers)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
