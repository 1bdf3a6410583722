"""Near duplicates by SimHash fingerprints and BK-trees.

Documents whose fingerprints differ in few bits are linked. Fingerprints are
cut into blocks; two within the radius agree on all but ``radius`` blocks at
least, so every link lies inside a shard of fingerprints that agree on so many.
Each shard is indexed by BK-trees, whose children are keyed by their Hamming
distance to the parent, and a search follows only the edges within the radius
of the distance at hand. A shard larger than a tree may be is cut into parts,
and each pair of parts meets in a task of its own. A tree's links leave it as a
forest, never as all pairs, and a label-spreading join closes the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartscope.llm.common import pinned, whole_row

BITS = 64
#: The lowest bit of each byte of a 64-bit value.
LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: a bit is set if it is set in more than half of the shingles' XXH64 values.

    ASCII letters are lower-cased. A text shorter than a shingle is one shingle;
    a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
                if len(words) >= shingle_words else [b" ".join(words)])
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed))), ">u8").astype(np.uint64)
    # Each byte lane counts one bit over at most 255 hashes; lane i of shift k is bit 8 * i + k.
    starts = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), np.int64)
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & LOW_BITS, starts).astype("<u8")
        counts[:, k] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


class BKTree:
    """Distinct 64-bit values by Hamming distance; building and searching work on whole levels at once."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.child = np.full((len(values), BITS + 1), -1, np.int32)
        waiting, parent = np.arange(1, len(values)), np.zeros(max(0, len(values) - 1), np.int64)
        while len(waiting):
            edge = parent * (BITS + 1) + np.bitwise_count(values[waiting] ^ values[parent])
            edges, first, of = np.unique(edge, return_index=True, return_inverse=True)
            self.child.flat[edges] = waiting[first]  # the first to take an edge is the child; others go on below it
            parent = waiting[first][of]
            below = parent != waiting
            waiting, parent = waiting[below], parent[below]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query position, value position) at most ``radius`` bits apart."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        found = []
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            edges = distance[:, None] + np.arange(-radius, radius + 1)
            below = np.where((edges > 0) & (edges <= BITS), self.child[node[:, None], edges.clip(0, BITS)], -1)
            row, column = np.nonzero(below >= 0)
            query, node = query[row], below[row, column].astype(np.int64)
        return np.concatenate([q for q, _ in found]), np.concatenate([n for _, n in found])


def local_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over ``values`` with the components of all links within the radius."""
    tree, pairs = BKTree(values), []
    for start in range(0, len(values), 256):  # few queries at a time bound the search's memory
        query, near = tree.within(values[start:start + 256], radius)
        pairs.append((query + start, near))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, label[a], low)
        new = new[new]
        if (new == label).all():
            linked = label != np.arange(len(values))
            return values[linked], values[label[linked]]
        label = new


def shard_links(prints: DataFrame, radius: int, tree_rows: int) -> DataFrame:
    """Links (src, dst) between distinct fingerprints, as forests of the shards."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for same in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in same)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keyed = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in masks]))
                          .alias("shard", "agreed"))
    sizes = keyed.groupBy("shard", "agreed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / tree_rows)
    own = F.pmod(F.xxhash64("fp"), parts)
    cells = (keyed.join(sizes, ["shard", "agreed"])
             .select("shard", "agreed", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
                     .alias("other"))
             .select("shard", "agreed", F.least("own", "other").alias("part"), F.greatest("own", "other").alias("with"),
                     "fp"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in cells_of(batches):
            src, dst = local_links(values.view(np.uint64), radius)
            if len(src):
                yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))],
                                                 ["src", "dst"])

    key = ["shard", "agreed", "part", "with"]
    return cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(link, "src long, dst long").distinct()


def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each run of equal keys; the last column holds them, the others are the key."""
    held_key, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        *key, values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        rows = np.stack(key)
        starts = np.concatenate([[0], np.nonzero((rows[:, 1:] != rows[:, :-1]).any(axis=0))[0] + 1, [len(values)]])
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            this = rows[:, start].tobytes()
            if this != held_key and held:
                yield np.concatenate(held)
                held = []
            held_key = this
            held.append(values[start:end].copy())
    if held:
        yield np.concatenate(held)


def components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (src, dst) with the smallest node they reach: node, label.

    Labels spread over links, and each then moves on to its label's own label, so
    long chains close in few passes. Every pass is kept in the shared folder.
    """
    both = pinned(links.union(links.select("dst", "src")).distinct())
    labels = pinned(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near"))
                    .select("node", F.least("node", "near").alias("label")))
    while True:
        heard = (both.join(labels, both.dst == labels.node).groupBy("src").agg(F.min("label").alias("heard")))
        spread = labels.join(heard, labels.node == heard.src).select(
            "node", F.col("label").alias("old"), F.least("label", "heard").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = pinned(spread.join(onward, "label").select("node", "old", F.least("label", "next").alias("label")))
        labels = moved.select("node", "label")
        if moved.filter("label <> old").isEmpty():
            return labels


def fingerprint_groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int,
                       tree_rows: int) -> tuple[DataFrame, DataFrame]:
    """The rows (doc_id, name, fp), and for each fingerprint (fp) the first row of its component (first).

    ``name`` is a hash that tells texts of one id apart. Rows are ordered by id, null last, then by name.
    """
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    rows = pinned(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("name"),
                              prints(F.col(text_col)).alias("fp")))
    distinct = rows.groupBy("fp").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "name"))
                                      .alias("first"))
    joined = components(shard_links(distinct.select("fp"), max_bits, tree_rows))
    groups = distinct.join(joined, distinct.fp == joined.node, "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label"))
    firsts = groups.groupBy("label").agg(F.min("first").alias("first"))
    return rows, groups.drop("first").join(firsts, "label").select("fp", "first")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2, tree_rows: int = 1024) -> DataFrame:
    """One row per document: doc_id, fp (the fingerprint as a signed long), component_id.

    Documents are linked when their fingerprints differ in ``max_bits`` or fewer;
    ``component_id`` is the smallest id that links reach, the document's own
    included. Null, empty and blank texts have fingerprint 0 and are linked like
    any other. Null ids are kept and are smaller than no other id. Repeated rows
    share a component; other columns are ignored; an empty table gives an empty result.
    """
    rows, groups = fingerprint_groups(docs, id_col, text_col, shingle_words, max_bits, tree_rows)
    return rows.join(groups, "fp").select("doc_id", "fp", F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                            max_bits: int = 2, tree_rows: int = 1024) -> DataFrame:
    """``docs`` with one row of each component of near duplicates, all columns as they were.

    The row with the smallest id stays. A row without an id stays only if its
    whole component has none. Where an id has several texts, each row is judged by
    its own text; of rows equal in id and text, any one stays.
    """
    rows, groups = fingerprint_groups(docs, id_col, text_col, shingle_words, max_bits, tree_rows)
    copies = rows.groupBy("doc_id", "name").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    firsts = groups.select("first.doc_id", "first.name").distinct()
    same = firsts.doc_id.eqNullSafe(copies.doc_id) & (firsts.name == copies.name)
    stays = pinned(firsts.join(copies, same, "left").select(
        firsts.doc_id.alias("stays_id"), firsts.name.alias("stays_name"), F.col("copies").isNotNull().alias("repeated")))
    named = docs.select(whole_row(docs).alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("name"))
    here = F.col("id").eqNullSafe(F.col("stays_id")) & (F.col("name") == F.col("stays_name"))
    kept = named.join(stays.filter("not repeated"), here, "left_semi")
    repeated = stays.filter("repeated")
    if not repeated.isEmpty():  # only these rows are gathered by id and text
        kept = kept.unionByName(named.join(repeated, here, "left_semi").dropDuplicates(["id", "name"]))
    return kept.select("row.*")
