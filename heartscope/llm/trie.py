"""Prefix trie of conversations, as a table of nodes.

Conversations that begin with the same turns share nodes, so the trie says how
much of a corpus of chats, agent runs or regenerated answers is prefix work that
can be computed once. A node is named by a digest that chains its turns' digests.

Subtree figures need a node's whole subtree. Nodes that few conversations share
are dealt to shards by the branch they belong to. A shard gives its nodes slots by
a minimal perfect hash, scatters their counts into flat arrays and adds them up
through the slots of their parents, deepest first. The busy nodes above the
branches, few however many conversations there are, form a last shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heartscope.llm.common import pinned, small

KEY_BYTES = 16
ROOT, NOWHERE = bytes(KEY_BYTES), b"\xff" * KEY_BYTES
#: Nodes that a shard holds on average.
SHARD_NODES = 200_000
#: Nodes shared by more conversations than this, or than the square root of all, lie above the branches.
BRANCH = 10_000
#: Neighbouring conversation ids, as a power of two, that are listed together before they are hashed.
LISTED = 12

_NODE = "digest binary, parent binary, depth long, conv_id long, n_convs long"


class SlotTable:
    """A minimal perfect hash of n different keys, rows of two unsigned 64-bit numbers, to the slots 0 to n - 1.

    A key that falls alone on a place of a level takes it; the others go on to the
    next level. Slots keep their keys, so a lookup never takes a key for another.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.slot, left, taken = np.empty(len(keys), np.int64), np.arange(len(keys)), 0
        while len(left):
            place = self._place(keys[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            rank, fits = taken + np.cumsum(alone) - 1, alone[place]
            self.slot[left[fits]] = rank[place[fits]]
            self.levels.append((alone, rank))
            left, taken = left[~fits], taken + int(alone.sum())
        self.keys = np.empty_like(keys)
        self.keys[self.slot] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        # The upper half of the product depends on all bits of the key, and differently so on each level.
        mixed = (keys[:, 0] + np.uint64(level) * (keys[:, 1] | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' slots, -1 for a key that the table lacks."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(keys[left], level, len(alone))
            fits = alone[place]
            found[left[fits]] = rank[place[fits]]
            left = left[~fits]
        if len(self.keys):
            found[(self.keys[found] != keys).any(axis=1)] = -1
        return found


def subtree_sums(shard: pa.Table) -> pa.Table:
    """Add a shard's nodes up towards their tops; ``parent_conv_id`` stays null where the parent is in another shard.

    ``children``, ``leaves`` and ``saved`` come with what lies in shards below.
    """
    def numbers(name: str) -> np.ndarray:
        out = np.empty(shard.num_rows, np.int64)
        out[table.slot] = shard[name].to_numpy()
        return out

    def keys(name: str) -> np.ndarray:
        return np.frombuffer(b"".join(shard[name].to_pylist()), "<u8").reshape(-1, 2)

    table = SlotTable(keys("digest"))
    parent = np.empty(shard.num_rows, np.int64)
    parent[table.slot] = table.find(keys("parent"))
    depth, conv, children, leaves, saved = map(numbers, ("depth", "conv_id", "children", "leaves", "saved"))
    np.add.at(children, parent[parent >= 0], 1)
    leaves[children == 0] = 1
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    given = shard.select(["digest", "parent", "depth", "conv_id", "n_convs"])
    inside = parent[table.slot] >= 0
    above = pa.array(np.where(inside, conv[parent[table.slot]], 0), mask=~inside)
    return pa.Table.from_arrays([*given.columns, above, *(pa.array(a[table.slot]) for a in (children, leaves, saved))],
                                [*given.column_names, "parent_conv_id", "n_children", "n_leaves", "saved_tokens"])


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation, the empty one included: conv_id, depth, digest, parent, chars (of its last text).

    Turns are reduced to digests before they are moved. A conversation's digests
    then stream through one task, which holds one at a time.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), own.alias("own"),
                        F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, depth, digest = None, 0, ROOT
        for batch in batches:
            out = []
            for conv, own, chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "own", "chars")), strict=True):
                if conv != at:
                    at, depth, digest = conv, 0, ROOT
                    out.append((conv, depth, digest, NOWHERE, 0))
                if own is not None:
                    parent, depth = digest, depth + 1
                    digest = hashlib.sha256(parent + own).digest()[:KEY_BYTES]
                    out.append((conv, depth, digest, parent, chars))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema,
                                                                                     strict=True)], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("digest", pa.binary()), ("parent", pa.binary()),
                        ("chars", pa.int64())])
    return (rows.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "own")
            .mapInArrow(chain, "conv_id long, depth long, digest binary, parent binary, chars long"))


def ends(rows: DataFrame) -> DataFrame:
    """By node (``end``) where conversations end: the SHA-256 of their ids, ascending, joined by commas.

    Ids are listed by range first, so that a node where very many conversations end is few rows.
    """
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "digest"))["digest"].alias("end"))
    listed = last.groupBy("end", F.shiftright("conv_id", LISTED).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            done = []
            for end, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if end == at:
                    state.update(b"," + ids.encode())
                    continue
                if at is not None:
                    done.append((at, state.hexdigest()))
                at, state = end, hashlib.sha256(ids.encode())
            yield rows_of(done)
        if at is not None:
            yield rows_of([(at, state.hexdigest())])

    def rows_of(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([e for e, _ in done], pa.binary()),
                                           pa.array([d for _, d in done], pa.string())], ["end", "ends_sha256"])

    return (listed.repartition("end").sortWithinPartitions("end", "part").select("end", "ids")
            .mapInArrow(digest, "end binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, branch: int = BRANCH,
                shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (the root).

    ``turns`` has conv_id and turn (whole numbers), role and text; other columns
    are ignored. A null role or text is empty, a null turn comes first, and turns
    of the same number follow each other in a fixed order. Repeated rows are turns
    of their own; rows without conv_id are left out. ``conversations`` may name
    further ones (conv_id), which have no turn and belong to the root alone.
    Without any conversation the result is empty.

    Columns: conv_id (the smallest of those that begin so), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (childless nodes in the
    subtree, itself included), saved_tokens (over the subtree, the code points of a
    node's last text times the conversations beyond the first), ends_sha256 (of the
    ids, ascending and joined by commas, of the conversations that end here).
    ``branch`` and ``shard_nodes`` bound what one task holds and change no figure.
    """
    rows = pinned(prefixes(turns, conversations))
    nodes = pinned(rows.groupBy("digest").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "chars")), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"))).withColumns(
        {"saved": (F.col("n_convs") - 1) * F.col("chars"), "children": F.lit(0).cast("long"),
         "leaves": F.lit(0).cast("long")}).drop("chars")
    total, found = nodes.agg(F.max("n_convs"), F.count(F.lit(1))).first()
    busy = F.col("n_convs") > max(branch, isqrt(total or 0))
    above = nodes.filter(busy)
    # A conversation's first node that is not busy names the branch of all its later ones.
    branches = (rows.join(small(above.select("digest")), "digest", "left_anti").groupBy("conv_id")
                .agg(F.min(F.struct("depth", "digest"))["digest"].alias("branch")))
    schema = f"{_NODE}, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
    shard = F.pmod(F.xxhash64("branch"), F.lit(found // shard_nodes + 1))
    below = pinned(nodes.filter(~busy).join(branches, "conv_id").withColumn("shard", shard).drop("branch")
                   .groupBy("shard").applyInArrow(subtree_sums, schema))
    tops = below.filter("parent_conv_id is null").groupBy(F.col("parent").alias("digest")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("more"))
    joined = above.drop("children", "leaves").join(tops, "digest", "left").withColumn(
        "saved", F.col("saved") + F.coalesce("more", F.lit(0))).drop("more").fillna(0, ["children", "leaves"])
    crown = pinned(joined.groupBy().applyInArrow(subtree_sums, schema))
    parents = small(crown.select(F.col("digest").alias("parent"), F.col("conv_id").alias("above")))
    placed = below.join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above").unionByName(crown)
    return placed.join(ends(rows), F.col("digest") == F.col("end"), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
