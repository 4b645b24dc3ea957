"""The trie of conversations: which ones begin with the same turns, and how much text that is.

Equal conversations are first counted as one. The others are sorted by the digests of
their turns, so that all that begin alike stand side by side, and dealt to tasks in that
order. For each neighbour it is known how many turns both begin with. The members of a
prefix are then the conversations around it that share at least so many, and a table of
least values over all spans of two, four, eight and more neighbours lets each prefix find
both ends of its own interval by binary search.

Only prefixes of a task's first or last conversation can have members elsewhere. Their
partial figures, a few rows for each task, are put together at the end in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import broadcast_if_small
from staylens.session import materialize

DIGEST_BYTES = 16
# Digests of turns that one task sorts out.
TASK_TURNS = 1 << 20

FIGURES = ["n_convs", "n_children", "n_leaves", "saved_chars", "n_endings"]
COLUMNS = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ending_id"]
NODE = ", ".join(f"{x} long" for x in COLUMNS)
# What only the prefixes have that may go on in other tasks, or whose parent does.
LOOSE = "edge long, turn binary, chars long, parent_edge long"


class Trie(NamedTuple):
    nodes: DataFrame
    endings: DataFrame


class Least:
    """The least of any span of values, from a table of the spans of 1, 2, 4 ... values."""

    def __init__(self, values: np.ndarray):
        self.table = [values]
        while 2 << len(self.table) - 1 <= len(values):
            below, span = self.table[-1], 1 << len(self.table) - 1
            self.table.append(np.minimum(below[:-span], below[span:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.table[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.table[k][first[at]], self.table[k][last[at] - (1 << k) + 1])
        return out

    def reach(self, place: np.ndarray, bound: np.ndarray, way: int) -> np.ndarray:
        """How many values from ``place`` on, going right (``way`` 1) or left (-1), are not
        below ``bound``."""
        count = np.zeros(len(place), np.int64)
        for k in range(len(self.table) - 1, -1, -1):
            start = place + count if way > 0 else place - count - (1 << k) + 1
            inside = (start >= 0) & (start < len(self.table[k]))
            count += (inside & (self.table[k][np.where(inside, start, 0)] >= bound)).astype(np.int64) << k
        return count


class Prefixes:
    """Distinct prefixes of sorted, distinct keys, each key one digest for each turn. A
    prefix stands in the order of keys, shorter ones first, so those that begin with it
    follow it."""

    def __init__(self, keys: list[bytes]):
        self.size = np.array([len(key) // DIGEST_BYTES for key in keys])
        self.begin = np.concatenate([[0], np.cumsum(self.size)])
        turns = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        key = np.repeat(np.arange(len(keys)), self.size)
        depth = np.arange(len(turns)) - self.begin[key]
        there = (key > 0) & (depth < self.size[key - 1])
        same = there.copy()
        same[there] = (turns[there] == turns[self.begin[key[there] - 1] + depth[there]]).all(axis=1)
        # Turns that a key begins with like the one before it. The root is new with the first key.
        self.common = self.size.copy()
        np.minimum.at(self.common, key[~same], depth[~same])
        self.common[0] = -1
        self.least = Least(self.common)
        new = self.size - self.common
        self.at = np.concatenate([[0], np.cumsum(new)])
        self.first = np.repeat(np.arange(len(keys)), new)
        self.depth = np.arange(self.at[-1]) - self.at[self.first] + self.common[self.first] + 1
        self.last = self.first + self.least.reach(self.first + 1, self.depth, 1)
        # The prefixes behind a prefix that begin with it end here.
        self.stop = self.at[self.last + 1]
        self.parent = np.arange(self.at[-1]) - 1
        branching = self.at[1:-1]
        self.parent[branching] = self.find(np.arange(1, len(keys)), self.common[1:])

    def find(self, key: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The prefix of ``depth`` turns of each key."""
        first = key - self.least.reach(key, depth, -1)
        return self.at[first] + depth - self.common[first] - 1

    def chars(self, lengths: np.ndarray) -> np.ndarray:
        """``lengths`` of all turns for the last turn of each prefix; 0 for the root."""
        return np.where(self.depth > 0, np.append(lengths, 0)[self.begin[self.first] + self.depth - 1], 0)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each prefix and all that begin with it."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.stop] - sums[:-1]


def _nodes(table: pa.Table) -> dict[str, np.ndarray]:
    """Figures of all prefixes of one task's conversations (key, id, n, lengths), in order."""
    keys, ids, n = table["key"].to_pylist(), table["id"].to_numpy(), table["n"].to_numpy()
    tree = Prefixes(keys)
    members = np.concatenate([[0], np.cumsum(n)])
    members = members[tree.last + 1] - members[tree.first]
    conv_id = Least(ids).of(tree.first, tree.last)
    chars = tree.chars(table["lengths"].combine_chunks().flatten().to_numpy())
    left, right = tree.first == 0, tree.last == len(keys) - 1
    open_ = left | right
    inner = ~open_
    has_parent = tree.parent >= 0
    leaf = np.bincount(tree.parent[has_parent], minlength=len(members)) == 0
    # An open prefix is given figures of closed ones only: its own depend on other tasks.
    leaves, saved = tree.below((leaf & inner).astype(np.int64)), tree.below(np.where(inner, (members - 1) * chars, 0))
    hanging = np.flatnonzero(inner & open_[tree.parent])
    direct = [np.bincount(tree.parent[hanging], weights, len(members)).astype(np.int64) for weights in (None, leaves[hanging], saved[hanging])]
    children = np.bincount(tree.parent[has_parent], minlength=len(members))
    ends = tree.size[tree.first] == tree.depth
    edge = np.where(left, ids[0], ids[-1])
    turn = [b"" if depth == 0 else keys[key][(depth - 1) * DIGEST_BYTES:depth * DIGEST_BYTES] if loose else None
            for key, depth, loose in zip(tree.first.tolist(), tree.depth.tolist(), open_.tolist())]
    out = {"conv_id": conv_id, "depth": tree.depth, "parent_conv_id": conv_id[tree.parent], "n_convs": members,
           "n_children": np.where(open_, direct[0], children), "n_leaves": np.where(open_, direct[1], leaves),
           "saved_chars": np.where(open_, direct[2], saved), "n_endings": np.where(ends, n[tree.first], 0),
           "ending_id": pa.array(ids[tree.first], mask=~ends), "edge": pa.array(edge, mask=inner), "turn": pa.array(turn, pa.binary()),
           "chars": chars, "parent_edge": pa.array(edge[tree.parent], mask=~(inner & open_[tree.parent]))}
    # The last conversation's first turns may stand with the first conversation; say them again, with nothing counted.
    shared = np.flatnonzero(left & right) if len(keys) > 1 else np.zeros(0, np.int64)
    again = pa.table(out).take(pa.array(shared))
    for name in FIGURES:
        again = again.set_column(again.column_names.index(name), name, pa.array(np.zeros(len(shared), np.int64)))
    again = again.set_column(again.column_names.index("edge"), "edge", pa.array(np.full(len(shared), ids[-1])))
    return pa.concat_tables([pa.table(out), again])


def _join_edges(table: pa.Table) -> pa.Table:
    """Final figures of the prefixes that several tasks may share, once for each edge that
    begins with them; ``own`` marks one of these."""
    table = table.sort_by([("edge", "ascending"), ("depth", "ascending")])
    edges, start = np.unique(table["edge"].to_numpy(), return_index=True)
    turns, stop = table["turn"].to_pylist(), np.append(start[1:], table.num_rows)
    keys = [b"".join(turns[a:b]) for a, b in zip(start, stop)]
    order = sorted(range(len(keys)), key=keys.__getitem__)
    tree = Prefixes([keys[i] for i in order])
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys))
    depth = table["depth"].to_numpy()
    node = tree.find(np.repeat(rank, stop - start), depth)
    count = len(tree.depth)
    total = {}
    for name in FIGURES:
        total[name] = np.zeros(count, np.int64)
        np.add.at(total[name], node, table[name].to_numpy())
    ids = table["conv_id"].to_numpy()
    first = np.full(count, np.iinfo(ids.dtype).max, ids.dtype)
    np.minimum.at(first, node, ids)
    chars = np.zeros(count, np.int64)
    chars[node] = table["chars"].to_numpy()
    endings, ends = np.zeros(count, ids.dtype), table["ending_id"].is_valid().to_numpy()
    endings[node[ends]] = table["ending_id"].drop_null().to_numpy()
    total["n_children"] += np.bincount(tree.parent[1:], minlength=count)
    total["n_leaves"] = tree.below(total["n_leaves"] + (total["n_children"] == 0))
    total["saved_chars"] = tree.below(total["saved_chars"] + (total["n_convs"] - 1) * chars)
    own = np.zeros(table.num_rows, bool)
    own[np.unique(node, return_index=True)[1]] = True
    return pa.table({"conv_id": first[node], "depth": depth, "parent_conv_id": pa.array(first[tree.parent[node]], mask=depth == 0),
                     **{name: total[name][node] for name in FIGURES}, "ending_id": pa.array(endings[node], mask=total["n_endings"][node] == 0),
                     "edge": table["edge"], "own": own})


def prefix_trie(turns: DataFrame, also: DataFrame | None = None, id_column: str = "conv_id", order_column: str = "turn",
                role_column: str = "role", text_column: str = "text") -> Trie:
    """All different beginnings of conversations, with what begins so.

    ``nodes`` has one row for each sequence of ``depth`` turns (role and text) that a
    conversation begins with, also for none (the root): ``conv_id``, the smallest id among
    the ``n_convs`` conversations that do, ``parent_conv_id``, that of the sequence without
    its last turn, ``n_children`` sequences of one turn more, ``n_leaves`` sequences below
    it or itself that none carries on, and ``saved_chars``, the characters that need not be
    stored again if every sequence from here on is kept once. ``n_endings`` conversations
    are just these turns, the smallest of their ids being ``ending_id``, else null.

    ``endings`` names this ``ending_id`` for each ``conv_id``.

    Turns go by ``order_column``, nulls first; those with equal order go by digest. Null
    role and text are empty. Ids are whole numbers; rows without one are left out.
    ``also`` may hold ids of conversations without any turn. Without conversations there
    are no rows. Other columns are ignored. One conversation takes 20 bytes of memory a turn.
    """
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_column, text_column))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    rows = turns.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.struct(F.col(f"`{order_column}`").alias("place"), digest.alias("digest"),
                                                                     F.length(text).alias("chars")).alias("turn"))
    if also is not None:
        rows = rows.unionByName(also.select(F.col(f"`{id_column}`").cast("long").alias("id")), allowMissingColumns=True)
    conversations = materialize(rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "id", F.unhex(F.array_join("turns.digest", "")).alias("key"), F.col("turns.chars").alias("lengths")))
    distinct = conversations.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("lengths").alias("lengths"))
    size = conversations.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if filled:
            yield from _nodes(pa.Table.from_batches(filled)).to_batches(10_000)

    found = materialize(distinct.repartitionByRange(size // TASK_TURNS + 1, "key").sortWithinPartitions("key")
                        .mapInArrow(walk, f"{NODE}, {LOOSE}"))
    edges = materialize(found.where("edge is not null").groupBy().applyInArrow(_join_edges, f"{NODE}, edge long, own boolean"))
    above = broadcast_if_small(edges.select(F.col("edge").alias("parent_edge"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")))
    closed = (found.where("edge is null").join(above, ["parent_edge", "depth"], "left")
              .withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")))
    nodes = closed.select(COLUMNS).unionByName(edges.where("own").select(COLUMNS))

    repeated = materialize(distinct.where("n > 1").select("key", F.col("id").alias("ending_id")))
    endings = conversations.select("id", "key").join(broadcast_if_small(repeated), "key", "left").select(
        F.col("id").alias("conv_id"), F.coalesce("ending_id", "id").alias("ending_id"))
    return Trie(nodes, endings)


def digest_endings(endings: DataFrame) -> DataFrame:
    """``ending_id`` and ``ids_sha256``, the SHA-256 of the ids that share it, in rising order
    with commas between. Rows stream through in that order, so that no list is ever held;
    the ids of one group pass through one task, as a digest has to read them in turn."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, hashlib.sha256()
        for batch in batches:
            done: dict = {}
            for part in batch.to_pandas().groupby("ending_id", sort=False)["conv_id"]:
                joined = ",".join(map(str, part[1])).encode()
                if part[0] == group:
                    state.update(b"," + joined)
                    continue
                if group is not None:
                    done[group] = state.hexdigest()
                group, state = part[0], hashlib.sha256(joined)
            yield from result(done)
        if group is not None:
            yield from result({group: state.hexdigest()})

    def result(done: dict) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_pydict({"ending_id": list(done), "ids_sha256": list(done.values())})

    return (endings.select("ending_id", "conv_id").repartition("ending_id").sortWithinPartitions("ending_id", "conv_id")
            .mapInArrow(digest, "ending_id long, ids_sha256 string"))
