"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each vector is hashed in a few tables by rounded random projections. A query
visits, in every table, the buckets next to its own in the order in which they
are likeliest to hold its neighbours; what they hold is merged and ranked by the
exact inner product. Largest inner product becomes smallest distance by adding
one coordinate that brings all vectors to the same length. Vectors of similar
length are hashed together, so that a few long ones do not squeeze the rest into
a few buckets.

Vectors are dealt to shards by a hash of their id, so one crowded bucket is
spread over all shards. Each shard returns its best ``k`` for each query, and
the best of these are the answer. A shard whose buckets hold fewer than ``k``
is searched whole for that query, so no answer is shorter than it has to be.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a shard and queries in a block: bounds on what one task holds.
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
# Up to so many vectors of similar length are all ranked, which costs less than hashing them.
SMALL_PART = 256


class Hashing:
    """``tables`` groups of ``functions`` projections, each rounded to cells of ``width``."""

    def __init__(self, size: int, tables: int, functions: int, width: float, seed: int = 7):
        rng = np.random.Generator(np.random.PCG64(seed))
        self.directions = rng.standard_normal((tables, size + 1, functions))
        self.shifts = rng.uniform(0, width, (tables, functions))
        self.width = width
        self.moves = np.array(list(itertools.product((-1, 0, 1), repeat=functions)))
        self.weights = np.array([1, 1_009, 1_000_003, 19_349_663, 83_492_791, 49_979_693,
                                 7_919_191, 15_485_863])[:functions]

    def cells(self, table: int, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell numbers of the points and where in its cell (0 to 1) each lies."""
        x = (points @ self.directions[table] + self.shifts[table]) / self.width
        low = np.floor(x)
        return low.astype(np.int64), x - low

    def buckets(self, table: int, points: np.ndarray) -> np.ndarray:
        return self.cells(table, points)[0] @ self.weights

    def probes(self, table: int, points: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` buckets likeliest to hold neighbours of each point, best first:
        the cost of a move is the squared distance to the cell border it crosses."""
        cells, inside = self.cells(table, points)
        cost = np.stack([inside ** 2, np.zeros_like(inside), (1 - inside) ** 2])
        total = sum(cost[self.moves[:, f] + 1, :, f] for f in range(cells.shape[1])).T
        order = np.argsort(total, axis=1, kind="stable")[:, :count]
        return (cells[:, None, :] + self.moves[order]) @ self.weights


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Length of each non-zero vector, also where the squares leave the range of numbers."""
    largest = np.abs(vectors).max(axis=1)
    return largest * np.linalg.norm(vectors / largest[:, None], axis=1)


def parts_by_length(sizes: np.ndarray) -> list[slice]:
    """Cut descending lengths into parts whose shortest is over half of their longest."""
    parts, start = [], 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(-sizes, -sizes[start] / 2, "left")))
        parts.append(slice(start, stop))
        start = stop
    return parts


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Scale by the longest length and add the coordinate that makes all lengths 1."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
    return np.column_stack([scaled, rest])


def search_shard(ids, vectors, query_ids, queries, hashing, probes, k):
    """Best ``k`` of one shard for each query, as arrays of query id, vector id and score."""
    sizes = lengths(vectors)
    order = np.argsort(-sizes, kind="stable")
    ids, vectors, sizes = ids[order], vectors[order], sizes[order]
    targets = np.column_stack([queries / lengths(queries)[:, None], np.zeros(len(queries))])
    wanted = [hashing.probes(table, targets, probes) for table in range(len(hashing.directions))]
    always, index = np.zeros(len(ids), bool), []
    for part in parts_by_length(sizes):
        if part.stop - part.start <= SMALL_PART:
            always[part] = True
            continue
        points = lifted(vectors[part], sizes[part.start])
        for table, buckets in enumerate(wanted):
            keys, codes = np.unique(hashing.buckets(table, points), return_inverse=True)
            at = np.minimum(np.searchsorted(keys, buckets), len(keys) - 1)
            index.append((part, codes, len(keys), at, keys[at] == buckets))
    found = []
    for q, query in enumerate(queries):
        seen = always.copy()
        for part, codes, n, at, there in index:
            visited = np.zeros(n, bool)
            visited[at[q][there[q]]] = True
            seen[part] |= visited[codes]
        others = ids != query_ids[q]
        near = np.flatnonzero(seen & others)
        if len(near) < k:
            near = np.flatnonzero(others)
        scores = vectors[near] @ query
        if len(near) > k:
            # Slightly below the k-th score, so that equal vectors are all ranked by id.
            floor = np.partition(scores, len(scores) - k)[len(scores) - k]
            near = near[scores >= floor - 1e-9 * max(1.0, abs(floor))]
        exact = (vectors[near] * query).sum(axis=1)
        order = np.lexsort((ids[near], -exact))[:k]
        found.append((np.full(len(order), query_ids[q]), ids[near][order], exact[order]))
    return [np.concatenate(part) for part in zip(*found)]


def _numbers(count: int) -> Column:
    """An array of 0 .. count-1."""
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_column: str = "vec_id",
                       vector_column: str = "embedding", k: int = 20, tables: int = 10,
                       functions: int = 5, width: float = 1.3, probes: int = 64) -> DataFrame:
    """For each row for which ``is_query`` holds, the ``k`` other rows with the
    largest inner product among those that the hash tables propose: ``query_id``,
    ``rank`` from 1, the neighbour's id and ``score``. Equal scores go by smaller id.
    A query has fewer than ``k`` rows only where there are fewer other vectors.

    Vectors that are null, zero, of another length than most, or that hold null or
    non-finite components take no part, nor do rows without an id. Rows that repeat
    an id count once. Other columns are ignored.
    """
    value = F.col(vector_column).cast("array<double>")
    usable = (vectors.select(F.col(id_column).cast("long").alias("id"), value.alias("vector"), is_query.alias("query"))
              .where("id is not null and vector is not null and size(vector) > 0")
              .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
              .where("exists(vector, x -> x != 0)"))
    sizes = (usable.groupBy(F.size("vector").alias("size"))
             .agg(F.count("*").alias("n"), F.sum(F.col("query").cast("long")).alias("queries"))
             .orderBy(F.desc("n"), "size").limit(1).collect())
    size, n, n_queries = sizes[0] if sizes else (1, 0, 0)
    shards, blocks = -(-max(n, 1) // SHARD_ROWS), -(-max(n_queries or 0, 1) // BLOCK_QUERIES)
    hashing = Hashing(size, tables, functions, width)

    # Single-precision vectors travel as they are stored and are widened in the search.
    stored_type = "array<float>" if vectors.schema[vector_column].dataType.simpleString() == "array<float>" else "array<double>"
    rows = usable.where(F.size("vector") == size).select("id", F.col("vector").cast(stored_type).alias("vector"), "query")
    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    stored = rows.select(shard.alias("shard"), F.explode(_numbers(blocks)).alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asking = rows.where("query").select(F.explode(_numbers(shards)).alias("shard"), block.alias("block"), F.lit(True).alias("asks"), "id", "vector")

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        points = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)
        _, first = np.unique(ids[~asks], return_index=True)
        _, first_asking = np.unique(ids[asks], return_index=True)
        if not len(first) or not len(first_asking):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        parts = [search_shard(ids[~asks][first], points[~asks][first], ids[asks][chosen], points[asks][chosen],
                              hashing, probes, k)
                 for chosen in np.array_split(first_asking, -(-len(first_asking) // 256))]
        query_id, neighbour, score = [np.concatenate(column) for column in zip(*parts)]
        return pa.table({"query_id": query_id, "id": neighbour, "score": score})

    best = stored.unionByName(asking).groupBy("shard", "block").applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
