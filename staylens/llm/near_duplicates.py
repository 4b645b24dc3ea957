"""Near-duplicate documents by fast similarity sketching.

A document is the set of its five-word shingles. The sketch throws every shingle
into one of 128 bins, round after round with new hash functions, until each bin
has its smallest value; later rounds fill one given bin each, so that none stays
empty however small the set. Bands of five bins propose groups of documents, and
within a group links are confirmed on the full sets.

Copies with equal sets are one class from the start. No list of all pairs is ever
made: a group is worked off in blocks of bounded size that return only the links
that join something new, and across blocks only documents outside the group's
largest component are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.textbytes import mix, shingles, slices, text_buffers
from staylens.operators.components import connected_components
from staylens.operators.joins import broadcast_if_small
from staylens.session import materialize

BINS = 128
BAND_ROWS = 5
# Documents compared with one another in one task.
BLOCK_DOCUMENTS = 512

_SEEDS = np.random.Generator(np.random.PCG64(128)).integers(1, 2**63, 2 * BINS, dtype=np.uint64)


def sketch(values: np.ndarray) -> np.ndarray:
    """The 128 coordinates of a non-empty set of 64-bit values. Two sets agree in a
    coordinate about as often as their similarity says."""
    out = np.zeros(BINS, np.uint64)
    empty = np.ones(BINS, bool)
    low = np.uint64(57)
    for start, stop in ((0, 1), (1, 4), (4, 16), (16, BINS)):
        rounds = np.arange(start, stop)
        thrown = mix(values[None, :] ^ _SEEDS[rounds, None])
        # Order by bin, then round, then value.
        keys = np.sort((thrown >> low << low | rounds.astype(np.uint64)[:, None] << np.uint64(49)
                        | thrown & np.uint64(2**49 - 1)).ravel())
        bins = (keys >> low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
        new = first[empty[bins[first]]]
        out[bins[new]] = keys[new]
        empty[bins[new]] = False
        if not empty.any():
            return out
    for k in np.flatnonzero(empty):
        out[k] = mix(values ^ _SEEDS[BINS + k]).min()
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = BINS // BAND_ROWS
    weights = _SEEDS[:BAND_ROWS] | np.uint64(1)
    marks = np.arange(count, dtype=np.uint64)
    for batch in slices(batches):
        runs, at = shingles(*text_buffers(batch.column(1)))
        sizes, first, second, bands = [], [], [], []
        for a, b in zip(at[:-1], at[1:]):
            values = np.unique(runs[a:b])
            sizes.append(len(values))
            first.append(mix(values).sum())
            second.append(mix(values ^ _SEEDS[0]).sum())
            if len(values):
                rows = sketch(values)[:count * BAND_ROWS].reshape(count, BAND_ROWS)
                bands.append(mix((rows * weights).sum(axis=1) + marks).view(np.int64))
            else:
                bands.append(np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)),
             pa.array(np.array(second, np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
            names=["id", "n_shingles", "set_a", "set_b", "bands"])


def new_links(sets: list[np.ndarray], parts: list, asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets at least ``percent`` similar, of which one asks, leaving out
    those within a part that earlier links already join."""
    if len(sets) < 2:
        return []
    parent: dict = {part: part for part in parts}

    def root(part):
        while parent[part] != part:
            parent[part] = part = parent[parent[part]]
        return part

    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(codes.max() + 1, bool)
    out = []
    for i in np.flatnonzero(asks):
        own = codes[begin[i]:begin[i + 1]]
        mark[own] = True
        common = np.add.reduceat(mark[codes], begin[:-1], dtype=np.int64)
        mark[own] = False
        for j in np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common)):
            a, b = root(parts[i]), root(parts[j])
            if a != b:
                parent[a] = b
                out.append((i, j))
    return out


def _confirm(documents: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links among ``members`` (id, group, block, part, asks) on their full sets."""
    rows = documents.join(broadcast_if_small(members), "id").select("group", "block", "id", "part", "asks", "text")
    kind = documents.schema["id"].dataType.simpleString()

    def confirm(table: pa.Table) -> pa.Table:
        runs, at = shingles(*text_buffers(table["text"]))
        sets = [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:])]
        found = new_links(sets, table["part"].to_pylist(), table["asks"].to_numpy(), percent)
        ids = table["id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array([i for i, _ in found], pa.int64())),
                         "b": ids.take(pa.array([j for _, j in found], pa.int64()))})

    return rows.groupBy("group", "block").applyInArrow(confirm, f"a {kind}, b {kind}")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """``id_column``, ``n_shingles`` (size of the document's set), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (it is that one itself) for every
    row with an id. Two documents are linked when their common shingles are at least
    ``percent`` of all that either has.

    A text of fewer than five words has its whole word sequence as its only shingle.
    Null, empty and blank texts have none and are linked with nothing. Rows that
    repeat an id are copies of one document. Other columns are ignored.
    """
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .where("id is not null"))
    kind = rows.schema["id"].dataType.simpleString()
    sketches = materialize(rows.mapInArrow(
        _sketches, f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>"))

    classes = (sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    buckets = materialize(classes.select("id", F.explode("bands").alias("band")))
    shared = (buckets.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n"))
              .where("n > 1").select("band", "leader"))
    groups = materialize(connected_components(buckets.join(shared, "band").where("id <> leader").select("id", "leader"))
                         .select(F.col("node").alias("id"), F.col("component").alias("group")))
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS)
    # A few members stand in every block of their group, which joins the blocks' components.
    everywhere = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.lit(1), F.floor(F.col("n") / 8))) == 0
    members = materialize(groups.join(sizes, "group").withColumn("blocks", blocks).select(
        "id", "group", "n", F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                                      .otherwise(F.array(F.pmod(F.xxhash64("id"), F.col("blocks"))))).alias("block"),
        F.col("id").alias("part"), F.lit(True).alias("asks")))
    links = materialize(_confirm(rows, members.drop("n"), percent))

    large = members.where(F.col("n") > BLOCK_DOCUMENTS).select("id", "group", "n").distinct()
    if not large.isEmpty():
        parts = materialize(large.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
                            .withColumn("part", F.coalesce("component", "id")).drop("component"))
        largest = (parts.groupBy("group", "part").agg(F.count("*").alias("size"))
                   .groupBy("group").agg(F.max_by("part", F.struct("size", "part")).alias("main"),
                                         (F.sum("size") - F.max("size")).alias("others")).where("others > 0"))
        placed = parts.join(largest, "group").withColumn("blocks", blocks).withColumn("turns", F.ceil(F.col("others") / BLOCK_DOCUMENTS))
        block, turn = F.pmod(F.xxhash64("id"), F.col("blocks")), F.pmod(F.xxhash64("id", F.lit(2)), F.col("turns"))
        start = F.lit(0).cast("long")
        asked = placed.select("id", "group", "part", "turns", block.alias("at"), F.explode(F.sequence(start, F.col("turns") - 1)).alias("turn"), F.lit(False).alias("asks"))
        asking = placed.where("part <> main").select("id", "group", "part", "turns", F.explode(F.sequence(start, F.col("blocks") - 1)).alias("at"), turn.alias("turn"), F.lit(True).alias("asks"))
        across = materialize(asked.unionByName(asking).select("id", "group", (F.col("at") * F.col("turns") + F.col("turn")).alias("block"), "part", "asks"))
        links = links.unionByName(_confirm(rows, across, percent))

    found = connected_components(links).withColumnRenamed("node", "id")
    named = classes.select("set_a", "set_b", "id").join(found, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    return (sketches.select("id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))
