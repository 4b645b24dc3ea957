"""Test items of benchmarks found inside training documents.

Items are partitioned by size. For each size a document is read in overlapping
windows of about twice that size, which keeps a short item's share of a window
large however long the document is. Windows and items are sketched by the minima
of 64 hash functions over their five-word shingles; a window that shares any
minimum with an item makes the document a candidate. An item that is four fifths
contained shares none with a chance of about one in a million. Items of up to eight
shingles are too small for that and are looked up by the shingles themselves: as many
of each as leave too few to be contained without them. Candidates are then checked
exactly: the share of the item's shingles that the whole document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.textbytes import shingles, slices, text_buffers

HASHES = 64
SMALLEST = 8
# Items sketched together and sent to every task; more items are searched in turns.
BLOCK_ITEMS = 20_000

_RNG = np.random.Generator(np.random.PCG64(64))
_FACTORS = _RNG.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NONE = np.uint64(2**64 - 1)


class Items:
    """Shingle sets of a block of test items, with sketches grouped by size and, for
    small items, shingles to look up."""

    def __init__(self, ids: list, texts: pa.Array, share: float):
        runs, at = shingles(*text_buffers(texts))
        self.ids = ids
        self.sets = [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:])]
        levels = np.array([max(0, int(np.ceil(np.log2(max(1, len(s)) / SMALLEST)))) for s in self.sets], int)
        small = [(run, i) for i, s in enumerate(self.sets) if len(s) <= SMALLEST
                 for run in s[:len(s) - int(np.ceil(share * len(s) - 1e-9)) + 1]]
        self.runs = np.array([run for run, _ in small], np.uint64)
        order = np.argsort(self.runs, kind="stable")
        self.runs, self.holders = self.runs[order], np.array([i for _, i in small], int)[order]
        self.sizes = {}
        for level in sorted({int(x) for x, s in zip(levels, self.sets) if len(s) > SMALLEST}):
            members = np.array([i for i, s in enumerate(self.sets) if levels[i] == level and len(s)])
            tables = []
            for factor in _FACTORS:
                minima = np.array([(self.sets[i] * factor).min() for i in members])
                order = np.argsort(minima, kind="stable")
                marks = np.zeros(1 << 16, bool)
                marks[minima >> np.uint64(48)] = True
                tables.append((minima[order], members[order], marks))
            self.sizes[level] = tables

    def candidates(self, runs: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Windows that share a minimum with an item, and single shingles of small items:
        first and last shingle, item."""
        if len(self.runs):
            low, high = np.searchsorted(self.runs, runs, "left"), np.searchsorted(self.runs, runs, "right")
            for at in np.flatnonzero(high > low):
                for item in self.holders[low[at]:high[at]]:
                    yield int(at), int(at), int(item)
        if not self.sizes:
            return
        blocks = -(-len(runs) // SMALLEST)
        for k, factor in enumerate(_FACTORS):
            padded = np.full(blocks * SMALLEST, _NONE)
            padded[:len(runs)] = runs * factor
            minima = padded.reshape(-1, SMALLEST).min(axis=1)
            for level in range(max(self.sizes) + 1):
                if level:
                    minima = np.append(minima, _NONE) if len(minima) % 2 else minima
                    minima = np.minimum(minima[::2], minima[1::2])
                if level not in self.sizes:
                    continue
                known, members, marks = self.sizes[level][k]
                window = np.minimum(minima, np.append(minima[1:], _NONE))
                hits = np.flatnonzero(marks[window >> np.uint64(48)])
                low, high = np.searchsorted(known, window[hits], "left"), np.searchsorted(known, window[hits], "right")
                step = SMALLEST << level
                for hit, a, b in zip(hits[high > low], low[high > low], high[high > low]):
                    for item in members[a:b]:
                        yield int(hit) * step, (int(hit) + 2) * step - 1, int(item)


def find_contained_items(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_id_column: str = "item_id", item_text_column: str = "text", share: float = 0.8) -> DataFrame:
    """Pairs of document and test item of which the document holds at least ``share``
    of the distinct five-word shingles: both ids and ``containment`` (0 to 1).

    An item of fewer than five words counts as one shingle and is found only where it
    is a whole document. Null, empty and blank texts match nothing. Rows without an id
    take no part; repeated rows give one pair. Other columns are ignored.
    """
    tests = (items.select(F.col(item_id_column).alias("item"), F.col(item_text_column).cast("string").alias("text"))
             .where("item is not null and text is not null").distinct())
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null"))
    id_type, item_type = (frame.schema[0].dataType.simpleString() for frame in (rows, tests))
    turns = -(-tests.count() // BLOCK_ITEMS)
    found = None
    for turn in range(max(1, turns)):
        block = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(max(1, turns))) == turn).toArrow().sort_by("item")
        sketched = Items(block["item"].to_pylist(), block["text"].combine_chunks(), share)

        def search(batches: Iterator[pa.RecordBatch], sketched: Items = sketched) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches) if sketched.sizes or len(sketched.runs) else ():
                runs, at = shingles(*text_buffers(batch.column(1)))
                pairs = set()
                for first, last, item in sketched.candidates(runs):
                    low, high = np.searchsorted(at, [first, min(last, len(runs) - 1)], "right") - 1
                    pairs.update((text, item) for text in range(low, high + 1))
                ids, tested, shares = [], [], []
                held, text_held = None, -1
                for text, item in sorted(pairs):
                    if text != text_held:
                        held, text_held = np.unique(runs[at[text]:at[text + 1]]), text
                    wanted = sketched.sets[item]
                    common = np.intersect1d(wanted, held, assume_unique=True).size / len(wanted)
                    if common >= share:
                        ids.append(batch.column(0)[text].as_py())
                        tested.append(sketched.ids[item])
                        shares.append(common)
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema[0].type), pa.array(tested, block.schema[0].type), pa.array(shares, pa.float64())],
                                                 names=["id", "item", "containment"])

        part = rows.mapInArrow(search, f"id {id_type}, item {item_type}, containment double")
        found = part if found is None else found.unionByName(part)
    return (found.groupBy("id", "item").agg(F.max("containment").alias("containment"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_id_column), "containment"))
