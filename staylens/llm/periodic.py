"""Runs of repeating words, found over a grammar made by recompression.

A run is a stretch of words that repeats itself with some period, at least twice. It
holds two words that are equal, one period apart, of which the first stands at a
multiple of the period. These are the candidates: for each period a grid of places, and
over all periods about n log n of them. How far the words around two places agree is
then read from a grammar.

The grammar is built by turns. One turn writes each block of equal symbols as one
symbol, the next joins pairs whose first symbol is in one half of the alphabet and
whose second is in the other. Equal stretches thereby get equal symbols wherever they
stand, but for their ends. Two places are compared by climbing while the symbols agree
and descending where they do not, with one step at each level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.textbytes import mix, slices, text_buffers, words

SLICE_BYTES = 1 << 20
# Candidates examined at once.
MOST_CANDIDATES = 1 << 21


def names(keys: np.ndarray) -> np.ndarray:
    """Small numbers for the keys, equal for equal keys only."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


class Grammar:
    """Levels of symbols over a sequence, each made when it is first needed."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = [symbols.astype(np.int32)]
        # For each level but the last: the symbol above each symbol, the first symbol below
        # each symbol of the next level, and which symbols come second in a pair.
        self.up: list[np.ndarray] = []
        self.down: list[np.ndarray] = []
        self.second: list[np.ndarray | None] = []

    def grow(self) -> None:
        """Add a level: blocks on even levels, pairs on odd ones."""
        symbols, level = self.symbols[-1], len(self.up)
        if level % 2:
            second = (mix(symbols.astype(np.uint64) + np.uint64(level << 32)) & np.uint64(1)).astype(bool)
            starts = np.concatenate([[True], ~(second[1:] & ~second[:-1])])
        else:
            second = None
            starts = np.concatenate([[True], symbols[1:] != symbols[:-1]])
        first = np.flatnonzero(starts)
        size = np.diff(np.append(first, len(symbols)))
        other = size if second is None else np.where(size == 2, symbols[first + size - 1] + 1, 0)
        self.up.append((np.cumsum(starts) - 1).astype(np.int32))
        self.down.append(np.append(first, len(symbols)).astype(np.int32))
        self.second.append(second)
        self.symbols.append(names(symbols[first].astype(np.int64) << 32 | other))

    def _to_border(self, level: int, a: np.ndarray, way: int) -> np.ndarray:
        """Symbols from ``a`` to the end of its block, in the direction ``way``."""
        up, down = self.up[level], self.down[level]
        return down[up[a] + 1] - a if way > 0 else a - down[up[a]] + 1

    def agree(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, going right (``way`` 1)
        or left (-1). The sequences from any ``a`` and ``b`` must differ somewhere."""
        begin, a, b = a, a.astype(np.int64), b.astype(np.int64)
        top = np.zeros(len(a), np.int64)
        climbing, level = np.arange(len(a)), 0
        while len(climbing):
            symbols = self.symbols[level]
            climbing = climbing[symbols[a[climbing]] == symbols[b[climbing]]]
            if not len(climbing):
                break
            if level == len(self.up):
                self.grow()
            up, down, second = self.up[level], self.down[level], self.second[level]
            x, y = a[climbing], b[climbing]
            if second is not None:
                # Only past such a symbol do both stand at the border of a symbol above.
                step = (second[x] == (way > 0)).astype(np.int64)
                whole = np.ones(len(x), bool)
            else:
                from_x, from_y = self._to_border(level, x, way), self._to_border(level, y, way)
                both = (self._to_border(level, x, -way) == 1) & (self._to_border(level, y, -way) == 1)
                step = np.where(both, 0, np.minimum(from_x, from_y))
                whole = both | (from_x == from_y)
            x, y = x + way * step, y + way * step
            a[climbing], b[climbing] = np.where(whole, up[x], x), np.where(whole, up[y], y)
            climbing = climbing[whole]
            level += 1
            top[climbing] = level
        for level in range(int(top.max(initial=0)) - 1, -1, -1):
            falling = np.flatnonzero(top > level)
            down, symbols = self.down[level], self.symbols[level]
            x, y = (down[z[falling]] if way > 0 else down[z[falling] + 1] - 1 for z in (a, b))
            step = np.ones(len(x), np.int64) if self.second[level] is not None else np.minimum(self._to_border(level, x, way), self._to_border(level, y, way))
            step = np.where(symbols[x] == symbols[y], step, 0)
            a[falling], b[falling] = x + way * step, y + way * step
        return way * (a - begin)


def candidates(symbols: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a run may stand: the word is the same one period on, and
    so is a word beside it. ``text`` numbers the text of each word and is -1 between texts."""
    found, periods, waiting = [], [], 0
    for period in range(1, longest // 2 + 1):
        places = np.flatnonzero(symbols[:-period:period] == symbols[period::period]) * period
        found.append(places)
        periods.append(period)
        waiting += len(places)
        if waiting > MOST_CANDIDATES or period == longest // 2:
            place, step = np.concatenate(found), np.repeat(periods, [len(x) for x in found])
            inside = (text[place] >= 0) & (text[place] == text[place + step])
            place, step = place[inside], step[inside]
            beside = (symbols[place + 1] == symbols[place + step + 1]) | (symbols[place - 1] == symbols[place + step - 1])
            yield place[beside], step[beside]
            found, periods, waiting = [], [], 0


def find_runs(symbols: np.ndarray, text: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and then period. Texts
    are parted by a symbol of their own, which also stands at both ends."""
    grammar = Grammar(symbols)
    runs = [np.zeros((3, 0), np.int64)]
    for place, period in candidates(symbols, text, longest):
        if len(runs[-1][0]):
            # Places within a run that is known already say nothing new for multiples of its period.
            start, length, known = runs[-1]
            at = np.searchsorted(start, place, "right") - 1
            new = (at < 0) | (period % known[at] > 0) | (place + period >= start[at] + length[at])
            place, period = place[new], period[new]
        before, after = grammar.agree(place, place + period, -1), grammar.agree(place, place + period, 1)
        start, length = place - before + 1, before + after - 1 + period
        long = length >= np.maximum(least, 2 * period)
        found = np.column_stack([runs[-1], np.stack([start[long], length[long], period[long]])])
        # The same stretch shows at several places and at multiples of its period.
        found = found[:, np.lexsort((found[2], found[1], found[0]))]
        other = np.ones(found.shape[1], bool)
        other[1:] = (np.diff(found[0]) != 0) | (np.diff(found[1]) != 0)
        runs.append(found[:, other])
    start, length, period = runs[-1]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse(column: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repeats, joined by one space."""
    data, offsets = text_buffers(column)
    starts, stops, at = words(data, offsets)
    sizes, counts = stops - starts, np.diff(at)
    # The bytes of all words, each with a space behind it.
    ends = np.cumsum(sizes + 1)
    spaced = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    letters = np.ones(len(spaced), bool)
    letters[ends - 1] = False
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[stops] -= 1
    compact = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    spaced[letters] = compact
    borders = np.concatenate([[0], np.cumsum(sizes)])
    coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(borders), pa.py_buffer(compact)])
    # One place more before each text and at the end: word w of text t stands at w + t + 1.
    place = np.arange(len(sizes)) + np.repeat(np.arange(len(counts)), counts) + 1
    symbols, text = np.zeros(len(sizes) + len(counts) + 1, np.int32), np.full(len(sizes) + len(counts) + 1, -1, np.int32)
    symbols[place] = coded.dictionary_encode().indices.to_numpy() + 1
    text[place] = np.repeat(np.arange(len(counts)), counts)
    start, length, period = find_runs(symbols, text, int(counts.max(initial=0)), least)

    covered = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    stays = np.cumsum(covered[:-1])[place] == 0
    kept_ends = np.concatenate([[0], np.cumsum(np.where(stays, sizes + 1, 0))])[at]
    kept = spaced[np.repeat(stays, sizes + 1)].tobytes()
    texts = [kept[a:max(a, b - 1)].decode() for a, b in zip(kept_ends[:-1].tolist(), kept_ends[1:].tolist())]

    owner = text[start]
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))]).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - at[owner] - owner - 1, length, period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(first), runs), pa.array(texts, pa.string())


def collapse_runs(documents: DataFrame, text_column: str = "text", least: int = 12) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``, which replace columns of those names.

    ``runs`` holds every stretch of at least ``least`` words, and at least two periods,
    that no word beside it carries on: ``start`` (words are numbered from 0), ``length``
    and ``period``, the smallest one, ordered by start and then period. ``collapsed`` is
    the text with only the first period of each run, its words joined by one space.

    Words are parted by ASCII white space and compared as they are. Null, empty and
    blank texts have no runs and an empty ``collapsed``. Each row is treated by itself,
    and one text is worked on whole, with about 100 bytes of memory for each word.
    """
    if least < 3:
        raise ValueError("a run has three words at least")
    rows = documents.drop("runs", "collapsed")
    at = rows.columns.index(text_column)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at, SLICE_BYTES):
            runs, texts = collapse(batch.column(at), least)
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, texts], names=[*batch.schema.names, "runs", "collapsed"])

    schema = rows.withColumn("runs", F.lit(None).cast("array<struct<start:long,length:long,period:long>>")).withColumn("collapsed", F.lit("")).schema
    return rows.mapInArrow(find, schema)
