"""Repeated passages across and within documents, by column-wise suffix sorting.

Any two equal strings of 200 bytes hold the same smallest 40-byte gram, by hash, at
the same place. These grams are the anchors. Around anchors that occur again, the
surrounding fragments are lined up and sorted by suffix one column at a time, from
the right: each turn inserts one symbol per fragment, which updates the order (a
Burrows-Wheeler transform by column) and the common prefixes of neighbours.
A string of 200 bytes is repeated when a neighbour shares a prefix that long.

Fragments that are equal as a whole are counted before they are shuffled, so that
a passage with many copies is sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.textbytes import mix, prefix_hashes, range_hash, slices, text_buffers
from staylens.operators.joins import broadcast_if_small
from staylens.session import materialize

GRAM = 40
# Fragments sorted together in one task, and how many around one anchor may be.
BATCH_FRAGMENTS = 4_096
DENSE_ANCHOR = 30_000
# Bytes of text looked at together; a longer text is worked through in pieces.
PIECE_BYTES = 1 << 19


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _gram(sums: np.ndarray, place: np.ndarray) -> np.ndarray:
    return range_hash(sums, place, place + GRAM) | np.uint64(1)


def _hashes(sums: np.ndarray, place: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the grams at ``place`` and of the fragments [start, stop) around them."""
    return _gram(sums, place), mix(range_hash(sums, start, stop) + (place - start).astype(np.uint64))


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all texts: text number, place in the text, gram hash, and the hash of
    the fragment that holds every string of ``length`` bytes around the gram."""
    width = length - GRAM + 1
    none = (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    if len(data) < length:
        return none
    sums = prefix_hashes(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = _gram(sums, places)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    smallest = _sliding(grams, width, np.minimum)
    smallest[left[:len(smallest)] < length] = 0
    edge = np.zeros(width - 1, np.uint64)
    highest = _sliding(np.concatenate([edge, smallest, edge]), width, np.maximum)
    found = np.flatnonzero(grams == highest)
    text = np.searchsorted(offsets, found, "right") - 1
    start = np.maximum(found - (length - GRAM), offsets[text])
    stop = np.minimum(found + length, offsets[text + 1])
    return text, found - offsets[text], *_hashes(sums, found, start, stop)


def pieces_of(size: int, margin: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut ``size`` bytes into pieces [start, stop), each with a margin on both sides:
    where the margins begin and end, then the piece itself."""
    for start in range(0, size, PIECE_BYTES):
        stop = min(start + PIECE_BYTES, size)
        yield max(0, start - margin), min(size, stop + margin), start, stop


def repeated_starts(fragments: list[bytes], before: np.ndarray, length: int) -> np.ndarray:
    """For each fragment, at which of the ``length - GRAM + 1`` places up to its anchor a
    string of ``length`` bytes starts that another fragment has as well. ``before`` is
    the number of bytes that stand before the anchor."""
    lead = length - GRAM
    count, columns = len(fragments), lead + length
    symbols = np.full((columns, count), 256, np.uint16)
    for i, fragment in enumerate(fragments):
        start = lead - before[i]
        symbols[start:start + len(fragment), i] = np.frombuffer(fragment, np.uint8)
    order, common = np.arange(count), np.zeros(count, np.int64)
    repeated = np.zeros((count, lead + 1), bool)
    for column in range(columns - 1, -1, -1):
        inserted = symbols[column][order]
        moved = np.argsort(inserted, kind="stable")
        grouped = inserted[moved]
        ahead = np.append(common[1:], 0)
        updated = np.zeros(count, np.int64)
        firsts = np.flatnonzero(np.concatenate([[True], grouped[1:] != grouped[:-1]]))
        for a, b in zip(firsts, np.append(firsts[1:], count)):
            if b - a > 1:
                updated[a + 1:b] = np.minimum.reduceat(ahead, moved[a:b])[:-1] + 1
        order, common = order[moved], updated
        if column <= lead:
            long = common >= length
            repeated[order, column] = long | np.append(long[1:], False)
    size = np.array([len(x) for x in fragments])
    place = np.arange(lead + 1)
    start = (lead - before)[:, None]
    return repeated & (place >= start) & (place + length <= start + size[:, None])


def _ranges(flags: np.ndarray) -> list[np.ndarray]:
    """Runs of true flags per row, as first and last+1 in turn."""
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, places = np.nonzero(edges)
    return np.split(places.astype(np.int32), np.searchsorted(rows, np.arange(1, len(flags))))


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """For every row: ``id_column``, ``kept`` (its remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs removed). A byte goes when a string of
    ``length`` bytes that covers it starts anywhere else too, in the same text or in
    another; every copy goes. Strings are judged on the input.

    Texts are read as UTF-8 bytes, so ``kept`` may hold parts of characters. A null text
    is empty. Rows without an id are returned whole and are not compared; of rows that
    repeat an id each is compared and treated alike. Other columns are ignored. Texts of
    any length are compared whole, in pieces that overlap.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    lead = length - GRAM

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=PIECE_BYTES):
            data, offsets = text_buffers(batch.column(1))
            # What an anchor depends on lies within ``length`` bytes of it. Only a batch of one text is cut.
            for begin, end, start, stop in pieces_of(len(data), length) if batch.num_rows == 1 else [(0, len(data), 0, len(data))]:
                text, place, gram, fragment = anchors(data[begin:end], np.clip(offsets - begin, 0, end - begin), length)
                place += begin
                own = (place >= start) & (place < stop)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text[own])), pa.array(place[own].astype(np.int32)),
                                                  pa.array(gram[own].view(np.int64)), pa.array(fragment[own].view(np.int64))],
                                                 names=["id", "place", "gram", "fragment"])

    found = rows.where("id is not null").mapInArrow(find, f"id {kind}, place int, gram long, fragment long")
    # Most grams occur once; only the others go on.
    again = materialize(found.groupBy("gram").agg(F.count("*").alias("total")).where("total > 1").select("gram"))
    found = materialize(found.join(broadcast_if_small(again), "gram", "left_semi"))
    fragments = found.groupBy("gram", "fragment").agg(F.count("*").alias("copies"), F.min(F.struct("id", "place")).alias("at"))
    grams = fragments.groupBy("gram").agg(F.count("*").alias("variants"))
    shared = materialize(fragments.join(grams, "gram").select("gram", "fragment", "copies", "variants", "at.id", "at.place"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column(0), batch.column(1)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                places = np.sort(places.values.to_numpy().astype(np.int64))
                places = places[places + GRAM <= len(data)]
                for begin, end, low, high in pieces_of(len(data), length):
                    place = places[slice(*np.searchsorted(places, (low, high)))] - begin
                    start, stop = np.maximum(place - lead, 0), np.minimum(place + length, end - begin)
                    gram, fragment = _hashes(prefix_hashes(data[begin:end]), place, start, stop)
                    yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(fragment.view(np.int64)), pa.array((place - start).astype(np.int32)),
                                                      pa.array([data[begin + a:begin + b].tobytes() for a, b in zip(start, stop)], pa.binary())],
                                                     names=["gram", "fragment", "before", "bytes"])

    def pieces(variants: Column) -> DataFrame:
        """The bytes of one copy of each fragment that has to be compared with others."""
        wanted = materialize(shared.where(variants).groupBy("id").agg(F.collect_list("place").alias("places")))
        return (rows.join(broadcast_if_small(wanted), "id").select("text", "places")
                .mapInArrow(cut, "gram long, fragment long, before int, bytes binary"))

    dense = F.col("variants") > DENSE_ANCHOR
    batches = shared.where(~dense & (F.col("variants") > 1)).count() // BATCH_FRAGMENTS + 1

    def compare(table: pa.Table) -> pa.Table:
        flags = repeated_starts(table["bytes"].to_pylist(), table["before"].to_numpy(), length)
        return pa.table({"gram": table["gram"], "fragment": table["fragment"], "starts": pa.array(_ranges(flags), pa.list_(pa.int32()))})

    partly = (pieces(~dense & (F.col("variants") > 1)).groupBy(F.pmod(F.xxhash64("gram"), F.lit(batches)).alias("batch"))
              .applyInArrow(compare, "gram long, fragment long, starts array<int>"))
    if not shared.where(dense).isEmpty():
        partly = partly.unionByName(_dense_starts(pieces(dense), length))
    wholly = shared.where("copies > 1").select("gram", "fragment", F.array(F.lit(0), F.lit(lead + 1)).alias("starts"))
    marked = partly.where("size(starts) > 0").join(wholly.select("gram", "fragment"), ["gram", "fragment"], "left_anti").unionByName(wholly)
    marks = found.join(marked, ["gram", "fragment"]).groupBy("id").agg(F.collect_list(F.struct("place", "starts")).alias("marks"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Byte ranges to remove from each text: first and last+1 in turn."""
        for batch in batches:
            spans = []
            for row in batch.column(1):
                starts = row.values.field("starts")
                place = np.repeat(row.values.field("place").to_numpy(), starts.value_lengths().to_numpy(zero_copy_only=False) // 2) - lead
                both = starts.flatten().to_numpy()
                first, last = place + both[::2], place + both[1::2] - 1 + length
                order = np.argsort(first, kind="stable")
                first, last = first[order], np.maximum.accumulate(last[order])
                new = np.concatenate([[True], first[1:] > last[:-1]])
                spans.append(np.column_stack([first[new], last[np.append(new[1:], True)]]).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.int32()))], names=["id", "spans"])

    spans = materialize(marks.mapInArrow(merge, f"id {kind}, spans array<int>"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                kept, sizes, removed, runs = [], [], [], []
                for text, marks in zip(batch.column(1), batch.column(2)):
                    data = text.as_py().encode()
                    # Spans are in order and apart. Those of another row with this id may lie behind the end.
                    spans = np.clip(marks.values.to_numpy() if marks.is_valid else np.zeros(0, np.int32), 0, len(data)).reshape(-1, 2)
                    spans = spans[spans[:, 0] < spans[:, 1]]
                    borders = [0, *spans.ravel().tolist(), len(data)]
                    kept.append(b"".join([data[a:b] for a, b in zip(borders[::2], borders[1::2])]))
                    sizes.append(len(data))
                    removed.append(len(data) - len(kept[-1]))
                    runs.append(len(spans))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs))],
                                                 names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (rows.join(broadcast_if_small(spans), "id", "left").select("id", "text", "spans")
            .mapInArrow(remove, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id_column))


def _dense_starts(pieces: DataFrame, length: int) -> DataFrame:
    """The same marks for anchors with too many different fragments to sort in one task:
    every string of ``length`` bytes is hashed and counted across all tasks instead."""
    lead = length - GRAM

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, fragment, before, data in zip(*batch.columns):
                data = np.frombuffer(data.as_py(), np.uint8)
                start = np.arange(max(0, len(data) - length + 1))
                a = range_hash(prefix_hashes(data), start, start + length)
                b = range_hash(prefix_hashes(data ^ np.uint8(255)), start, start + length)
                same = np.ones(len(start), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(same * gram.as_py()), pa.array(same * fragment.as_py()), pa.array((start + lead - before.as_py()).astype(np.int32)),
                                                  pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["gram", "fragment", "start", "a", "b"])

    hashed = materialize(pieces.mapInArrow(strings, "gram long, fragment long, start int, a long, b long"))
    # Only strings at the same place before the same gram: others may be one and the same string.
    same = ["gram", "start", "a", "b"]
    again = hashed.groupBy(same).agg(F.count("*").alias("n")).where("n > 1").select(same)
    return (hashed.join(again, same, "left_semi").groupBy("gram", "fragment")
            .agg(F.flatten(F.collect_list(F.array("start", F.col("start") + 1))).alias("starts")))
