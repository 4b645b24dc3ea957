"""Byte-level BPE encoding and decoding of whole tables.

Texts are split into pre-tokens. Each block of texts lists its distinct pre-tokens
and keeps the texts as positions in that list. The lists of all blocks are shuffled
by a hash of the word, so that equal words meet and each distinct word is encoded
once; the ids go back to the blocks, which put them together by position. A frequent
word travels once per block, not once per occurrence, and words travel packed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.pairs import join_pairs
from staylens.llm.textbytes import slices

# How texts are split before merging: contractions, then runs of letters, digits or
# marks with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 6 << 20
# Encoded words that a task keeps at hand before it starts anew.
MOST_REMEMBERED = 500_000
# Bytes from which a heap finds the next pair faster than looking through all of them.
LONG_WORD = 200

# Texts in these characters are split faster, with the letters and digits among them spelt out.
LATIN = re.compile("[\t-\r -~\xa1-\u02af]*")
_LETTERS, _DIGITS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02af", "0-9\xb2\xb3\xb9\xbc-\xbe"
LATIN_SPLIT = re.compile(SPLIT_PATTERN.replace(r"\p{L}\p{N}]", _LETTERS + _DIGITS + "]").replace(r"\p{L}", f"[{_LETTERS}]").replace(r"\p{N}", f"[{_DIGITS}]"))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: starting from single bytes, the neighbours whose
    union has the lowest id are joined until no union is a token."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        after, _ = join_pairs(word, ranks)
        return [ranks[word[i:end]] for i, end in enumerate(after) if end]
    parts = [word[i:i + 1] for i in range(len(word))]
    unions = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
    while unions and (lowest := min(unions)) < len(ranks):
        i = unions.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del unions[i]
        if i:
            unions[i - 1] = ranks.get(parts[i - 1] + parts[i], len(ranks))
        if i < len(unions):
            unions[i] = ranks.get(parts[i] + parts[i + 1], len(ranks))
    return [ranks[part] for part in parts]


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits, compressed with their bytes of equal weight side by side."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _split(batch: pa.RecordBatch, pattern) -> tuple[int, dict[str, int], list[np.ndarray]]:
    """A block's key, which follows from its texts, its distinct words and each text
    as their numbers."""
    key = hashlib.blake2b(digest_size=8)
    known: dict[str, int] = {}
    texts = []
    for text in batch.column(1):
        text = text.as_py() or ""
        key.update(b"%d:" % len(text) + text.encode())
        found = LATIN_SPLIT.findall(text) if pattern.pattern == SPLIT_PATTERN and LATIN.fullmatch(text) else pattern.findall(text)
        texts.append(np.array([known.setdefault(word, len(known)) for word in found], np.uint32))
    return int.from_bytes(key.digest(), "little", signed=True), known, texts


def encode(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_column`` and ``tokens`` (array of int) for every row, also for repeated and
    null ids. Null and empty texts have no tokens. There are no special tokens.

    ``documents`` is read twice and must give the same rows in the same batches both
    times, as stored tables do; if it does not, the job fails rather than mixing ids.
    Texts and words of any length are encoded whole.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in slices(batches, size=BLOCK_BYTES):
            key, known, _ = _split(batch, split)
            dealt: list[list[bytes]] = [[] for _ in range(parts)]
            for word in known:
                coded = word.encode()
                dealt[zlib.crc32(coded) % parts].append(coded)
            full = [part for part in range(parts) if dealt[part]]
            lists = [sorted(dealt[part]) for part in full]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array(np.full(len(full), key)),
                 pa.array([_pack(np.array([known[word.decode()] for word in words], np.uint32)) for words in lists], pa.binary()),
                 pa.array([_pack(np.array([len(word) for word in words], np.uint32)) for words in lists], pa.binary()),
                 pa.array([zstandard.compress(b"".join(words), 1) for words in lists], pa.binary())],
                names=["part", "block", "numbers", "sizes", "words"])

    def list_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in slices(batches, size=BLOCK_BYTES):
            key, _, texts = _split(batch, split)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(texts), key)), batch.column(0), pa.array([_pack(x) for x in texts], pa.binary())],
                                             names=["block", "id", "numbers"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded: dict[bytes, list[int]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                stops = np.cumsum(_unpack(batch.column(3)[row].as_py()), dtype=np.int64).tolist()
                joined = zstandard.decompress(batch.column(4)[row].as_py())
                ids, start = [], 0
                for stop in stops:
                    word, start = joined[start:stop], stop
                    if (found := coded.get(word)) is None:
                        found = coded[word] = merge(word, ranks)
                    ids.append(found)
                if len(coded) > MOST_REMEMBERED:
                    coded.clear()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(row, 1), batch.column(2).slice(row, 1), pa.array([_pack(np.array([len(x) for x in ids], np.uint32))], pa.binary()),
                     pa.array([_pack(np.array([i for x in ids for i in x], np.uint32))], pa.binary())], names=["block", "numbers", "counts", "ids"])

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        numbers, counts, ids = (np.concatenate([np.zeros(0, np.uint32), *(_unpack(x.as_py()) for x in words[c])]).astype(np.int32) for c in ("numbers", "counts", "ids"))
        size = int(numbers.max(initial=-1)) + 1
        begin, length = np.full(size, -1), np.zeros(size, np.int64)
        begin[numbers], length[numbers] = np.cumsum(counts) - counts, counts
        out = []
        for packed in texts["numbers"]:
            at = _unpack(packed.as_py())
            if len(at) and (at.max() >= size or begin[at].min() < 0):
                raise RuntimeError("the documents changed between two reads; store them as a table first")
            each = length[at]
            shift = np.repeat(begin[at] - (np.cumsum(each) - each), each)
            out.append(ids[shift + np.arange(len(shift))])
        return pa.table({"id": texts["id"], "tokens": pa.array(out, pa.list_(pa.int32()))})

    words = (rows.mapInArrow(list_words, "part int, block long, numbers binary, sizes binary, words binary")
             .repartition(parts, "part").mapInArrow(encode_words, "block long, numbers binary, counts binary, ids binary"))
    texts = rows.mapInArrow(list_texts, f"block long, id {kind}, numbers binary")
    return (texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(assemble, f"id {kind}, tokens array<int>")
            .withColumnRenamed("id", id_column))


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens_column: str = "tokens") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its tokens stand for, looked up in the
    token table, whose size is that of the vocabulary. Null tokens decode to no bytes."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    rows = encoded.drop("decoded")
    at = rows.columns.index(tokens_column)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [b"".join([table[i] for i in x.values.to_numpy().tolist()]) if x.is_valid else b"" for x in batch.column(at)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return rows.mapInArrow(look_up, rows.withColumn("decoded", F.lit(b"")).schema)
