"""Language identification by a linear-chain conditional random field over words.

Each word is scored for every language by its first and last bytes (affixes), its
byte trigrams and the word itself (lexicon). Learned transitions tie neighbouring
words of a line together, so that code-switched text is labelled stretch by
stretch. Forward-backward gives each word's share of each language; a text's
language is the one with the largest total.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.textbytes import _LOWER, _SPACE, _WORD_CODE, prefix_hashes, range_hash, slices, text_buffers, words

SLOTS = 1 << 16
UNDETERMINED = "und"


def word_features(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of every word back to back, and where each word's begin. A word
    has one slot per byte (trigrams), then four affixes and the word itself."""
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.where(_SPACE[data], 32, _LOWER[data]).astype(np.uint64)
    low = np.concatenate([[32], low, [32]]).astype(np.uint64)
    trigram = (low[:-2] | low[1:-1] << np.uint64(8) | low[2:] << np.uint64(16)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
    sums = prefix_hashes(data, _WORD_CODE)
    extras = [range_hash(sums, starts, np.minimum(starts + n, stops)) + np.uint64(n) for n in (2, 3)]
    extras += [range_hash(sums, np.maximum(stops - n, starts), stops) + np.uint64(8 + n) for n in (2, 3)]
    extras.append(range_hash(sums, starts, stops))
    length = stops - starts
    begin = np.concatenate([[0], np.cumsum(length + len(extras))])
    slots = np.empty(begin[-1], np.int64)
    own = np.repeat(begin[:-1] - starts, length)
    where = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(starts, length)
    slots[where + own] = trigram[where]
    for k, extra in enumerate(extras):
        slots[begin[:-1] + length + k] = (extra & np.uint64(SLOTS - 1)).astype(np.int64)
    return slots, begin[:-1]


def marginals(emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once: the share of each label at each
    word, and the expected number of each transition. Sequences are non-empty runs
    of rows of ``emissions``; step t works on all that are longer than t."""
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    scores = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    moves = np.exp(transitions)
    forward, backward = np.empty_like(scores), np.ones_like(scores)
    running = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), "right")
    for t, n in enumerate(running):
        at = first[:n] + t
        now = scores[at] if t == 0 else (forward[at - 1] @ moves) * scores[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros_like(transitions)
    for t in range(len(running) - 2, -1, -1):
        at = first[:running[t + 1]] + t
        ahead = backward[at + 1] * scores[at + 1]
        back = ahead @ moves.T
        total = (forward[at] * back).sum(axis=1, keepdims=True)
        expected += (forward[at] / total).T @ ahead * moves
        backward[at] = back / back.sum(axis=1, keepdims=True)
    shares = forward * backward
    return shares / shares.sum(axis=1, keepdims=True), expected


def lines(data: np.ndarray, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of every line, which is labelled as one chain. Lines
    end at a newline or with their text."""
    breaks = np.searchsorted(starts, np.flatnonzero(data == 10))
    first = np.unique(np.concatenate([at[:-1], breaks]))
    first = first[first < len(starts)]
    return first, np.diff(np.concatenate([first, [len(starts)]]))


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], list[float]]:
        data, offsets = text_buffers(column)
        starts, stops, at = words(data, offsets)
        names, scores = [UNDETERMINED] * len(column), [0.0] * len(column)
        if not len(starts) or not self.labels:
            return names, scores
        slots, begin = word_features(data, starts, stops)
        emissions = np.stack([np.add.reduceat(w[slots], begin) for w in self.weights.T], axis=1)
        first, length = lines(data, starts, at)
        shares, _ = marginals(emissions, self.transitions, first, length)
        sums = np.concatenate([np.zeros((1, shares.shape[1])), np.cumsum(shares, axis=0)])
        totals = sums[at[1:]] - sums[at[:-1]]
        for i in np.flatnonzero(at[1:] > at[:-1]):
            if any(c.isalpha() for c in column[i].as_py()):
                best = int(totals[i].argmax())
                names[i], scores[i] = self.labels[best], min(1.0, float(totals[i, best] / totals[i].sum()))
        return names, scores


def fit(texts: list[str], languages: list[str], passes: int = 4, rate: float = 0.3, seed: int = 3) -> LanguageModel:
    """Fit by stochastic gradient steps with per-weight rates. Lines of different
    texts are chained in random order, so that the model sees switches of language."""
    labels = sorted(set(languages))
    size = len(labels)
    weights, transitions = np.zeros((SLOTS, size)), np.zeros((size, size))
    if size < 2:
        return LanguageModel(labels, weights, transitions)
    number = {name: k for k, name in enumerate(labels)}
    pool = [(line, number[language]) for text, language in zip(texts, languages) for line in text.split("\n") if line.split()]
    squares, moved = np.full(weights.shape, 1e-2), np.full(transitions.shape, 1e-2)
    rng = np.random.Generator(np.random.PCG64(seed))
    for _ in range(passes):
        shuffled = rng.permutation(len(pool))
        for part in np.array_split(shuffled, max(1, len(pool) // 1_000)):
            data, offsets = text_buffers(pa.array([pool[i][0] for i in part], pa.string()))
            starts, stops, at = words(data, offsets)
            if not len(starts):
                continue
            truth = np.repeat([pool[i][1] for i in part], np.diff(at))
            slots, begin = word_features(data, starts, stops)
            emissions = np.stack([np.add.reduceat(w[slots], begin) for w in weights.T], axis=1)
            first = np.unique(at[:-1:4])
            first = first[first < len(starts)]
            length = np.diff(np.concatenate([first, [len(starts)]]))
            shares, expected = marginals(emissions, transitions, first, length)
            gap = -shares
            gap[np.arange(len(truth)), truth] += 1
            spread = np.repeat(gap, np.diff(np.concatenate([begin, [len(slots)]])), axis=0)
            step = np.stack([np.bincount(slots, spread[:, k], SLOTS) for k in range(size)], axis=1) / len(truth) - 1e-6 * weights
            squares += step ** 2
            weights += rate * step / np.sqrt(squares)
            inner = np.ones(len(truth), bool)
            inner[first] = False
            inner = np.flatnonzero(inner)
            seen = np.zeros_like(expected)
            np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
            step = (seen - expected) / len(truth) - 1e-4 * transitions
            moved += step ** 2
            transitions += rate * step / np.sqrt(moved)
    return LanguageModel(labels, weights.astype(np.float32), transitions)


def some_pieces(text: str, characters: int) -> Column:
    """About ``characters`` of a text: pieces of a thousand, chosen by hash, a line each."""
    share = (1 << 31) * F.lit(float(characters)) / F.length(text)
    return F.array_join(F.filter(F.regexp_extract_all(text, F.lit(r"([\s\S]{1,1000})")), lambda piece: F.abs(F.hash(piece).cast("long")) < share), "\n")


def train_language_model(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                         per_language: int = 200, max_characters: int = 12_000) -> LanguageModel:
    """Fit on about ``per_language`` different texts of each language, or all where there
    are fewer, chosen by a hash of the text. Of a text of over ``max_characters`` about so
    many are used, in pieces from all over it, chosen by hash too. Only text and language
    are used."""
    texts = (documents.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang"))
             .where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text")))
    counts = texts.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    # The upper 53 bits of a hash are spread evenly over 0 .. 2**53.
    chosen = (texts.join(F.broadcast(counts), "lang").where(F.shiftrightunsigned("hash", 11).cast("double") * F.col("n") < F.lit(float(per_language << 53)))
              .select(F.when(F.length("text") <= max_characters, F.col("text")).otherwise(some_pieces("text", max_characters)).alias("text"), "lang")
              .distinct().toArrow().sort_by([("lang", "ascending"), ("text", "ascending")]))
    return fit(chosen["text"].to_pylist(), chosen["lang"].to_pylist())


def predict_language(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` (0 to 1) for every row. Texts that are
    null or hold no letter are ``und`` with score 0."""
    rows = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = model.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[id_column, "lang_pred", "score"])

    return rows.mapInArrow(predict, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")
