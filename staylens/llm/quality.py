"""Text quality by naive Bayes support vectors.

A text is the set of its n-grams: runs of three bytes, and runs of one to three
word shapes (capitals, digits, trailing marks, or a repeat of the word before).
Each n-gram's indicator is scaled by the log ratio of its share in good and in bad
texts, and a linear model with hinge loss is fitted to the scaled indicators by
dual coordinate descent. A logistic curve turns the margin into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from staylens.llm.textbytes import _LOWER, _WORD_CODE, mix, prefix_hashes, range_hash, slices, text_buffers, words

# Number of n-gram slots; n-grams are hashed into them.
SLOTS = 1 << 17

# Byte classes of a word shape: 0 other marks, 1 small letter, 2 capital, 3 digit, 4 part of an accented letter.
_CLASS = np.zeros(256, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 4


def shapes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A small number for the look of each word: the classes of its first, second
    and last two bytes, and its length up to 15."""
    kind = _CLASS[data].astype(np.uint64)
    last = stops - 1
    return (kind[starts] + 5 * kind[np.minimum(starts + 1, last)] + 25 * kind[np.maximum(last - 1, starts)]
            + 125 * kind[last] + 625 * (np.minimum(stops - starts, 15) // 4).astype(np.uint64))


def ngrams(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-gram slots of each text."""
    data, offsets = text_buffers(column)
    low = _LOWER[data].astype(np.uint64)
    low = np.concatenate([low, np.zeros(2, np.uint64)])
    bits = np.uint64(64 - 16)
    trigrams = ((low[:-2] | low[1:-1] << np.uint64(8) | low[2:] << np.uint64(16)) * np.uint64(0x9E3779B97F4A7C15) >> bits).astype(np.int64)
    starts, stops, at = words(data, offsets)
    look = shapes(data, starts, stops)
    if len(starts):
        hashes = range_hash(prefix_hashes(data, _WORD_CODE), starts, stops)
        again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
        again[at[:-1][at[:-1] < len(again)]] = False
        look[again] = 9_999
    runs = []
    for size in (1, 2, 3):
        if len(look) >= size:
            code = np.full(len(look) - size + 1, size, np.uint64)
            for k in range(size):
                code = code * np.uint64(10_007) + look[k:len(look) - size + 1 + k]
            runs.append((mix(code) >> bits).astype(np.int64) + (SLOTS >> 1))
    stamp = np.zeros(SLOTS, np.int64)
    for text in range(len(offsets) - 1):
        a, b, first, last = offsets[text], offsets[text + 1], at[text], at[text + 1]
        found = np.concatenate([trigrams[a:max(a, b - 2)], *[run[first:max(first, last - k)] for k, run in enumerate(runs)]])
        order = np.arange(len(found))
        stamp[found] = order
        yield found[stamp[found] == order]


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum() / max(1, len(slots)) ** 0.5 + self.bias)

    def score(self, slots: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(slots) + self.shift, -30, 30))))


def fit(examples: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 1) -> QualityModel:
    """Fit to distinct n-gram slots per text and labels 0 or 1. With one class or no
    texts the model gives every text that class's share."""
    good = labels == 1
    if not len(labels) or good.all() or not good.any():
        share = (good.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(np.zeros(SLOTS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = [np.ones(SLOTS), np.ones(SLOTS)]
    for slots, label in zip(examples, labels):
        counts[int(label)][slots] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    sign = np.where(good, 1.0, -1.0)
    # Errors on the rarer class cost more, so that both classes weigh the same.
    bound = cost * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    scaled = [ratio[slots] / max(1, len(slots)) ** 0.5 for slots in examples]
    norm = np.array([x @ x + 1.0 for x in scaled])
    alpha, w, bias = np.zeros(len(sign)), np.zeros(SLOTS), 0.0
    rng = np.random.Generator(np.random.PCG64(seed))
    for _ in range(passes):
        for i in rng.permutation(len(sign)):
            slots, x = examples[i], scaled[i]
            slope = sign[i] * (w[slots] @ x + bias) - 1
            new = min(max(alpha[i] - slope / norm[i], 0.0), bound[i])
            step = (new - alpha[i]) * sign[i]
            if step:
                w[slots] += step * x
                bias += step
                alpha[i] = new
    model = QualityModel(w * ratio, bias, 1.0, 0.0)
    margins = np.array([model.margin(slots) for slots in examples])
    for _ in range(50):  # Newton steps of a logistic curve through the margins
        p = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -30, 30)))
        v = p * (1 - p) + 1e-6
        gap = p - np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
        a, b, c = (v * margins * margins).sum() + 1e-3, (v * margins).sum(), v.sum()
        g, h = (gap * margins).sum(), gap.sum()
        det = a * c - b * b
        model.slope -= float((c * g - b * h) / det)
        model.shift -= float((a * h - b * g) / det)
    return model


def train_quality_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", max_examples: int = 6_000) -> QualityModel:
    """Fit on at most ``max_examples`` labelled texts, chosen by a hash of their id.
    Labels other than 0 and 1 and rows without an id are ignored."""
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)")
              .orderBy(F.xxhash64("id"), "label").limit(max_examples))
    texts = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
             .join(F.broadcast(chosen), "id").select("id", "text", "label"))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [x.astype(np.int32) for x in ngrams(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int32()))],
                                             names=["id", "label", "slots"])

    id_type = texts.schema["id"].dataType.simpleString()
    table = texts.mapInArrow(featurise, f"id {id_type}, label int, slots array<int>").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    return fit([np.asarray(x.values.to_numpy(), np.int64) for x in table["slots"]], table["label"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``documents`` with a ``score`` for every row (0 to 1, higher is better), which
    replaces a column of that name. A null text is scored as an empty one."""
    rows = documents.drop("score").withColumn(text_column, F.col(text_column).cast("string"))
    at = rows.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            scores = pa.array([model.score(slots) for slots in ngrams(batch.column(at))], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))
