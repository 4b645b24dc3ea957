"""Hotels whose guests write about similar things.

A hotel is the weighted words of its negative and of its positive texts. Words that only
one hotel has link it to no other and words that all have weigh nothing, so neither
travels. Most other words are common, so that nearly all hotels share some and no
word rules a pair out. The hotels are therefore compared in blocks, as matrix products,
and each pair of blocks returns only the best few of each hotel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.text import is_review_word, review_pieces
from staylens.session import materialize

# A block has about so many hotels and so many weighted words at most.
BLOCK_HOTELS = 1_024
BLOCK_WORDS = 2_000_000
# Shares of the words that are compared one after the other.
WORD_SHARES = 16
# Words whose weights are laid out as a matrix at once.
MATRIX_WORDS = 1_024


def hotel_terms(reviews: DataFrame) -> DataFrame:
    """``hotel_name, side, word, n``: how often each word stands in the negative and in
    the positive texts of each hotel."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), review_pieces(f"{side}_review").alias("words")) for side in ("negative", "positive")])
    return (reviews.select("hotel_name", F.inline(sides)).select("hotel_name", "side", F.explode("words").alias("word"))
            .where(is_review_word("word")).groupBy("hotel_name", "side", "word").agg(F.count(F.lit(1)).alias("n")))


def _best(similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest values above 0 of each row."""
    if similarity.shape[1] > k:
        columns = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
    else:
        columns = np.broadcast_to(np.arange(similarity.shape[1]), similarity.shape)
    rows = np.repeat(np.arange(len(similarity)), columns.shape[1])
    columns = columns.ravel()
    above = similarity[rows, columns] > 0
    return rows[above], columns[above]


def _products(words: np.ndarray, weights: np.ndarray, owner: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sums of products of the weights that each left hotel shares with each right one.
    Entry by entry, ``owner`` is the hotel that has the word with that weight."""
    total = np.zeros((len(left), len(right)))
    # Sorting the words takes several times their memory, so only a share is sorted at once.
    share = (words % WORD_SHARES).astype(np.uint8)
    for number in range(WORD_SHARES):
        some = np.flatnonzero(share == number)
        place = np.unique(words[some], return_inverse=True)[1]
        order = np.argsort(place, kind="stable")
        some, place = some[order], place[order]
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, MATRIX_WORDS):
            a, b = np.searchsorted(place, (start, start + MATRIX_WORDS))
            matrix = np.zeros((int(max(left.max(initial=-1), right.max(initial=-1))) + 1, MATRIX_WORDS))
            matrix[owner[some[a:b]], place[a:b] - start] = weights[some[a:b]]
            total += matrix[left] @ matrix[right].T
    return total


def similar_hotels(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``hotel_name, similar_hotel, similarity`` for the ``k`` other hotels most similar to
    each. A word weighs its occurrences times the logarithm of all hotels over those
    that have it; similarity is the cosine between the weights, and hotels without any in
    common are left out. Which of several equal ones come last is open."""
    terms = materialize(hotel_terms(reviews))
    hotels = reviews.agg(F.count_distinct("hotel_name")).scalar()
    spread = terms.groupBy("side", "word").agg(F.count(F.lit(1)).alias("hotels"))
    weighted = (terms.join(spread, ["side", "word"]).withColumn("weight", F.col("n") * F.log(hotels / F.col("hotels"))).where("weight > 0")
                .select("hotel_name", "hotels", "weight", F.xxhash64("side", "word").alias("word")))
    shared = F.collect_list(F.when(F.col("hotels") > 1, F.struct("word", "weight")))
    vectors = materialize(weighted.groupBy("hotel_name").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"), shared.alias("terms")))
    n_hotels, n_words = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = max(n_hotels // BLOCK_HOTELS, n_words // BLOCK_WORDS) + 1
    # Every two blocks meet once, in the task of the lower and the higher number.
    own = F.pmod(F.xxhash64("hotel_name"), F.lit(blocks))
    dealt = vectors.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "hotel_name",
        F.col("terms.word").alias("words"), F.transform("terms", lambda term: term["weight"] / F.col("length")).alias("weights"))

    def compare(table: pa.Table) -> pa.Table:
        block, names = table["block"].to_numpy(), table["hotel_name"].combine_chunks()
        owner = np.repeat(np.arange(len(block), dtype=np.int32), pc.list_value_length(table["words"]).to_numpy())
        words, weights = (pc.list_flatten(table[c]).to_numpy() for c in ("words", "weights"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        similarity = _products(words, weights, owner, left, right)
        if low == high:
            np.fill_diagonal(similarity, 0)
        found = []
        for one, two, values in ((left, right, similarity), (right, left, similarity.T))[:1 if low == high else 2]:
            if len(one) and len(two):
                row, column = _best(values, k)
                found.append((one[row], two[column], values[row, column]))
        one, two, value = (np.concatenate([np.zeros(0, kind), *(x[i] for x in found)]) for i, kind in enumerate((np.int64, np.int64, float)))
        return pa.table({"hotel_name": names.take(pa.array(one)), "similar_hotel": names.take(pa.array(two)), "similarity": value})

    best = dealt.groupBy("low", "high").applyInArrow(compare, "hotel_name string, similar_hotel string, similarity double")
    order = Window.partitionBy("hotel_name").orderBy(F.desc("similarity"), "similar_hotel")
    return best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")
