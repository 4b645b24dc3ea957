"""Review text: word frequencies, recent texts and word-level signals.

Words are made by :func:`staylens.functions.text.review_words`: lower-cased,
split at single spaces, punctuation kept, stop words dropped. Pieces are
exploded and then filtered with a plain predicate, which stays in generated
code, and word counts aggregate partially before the exchange, so a frequent word or
a busy hotel adds rows to no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.expressions import exact_mean, same_text_any_case, trimmed_nationality
from staylens.functions.text import is_review_word, review_pieces
from staylens.operators.topk import top_k_with_ties


def _word_counts(reviews: DataFrame, column: str, hotel: str | None) -> DataFrame:
    rows = reviews
    if hotel is not None:
        rows = rows.where(same_text_any_case("hotel_name", hotel))
    return (rows.select(F.explode(review_pieces(column)).alias("word")).where(is_review_word("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("n", "word"))


def negative_word_counts(reviews: DataFrame, hotel: str | None = None) -> DataFrame:
    """Word frequencies of negative text, for one hotel (any case) or all."""
    return _word_counts(reviews, "negative_review", hotel)


def positive_word_counts(reviews: DataFrame, hotel: str | None = None) -> DataFrame:
    """Word frequencies of positive text, for one hotel (any case) or all."""
    return _word_counts(reviews, "positive_review", hotel)


def recent_reviews(reviews: DataFrame, hotel: str, days: int) -> DataFrame:
    """Texts of a hotel's reviews (name in any case) written fewer than
    ``days`` days before the snapshot. A placeholder half is left out: the
    positive text when the negative is 'no negative', the negative when the
    positive is 'no positive', else both joined by a newline."""
    neg = F.coalesce(F.col("negative_review"), F.lit(""))
    pos = F.coalesce(F.col("positive_review"), F.lit(""))
    text = (F.when(F.lower(neg) == "no negative", pos)
            .when(F.lower(pos) == "no positive", neg)
            .otherwise(F.concat(neg, F.lit("\n"), pos)))
    return (reviews.where(same_text_any_case("hotel_name", hotel)
                          & (F.col("days_since_review") < F.lit(int(days))))
            .select(text.alias("review_text")))


def negative_words_by_nationality(reviews: DataFrame) -> DataFrame:
    """Negative-text word frequencies per trimmed reviewer nationality."""
    return (reviews.where(F.col("reviewer_nationality").isNotNull())
            .select(trimmed_nationality().alias("nationality"),
                    F.explode(review_pieces("negative_review")).alias("word"))
            .where(is_review_word("word"))
            .groupBy("nationality", "word").agg(F.count(F.lit(1)).alias("n")))


def top_complaints_per_hotel(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Each hotel's most frequent negative words, ties at the cut included."""
    counts = (reviews.select("hotel_name", F.explode(review_pieces("negative_review")).alias("word"))
              .where(is_review_word("word"))
              .groupBy("hotel_name", "word").agg(F.count(F.lit(1)).alias("n")))
    return top_k_with_ties(counts, ["hotel_name"], F.desc("n"), k, member_cols=["word"]).select(
        "hotel_name", "word", "n", "rank")


def word_score_impact(reviews: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Mean score of the reviews using each word against the overall mean.

    A row's words are the distinct words of both its texts. The overall mean
    is a scalar subquery, computed once and inlined, not a join.
    """
    scored = reviews.where(F.col("reviewer_score").isNotNull())
    overall = scored.agg(exact_mean("reviewer_score")).scalar()
    words = F.array_distinct(F.concat(review_pieces("negative_review"),
                                      review_pieces("positive_review")))
    return (scored.select(F.explode(words).alias("word"), "reviewer_score")
            .where(is_review_word("word"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 exact_mean("reviewer_score").alias("avg_score"))
            .where(F.col("n_reviews") >= F.lit(int(min_reviews)))
            .withColumn("lift", F.col("avg_score") - overall))


def word_count_check(raw: DataFrame) -> DataFrame:
    """Raw review rows whose stored word counts disagree with their texts.

    One row per review and side (negative, positive) whose declared count is
    not an integer or differs from the number of non-empty space-separated
    pieces of the text; a missing text or a placeholder counts 0 words. Both
    sides come from one scan with ``stack``.
    """
    def actual(text: str, placeholder: str) -> F.Column:
        t = F.col(text)
        # Non-empty space-separated pieces are the runs of non-space characters.
        pieces = F.when(F.trim(t) == "", F.lit(0)).otherwise(F.size(F.split(F.trim(t), " +", -1)))
        return (F.when(t.isNull() | t.isin(placeholder, placeholder.lower()), F.lit(0))
                .otherwise(pieces))

    def declared(c: str) -> F.Column:
        return F.when(F.col(c).rlike(r"^-?[0-9]+$"), F.col(c).try_cast("int"))

    sides = raw.select(
        "hotel_name", "review_date",
        F.inline(F.array(
            F.struct(F.lit("negative").alias("side"),
                     declared("review_total_negative_word_counts").alias("declared"),
                     actual("negative_review", "No Negative").alias("actual")),
            F.struct(F.lit("positive").alias("side"),
                     declared("review_total_positive_word_counts").alias("declared"),
                     actual("positive_review", "No Positive").alias("actual")),
        )))
    return sides.where(F.col("declared").isNull() | (F.col("declared") != F.col("actual")))


def approx_top_negative_words(reviews: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent negative-text words over all hotels.

    Counts come from a hash aggregate with map-side partial counts, which
    spills rather than growing without bound, so they are exact and meet any
    error allowance; the top k is a bounded take-ordered, never a full sort.
    """
    counts = (reviews.select(F.explode(review_pieces("negative_review")).alias("word"))
              .where(is_review_word("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("approx_n")))
    return counts.orderBy(F.desc("approx_n"), "word").limit(int(k))
