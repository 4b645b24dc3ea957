"""Word splitting for the review word counts.

Review word counts split text at single spaces and keep punctuation attached
(``small,`` and ``small`` are different words). The sentiment model uses a
different tokenizer; see ``staylens.plans.sentiment``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.expressions import col_

# Stop words dropped from review word counts: the empty string plus these 65
# words, in alphabetical order. This is not Spark's default English list.
STOP_WORDS = [
    "", "a", "all", "am", "an", "and", "are", "as", "at", "be", "been", "bit", "but",
    "could", "didn", "for", "from", "get", "had", "has", "have", "hotel", "i", "if",
    "in", "is", "it", "its", "me", "more", "my", "negative", "no", "not", "nothing",
    "of", "off", "on", "one", "only", "or", "our", "out", "positive", "s", "so", "t",
    "that", "the", "there", "they", "this", "to", "too", "up", "us", "very", "was",
    "we", "were", "what", "when", "which", "with", "would", "you",
]


def review_pieces(c: str | Column) -> Column:
    """Array of the space-separated pieces of one review text, null read as
    empty and lower-cased; stop words and empty pieces still included."""
    return F.split(F.lower(F.coalesce(col_(c), F.lit(""))), " ", -1)


def is_review_word(c: str | Column) -> Column:
    """True for a piece that counts as a word: not a stop word, not empty.
    ``isin`` over the long literal list becomes a hash-set lookup."""
    return ~col_(c).isin(STOP_WORDS)


def review_words(c: str | Column) -> Column:
    """Array of the words of one review text (pieces without stop words).

    Reports that explode the words should explode :func:`review_pieces` and
    filter with :func:`is_review_word` instead: a plain filter after the
    explode stays in generated code, a lambda inside ``filter`` does not.
    """
    return F.filter(review_pieces(c), is_review_word)
