"""Complaints that newly landed reviews make clearly more often than earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import is_review_word, review_pieces


def _surprise(n_new: str, n_old: str, all_new: str, all_old: str) -> Column:
    """The likelihood-ratio statistic of a two-by-two table: new or old reviews, with or
    without a word. It is 0 if both have the word equally often."""
    total = F.col(all_new) + F.col(all_old)
    having = F.col(n_new) + F.col(n_old)

    def part(seen: Column, reviews: str, alike: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (F.col(reviews) * alike))).otherwise(0.0)

    return 2 * (part(F.col(n_new), all_new, having) + part(F.col(all_new) - F.col(n_new), all_new, total - having)
                + part(F.col(n_old), all_old, having) + part(F.col(all_old) - F.col(n_old), all_old, total - having))


def emerging_complaints(merged: DataFrame, min_surprise: float = 6.63) -> DataFrame:
    """Words of negative texts that a hotel's new reviews use more often than its old ones:
    ``hotel_name, word, n_new, n_old, share_new, share_old, surprise``.

    ``merged`` holds each distinct review once, with ``landed_at`` set on the new ones.
    Hotels without both new and old reviews are left out. The default of ``min_surprise``
    is passed by chance once in a hundred words. Reviews are counted before anything is
    joined, so a busy hotel brings its distinct words to the join, not its reviews.
    """
    is_new = F.col("landed_at").isNotNull()
    totals = (merged.groupBy("hotel_name").agg(F.count_if(is_new).alias("all_new"), F.count_if(~is_new).alias("all_old"))
              .where("all_new > 0 and all_old > 0"))
    counts = (merged.select("hotel_name", "landed_at", F.explode(F.array_distinct(review_pieces("negative_review"))).alias("word"))
              .where(is_review_word("word")).groupBy("hotel_name", "word")
              .agg(F.count_if(is_new).alias("n_new"), F.count_if(~is_new).alias("n_old")).where("n_new > 0"))
    return (counts.join(totals, "hotel_name")
            .select("hotel_name", "word", "n_new", "n_old", (F.col("n_new") / F.col("all_new")).alias("share_new"),
                    (F.col("n_old") / F.col("all_old")).alias("share_old"), _surprise("n_new", "n_old", "all_new", "all_old").alias("surprise"))
            .where((F.col("share_new") > F.col("share_old")) & (F.col("surprise") >= F.lit(float(min_surprise)))))
