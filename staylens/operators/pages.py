"""All that the web front end shows on a hotel's page, one nested row per hotel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.expressions import exact_mean, real_text
from staylens.functions.text import is_review_word, review_pieces
from staylens.operators.scores import monthly_score_all_hotels
from staylens.operators.topk import top_k_with_ties

LISTS = {"tags": "array<string>", "complaints": "array<string>", "months": "array<date>", "month_scores": "array<double>"}


def hotel_pages(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per hotel name: its counts, mean score, tags, ``k`` most frequent complaint words
    and monthly mean scores. Lists with nothing in them are empty.

    Every part is aggregated to one row per hotel on its own, so lists hold distinct tags,
    months and at most ``k`` words, never reviews. The parts then meet in one grouping,
    which unlike a join also keeps reviews without a hotel name.
    """
    totals = reviews.groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(real_text("positive_review", "No Positive")).alias("n_positive"),
        F.count_if(real_text("negative_review", "No Negative")).alias("n_negative"),
        exact_mean("reviewer_score").alias("avg_score"))
    tags = (reviews.select("hotel_name", F.explode("tags").alias("tag"))
            .groupBy("hotel_name").agg(F.sort_array(F.collect_set("tag")).alias("tags")))
    words = (reviews.select("hotel_name", F.explode(review_pieces("negative_review")).alias("word"))
             .where(is_review_word("word")).groupBy("hotel_name", "word").agg(F.count(F.lit(1)).alias("n")))
    best_first = F.struct(-F.col("n"), F.col("word")).asc()
    complaints = (top_k_with_ties(words, ["hotel_name"], best_first, k, member_cols=["word"])
                  .groupBy("hotel_name").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("complaints")))
    series = F.sort_array(F.collect_list(F.struct("review_month", "avg_score")))
    months = (monthly_score_all_hotels(reviews).groupBy("hotel_name").agg(series.alias("series"))
              .select("hotel_name", F.col("series.review_month").alias("months"), F.col("series.avg_score").alias("month_scores")))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [totals, tags, complaints, months])
    pages = parts.groupBy("hotel_name").agg(*[F.first(c, ignorenulls=True).alias(c) for c in parts.columns if c != "hotel_name"])
    return pages.withColumns({c: F.coalesce(c, F.array().cast(kind)) for c, kind in LISTS.items()})
