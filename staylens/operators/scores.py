"""Reviewer scores over nationalities, experience, time and countries.

Means use :func:`staylens.functions.expressions.exact_mean` (a decimal sum
and one division) so results do not depend on the order rows are summed in.
Every operator is one scan and one aggregation; the windowed ones window over
already aggregated rows, never over raw reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.expressions import (
    country_of, exact_mean, exact_sum, mean_of_sums, same_text_any_case, trimmed_nationality,
)


def score_by_nationality(reviews: DataFrame, min_reviews: int = 100) -> DataFrame:
    """Mean score per nationality, exactly as stored, with enough reviews;
    harshest first."""
    return (reviews.where(F.col("reviewer_score").isNotNull()
                          & F.col("reviewer_nationality").isNotNull())
            .groupBy("reviewer_nationality")
            .agg(F.count(F.lit(1)).alias("_n"), exact_mean("reviewer_score").alias("avg_score"))
            .where(F.col("_n") >= F.lit(int(min_reviews)))
            .select("reviewer_nationality", "avg_score")
            .orderBy("avg_score", "reviewer_nationality"))


def score_by_experience(reviews: DataFrame, width: int = 10, upper: int = 200,
                        overlap: bool = True) -> DataFrame:
    """Review count and mean score by the reviewer's number of reviews, in
    buckets ``lo-hi`` of ``width`` up to ``upper``.

    With ``overlap`` (the default) buckets are closed at both ends, so a value
    on a boundary counts in the two buckets that share it; otherwise buckets
    are ``(lo, hi]`` with 0 in the first. Each review becomes one or two bucket
    rows by ``explode``; one aggregation then covers all buckets.
    """
    x = F.col("reviewer_review_count")
    lo = F.floor(x / F.lit(width)) * F.lit(width)
    if overlap:
        los = F.when((x % F.lit(width) == 0) & (x > 0), F.array(lo - F.lit(width), lo)) \
               .otherwise(F.array(lo))
    else:
        los = F.array(F.when(x == 0, F.lit(0)).otherwise(F.ceil(x / F.lit(width)) * F.lit(width) - F.lit(width)))
    return (reviews.where(x.isNotNull() & F.col("reviewer_score").isNotNull())
            .select(F.explode(los).alias("lo"), "reviewer_score")
            .where((F.col("lo") >= 0) & (F.col("lo") <= F.lit(upper - width)))
            .groupBy("lo")
            .agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean("reviewer_score").alias("avg_score"))
            .orderBy("lo")
            .select(F.concat_ws("-", F.col("lo").cast("string"),
                                (F.col("lo") + F.lit(width)).cast("string")).alias("bucket"),
                    "n_reviews", "avg_score"))


def _hotel_scores(reviews: DataFrame, hotel: str) -> DataFrame:
    return reviews.where(same_text_any_case("hotel_name", hotel)
                         & F.col("review_date").isNotNull()
                         & F.col("reviewer_score").isNotNull())


def daily_score(reviews: DataFrame, hotel: str) -> DataFrame:
    """Mean score per review day for one hotel (name in any case), oldest first."""
    return (_hotel_scores(reviews, hotel).groupBy("review_date")
            .agg(exact_mean("reviewer_score").alias("avg_score"))
            .orderBy("review_date"))


def monthly_score(reviews: DataFrame, hotel: str) -> DataFrame:
    """Mean score per calendar month for one hotel: a mean of the month's
    reviews, not of its daily means. Oldest first."""
    return (_hotel_scores(reviews, hotel)
            .groupBy(F.trunc("review_date", "month").alias("review_month"))
            .agg(exact_mean("reviewer_score").alias("avg_score"))
            .orderBy("review_month"))


def monthly_score_all_hotels(reviews: DataFrame) -> DataFrame:
    """Monthly review count and mean score for every hotel name at once."""
    return (reviews.where(F.col("review_date").isNotNull() & F.col("reviewer_score").isNotNull())
            .groupBy("hotel_name", F.trunc("review_date", "month").alias("review_month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean("reviewer_score").alias("avg_score")))


def review_volume_rollup(reviews: DataFrame) -> DataFrame:
    """Counts and mean scores by country and month, with a subtotal row per
    country and a grand total, from one ``rollup``."""
    rows = reviews.select(country_of("hotel_address").alias("country"),
                          F.trunc("review_date", "month").alias("review_month"),
                          "reviewer_score")
    out = (rows.rollup("country", "review_month")
           .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_reviews"),
                exact_mean("reviewer_score").alias("avg_score")))
    level = (F.when(F.col("_g") == 0, F.lit("month"))
             .when(F.col("_g") == 1, F.lit("country")).otherwise(F.lit("all")))
    return out.select(level.alias("level"), "country", "review_month", "n_reviews", "avg_score")


def score_moving_average(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Per hotel and review day, count and mean score of the hotel's reviews
    in the ``days``-day window ending that day.

    Reviews are first reduced to one row per (hotel, day) with an exact sum and
    count; the range window then slides over days, so a hotel with many
    reviews still gives its window task only one row per day.
    """
    daily = (reviews.where(F.col("review_date").isNotNull() & F.col("reviewer_score").isNotNull())
             .groupBy("hotel_name", "review_date")
             .agg(exact_sum("reviewer_score").alias("_s"), F.count(F.lit(1)).alias("_n"))
             .withColumn("_day", F.unix_date("review_date")))
    w = Window.partitionBy("hotel_name").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "hotel_name", "review_date",
        F.sum("_n").over(w).alias("n_window"),
        mean_of_sums("_s", "_n", w).alias("avg_window"))


def _nationality_rows(reviews: DataFrame) -> DataFrame:
    return (reviews.where(F.col("reviewer_score").isNotNull()
                          & F.col("reviewer_nationality").isNotNull())
            .withColumn("nationality", trimmed_nationality()))


def nationality_score_gap(reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Per hotel and nationality with enough reviews: mean score and its gap
    to the hotel's mean over all nationalities.

    One aggregation per (hotel, nationality); the hotel totals are a window
    over those few rows per hotel, so there is no self-join.
    """
    per = (_nationality_rows(reviews).groupBy("hotel_name", "nationality")
           .agg(F.count(F.lit(1)).alias("n_reviews"), exact_sum("reviewer_score").alias("_s")))
    hotel = Window.partitionBy("hotel_name")
    hotel_avg = mean_of_sums("_s", "n_reviews", hotel)
    avg = F.try_divide(F.col("_s").cast("double"), F.col("n_reviews"))
    return (per.withColumn("_hotel_avg", hotel_avg)
            .where(F.col("n_reviews") >= F.lit(int(min_reviews)))
            .select("hotel_name", "nationality", "n_reviews", avg.alias("avg_score"),
                    (avg - F.col("_hotel_avg")).alias("gap")))


def score_by_nationality_and_country(reviews: DataFrame, min_reviews: int = 30) -> DataFrame:
    """Mean score per (hotel country, trimmed nationality) with enough reviews."""
    return (_nationality_rows(reviews)
            .groupBy(country_of("hotel_address").alias("country"), "nationality")
            .agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean("reviewer_score").alias("avg_score"))
            .where(F.col("n_reviews") >= F.lit(int(min_reviews))))


def approx_score_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile score per hotel.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    partial aggregate is bounded however many reviews a hotel has; its rank
    error is about n / accuracy.
    """
    q = F.percentile_approx("reviewer_score", [0.1, 0.5, 0.9], accuracy)
    return (reviews.where(F.col("reviewer_score").isNotNull())
            .groupBy("hotel_name")
            .agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("_q"))
            .select("hotel_name", "n_reviews", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def approx_distinct_nationalities(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trimmed nationalities per hotel,
    capped at the hotel's review count."""
    return (reviews.where(F.col("reviewer_nationality").isNotNull())
            .groupBy("hotel_name")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.approx_count_distinct(trimmed_nationality(), rsd).alias("_d"))
            .select("hotel_name", "n_reviews",
                    F.least(F.col("_d"), F.col("n_reviews")).alias("approx_nationalities")))


def score_trend(reviews: DataFrame, min_months: int = 3) -> DataFrame:
    """Whether each hotel's scores are rising or falling: the least-squares
    slope of its monthly mean score against the month, per year.

    Reviews are first reduced to one mean per (hotel, month); ``regr_slope``
    then aggregates those few rows per hotel, so a hotel with many reviews
    costs one row per month. Hotels with fewer than ``min_months`` months of
    reviews are left out.
    """
    monthly = (reviews.where(F.col("review_date").isNotNull() & F.col("reviewer_score").isNotNull())
               .groupBy("hotel_name", F.trunc("review_date", "month").alias("review_month"))
               .agg(exact_mean("reviewer_score").alias("_avg")))
    month_index = (F.year("review_month") * 12 + F.month("review_month")).cast("double")
    return (monthly.groupBy("hotel_name")
            .agg(F.count(F.lit(1)).alias("n_months"),
                 F.min("review_month").alias("first_month"),
                 F.max("review_month").alias("last_month"),
                 (F.regr_slope(F.col("_avg"), month_index) * F.lit(12.0)).alias("slope_per_year"))
            .where(F.col("n_months") >= F.lit(int(min_months))))
