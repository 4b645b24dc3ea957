"""Review tags: trip type, party, room, length of stay and device.

The typed table holds each review's tags as an array of trimmed items in
stored order, plus the raw text between the brackets. Tag positions are as
stored, so a missing trip type or an inserted item shifts the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.expressions import exact_mean, trimmed_nationality
from staylens.operators.topk import top_k_with_ties

MOBILE_TAG = "Submitted from a mobile device"


def hotel_tags(reviews: DataFrame, hotel: str) -> DataFrame:
    """Distinct tags of one hotel, the name matched exactly."""
    return (reviews.where(F.col("hotel_name") == F.lit(hotel))
            .select(F.explode("tags").alias("tag")).distinct())


def hotel_tags_by_category(reviews: DataFrame, hotel: str, category: int | None = None) -> DataFrame:
    """Distinct tags of one hotel at a 0-based position of the tag list
    (0 trip type, 1 party, 2 room, 3 stay, 4 device); all positions when
    ``category`` is None."""
    if category is None:
        return hotel_tags(reviews, hotel)
    return (reviews.where(F.col("hotel_name") == F.lit(hotel))
            .select(F.get("tags", int(category)).alias("tag"))
            .where(F.col("tag").isNotNull()).distinct())


def tag_score(reviews: DataFrame, hotel: str, tag: str, exact: bool = False) -> DataFrame:
    """Count and mean score of one hotel's reviews carrying a tag. By default
    the raw tag text must contain ``tag`` (so 'Double Room' also matches
    'Superior Double Room'); with ``exact`` an item must equal it. No row when
    nothing matches."""
    carries = F.array_contains("tags", tag) if exact else F.col("tags_raw").contains(tag)
    return (reviews.where((F.col("hotel_name") == F.lit(hotel))
                          & F.col("reviewer_score").isNotNull() & carries)
            .agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean("reviewer_score").alias("avg_score"))
            .where(F.col("n_reviews") > 0)
            .select(F.lit(tag).alias("tag"), "avg_score", "n_reviews"))


def _hotel_tag_rows(reviews: DataFrame) -> DataFrame:
    """One row per (review, distinct tag of that review)."""
    return reviews.select("hotel_name", "reviewer_score",
                          F.explode(F.array_distinct("tags")).alias("tag"))


def tag_scores_all_hotels(reviews: DataFrame) -> DataFrame:
    """For every hotel and tag: reviews with the tag, how many are scored,
    and their mean score."""
    return (_hotel_tag_rows(reviews).groupBy("hotel_name", "tag")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count("reviewer_score").alias("n_scored"),
                 exact_mean("reviewer_score").alias("avg_score")))


def best_hotels_per_tag(reviews: DataFrame, k: int = 10, min_reviews: int = 20) -> DataFrame:
    """The ``k`` best hotels by mean score for each tag, among hotels with at
    least ``min_reviews`` scored reviews carrying it; ties at the cut appear."""
    pairs = (_hotel_tag_rows(reviews).where(F.col("reviewer_score").isNotNull())
             .groupBy("tag", "hotel_name")
             .agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean("reviewer_score").alias("avg_score"))
             .where(F.col("n_reviews") >= F.lit(int(min_reviews))))
    return top_k_with_ties(pairs, ["tag"], F.desc("avg_score"), k, member_cols=["hotel_name"]).select(
        "tag", "hotel_name", "n_reviews", "avg_score", "rank")


def trip_party_scores(reviews: DataFrame) -> DataFrame:
    """Counts and mean scores by the items at positions 0 and 1."""
    return (reviews.groupBy(F.get("tags", 0).alias("tag0"), F.get("tags", 1).alias("tag1"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean("reviewer_score").alias("avg_score")))


def stay_length_scores(reviews: DataFrame) -> DataFrame:
    """Counts and mean scores by nights, read from the first 'Stayed N nights'
    (or 'Stayed 1 night') tag; reviews without one are left out."""
    stay = F.filter("tags", lambda t: t.rlike(r"^Stayed 0*[1-9][0-9]* nights?$"))
    nights = F.regexp_extract(F.get(stay, 0), r"^Stayed ([0-9]+) nights?$", 1).try_cast("int")
    return (reviews.select(nights.alias("nights"), "reviewer_score")
            .where(F.col("nights") > 0)
            .groupBy("nights")
            .agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean("reviewer_score").alias("avg_score")))


def mobile_share_per_hotel(reviews: DataFrame) -> DataFrame:
    """Share of each hotel's reviews submitted from a mobile device."""
    return (reviews.groupBy("hotel_name")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_if(F.array_contains("tags", MOBILE_TAG)).alias("n_mobile"))
            .withColumn("share", F.col("n_mobile") / F.col("n_reviews")))


def reviewer_tag_affinity(reviews: DataFrame, min_reviews: int = 100) -> DataFrame:
    """How much more or less often each nationality's reviews carry a tag than
    all reviews do: per (trimmed nationality with at least ``min_reviews``
    reviews, tag), the reviews with the tag, their share of the nationality's
    reviews, the tag's share of all reviews with a nationality, and the ratio.

    Each review adds a row without a tag (its count towards the totals) and
    one row per distinct tag; after one aggregation the per-nationality and
    per-tag totals come from windows partitioned over the aggregated rows,
    and the grand total from a one-column scalar subquery.
    """
    rows = (reviews.where(F.col("reviewer_nationality").isNotNull())
            .select(trimmed_nationality().alias("nationality"),
                    F.explode(F.concat(F.array(F.lit(None).cast("string")),
                                       F.array_distinct("tags"))).alias("tag")))
    counts = rows.groupBy("nationality", "tag").agg(F.count(F.lit(1)).alias("n_reviews"))
    is_total = F.col("tag").isNull()
    per_nationality = F.max(F.when(is_total, F.col("n_reviews"))).over(Window.partitionBy("nationality"))
    per_tag = F.sum("n_reviews").over(Window.partitionBy("tag"))
    # The grand total is a scalar subquery over one column, not a window
    # that would put every row in one task.
    everyone = reviews.where(F.col("reviewer_nationality").isNotNull()).agg(F.count(F.lit(1))).scalar()
    out = (counts.withColumn("_nat", per_nationality).withColumn("_tag", per_tag)
           .withColumn("_all", everyone)
           .where(~is_total & (F.col("_nat") >= F.lit(int(min_reviews)))))
    share = F.col("n_reviews") / F.col("_nat")
    overall = F.col("_tag") / F.col("_all")
    return out.select("nationality", "tag", "n_reviews", share.alias("share"),
                      overall.alias("overall_share"), (share / overall).alias("lift"))
