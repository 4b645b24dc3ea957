"""Data quality on the raw review table: validation, duplicates, merging.

These work on the 17 raw text columns, so that a review is compared exactly as
it was delivered (case and spaces matter, nulls equal to nulls).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.expressions import DATE_TEXT, DECIMAL_TEXT, country_of
from staylens.operators.joins import broadcast_if_small
from staylens.session import materialize
from staylens.sources.reviews import parse_reviews
from staylens.sources.schema import RAW_COLUMNS

_NON_NEGATIVE_INT = r"^[0-9]+$"


def _score_ok(c: str) -> Column:
    v = F.col(c).try_cast("double")
    return F.col(c).rlike(DECIMAL_TEXT) & (v >= 0) & (v <= 10)


def _coordinate_ok(c: str) -> Column:
    return F.col(c).rlike(DECIMAL_TEXT) | (F.col(c) == "NA")


def _field_checks() -> list[tuple[str, Column]]:
    """(column, passes) in file order; a null value fails every check."""
    return [
        ("hotel_address", F.length("hotel_address") > 0),
        ("additional_number_of_scoring", F.col("additional_number_of_scoring").rlike(_NON_NEGATIVE_INT)),
        ("review_date", F.col("review_date").rlike(DATE_TEXT)
         & F.try_to_date("review_date", "M/d/yyyy").isNotNull()),
        ("average_score", _score_ok("average_score")),
        ("hotel_name", F.length("hotel_name") > 0),
        ("review_total_negative_word_counts",
         F.col("review_total_negative_word_counts").rlike(_NON_NEGATIVE_INT)),
        ("total_number_of_reviews", F.col("total_number_of_reviews").rlike(_NON_NEGATIVE_INT)),
        ("review_total_positive_word_counts",
         F.col("review_total_positive_word_counts").rlike(_NON_NEGATIVE_INT)),
        ("total_number_of_reviews_reviewer_has_given",
         F.col("total_number_of_reviews_reviewer_has_given").rlike(_NON_NEGATIVE_INT)),
        ("reviewer_score", _score_ok("reviewer_score")),
        ("tags", F.col("tags").startswith("[") & F.col("tags").endswith("]")),
        ("days_since_review", F.col("days_since_review").rlike(r"^-?[0-9]+ days?$")),
        ("lat", _coordinate_ok("lat")),
        ("lng", _coordinate_ok("lng")),
    ]


def first_failing_column() -> Column:
    """Name of the first column, in file order, whose check fails; else null."""
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in _field_checks()])


def validate_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw reviews into (clean rows, quarantined rows with ``reason``)."""
    marked = raw.withColumn("reason", first_failing_column())
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    quarantine = marked.where(F.col("reason").isNotNull())
    return clean, quarantine


def dedupe_reviews(raw: DataFrame) -> DataFrame:
    """One row per distinct raw review, with ``copies`` = times it occurs."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def merge_review_feed(stored: DataFrame, feed_reviews: DataFrame) -> DataFrame:
    """Distinct reviews of the stored table and the feed: ``landed_at`` is the
    earliest landing of a review absent from the stored table, else null.

    Both inputs meet in one aggregation on the 17 fields (nulls equal), so
    merging the same feed again, or the files in another order, gives the same
    result.
    """
    both = (stored.select(*RAW_COLUMNS, F.lit(True).alias("_stored"),
                          F.lit(None).cast("timestamp").alias("landed_at"))
            .unionByName(feed_reviews.select(*RAW_COLUMNS, F.lit(False).alias("_stored"), "landed_at")))
    merged = both.groupBy(*RAW_COLUMNS).agg(F.bool_or("_stored").alias("_stored"),
                                            F.min("landed_at").alias("_first"))
    return merged.select(*RAW_COLUMNS, F.when(~F.col("_stored"), F.col("_first")).alias("landed_at"))


def new_feed_reviews(stored: DataFrame, feed_reviews: DataFrame) -> DataFrame:
    """Feed reviews absent from the stored table, one row each, with their
    earliest landing: the rows an in-place merge appends."""
    distinct_feed = (feed_reviews.groupBy(*RAW_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
                     .withColumn("_k", F.xxhash64(*RAW_COLUMNS)))
    stored_keys = stored.select(*RAW_COLUMNS, F.xxhash64(*RAW_COLUMNS).alias("_k"))
    # The stored table is probed with the feed's hashes (broadcast when
    # measured small), so only candidate matches leave the scan, not the
    # whole table; null-safe equality on every field then decides.
    probe = broadcast_if_small(materialize(distinct_feed.select("_k").distinct()))
    candidates = stored_keys.join(probe, "_k", "left_semi")
    cond = [F.col("f._k") == F.col("s._k")] + [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in RAW_COLUMNS]
    return (distinct_feed.alias("f").join(candidates.alias("s"), cond, "left_anti")
            .select(*[F.col(f"f.{c}") for c in RAW_COLUMNS], F.col("f.landed_at")))


def with_country_and_month(raw: DataFrame) -> DataFrame:
    """Typed reviews plus ``country`` and ``review_month`` partition columns."""
    return (parse_reviews(raw)
            .withColumn("country", country_of("hotel_address"))
            .withColumn("review_month", F.trunc("review_date", "month")))


def publish_reviews_partitioned(raw: DataFrame, path: str) -> None:
    """Write typed reviews as Parquet partitioned by country and review month,
    replacing only the partitions this write produces. The rebalance hint
    clusters rows by partition so each folder gets few files, while adaptive
    execution splits a very large folder over several tasks and merges small
    ones."""
    df = with_country_and_month(raw)
    (df.hint("rebalance", "country", "review_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("country", "review_month").parquet(path))
