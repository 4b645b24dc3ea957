"""Keeping a monthly score report up to date as reviews land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.expressions import date_or_null, decimal_or_null, exact_mean
from staylens.operators.joins import broadcast_if_small
from staylens.operators.quality import new_feed_reviews
from staylens.session import materialize, path_exists
from staylens.sources.schema import RAW_COLUMNS

MONTH = ["hotel_name", "review_month"]


def _with_month(raw: DataFrame) -> DataFrame:
    """Raw reviews that have a date and a score, with both typed."""
    return (raw.withColumn("review_month", F.trunc(date_or_null("review_date"), "month")).withColumn("_score", decimal_or_null("reviewer_score"))
            .where("review_month is not null and _score is not null"))


def changed_months(stored: DataFrame, feed_reviews: DataFrame) -> DataFrame:
    """Hotel months with reviews that only the feed has: ``hotel_name, review_month,
    n_before, avg_before, n_after, avg_after``, each distinct review counted once.

    Of the stored reviews only those of the changed months are compared and counted, so
    the work beyond one scan follows the size of the feed."""
    new = materialize(_with_month(new_feed_reviews(stored, feed_reviews)))
    changed = broadcast_if_small(materialize(new.select(*MONTH).distinct()))
    before = _with_month(stored).join(changed, MONTH, "left_semi").select(*RAW_COLUMNS, "review_month", "_score").distinct()
    both = before.select(*MONTH, "_score", F.lit(False).alias("_new")).unionByName(new.select(*MONTH, "_score", F.lit(True).alias("_new")))
    old: Column = F.when(~F.col("_new"), F.col("_score"))
    return both.groupBy(*MONTH).agg(F.count(old).alias("n_before"), exact_mean(old).alias("avg_before"),
                                    F.count(F.lit(1)).alias("n_after"), exact_mean("_score").alias("avg_after"))


def all_months(stored: DataFrame) -> DataFrame:
    """``hotel_name, review_month, n_reviews, avg_score`` of all stored reviews, each distinct
    one counted once."""
    distinct = _with_month(stored).select(*RAW_COLUMNS, "review_month", "_score").distinct()
    return distinct.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("n_reviews"), exact_mean("_score").alias("avg_score"))


def store_months(months: DataFrame, report: str, version: int) -> None:
    """Add ``months`` (hotel_name, review_month, n_reviews, avg_score) to the stored report
    as ``version``. They replace those of lower versions when the report is read. Nothing
    is deleted, so a run that stops halfway leaves a report that can be read."""
    months.write.mode("append").parquet(f"{report}/version={version}")


def read_monthly_report(spark: SparkSession, report: str) -> DataFrame:
    """The report as it stands: each hotel month from the highest version that has it. If a
    version was written twice, the row with more reviews is the later one."""
    values = F.max_by(F.struct("n_reviews", "avg_score"), F.struct("version", "n_reviews")).alias("latest")
    return spark.read.parquet(report).groupBy(*MONTH).agg(values).select(*MONTH, "latest.*")


def next_version(spark: SparkSession, report: str) -> int:
    """The number after the highest stored version; 0 for a report that is not there."""
    if not path_exists(spark, report):
        return 0
    return (spark.read.parquet(report).agg(F.max("version")).first()[0] or 0) + 1
