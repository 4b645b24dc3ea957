"""Streaming ingestion of landed review files and running aggregates.

``ingest_feed_stream`` types good lines, drops redeliveries and quarantines
malformed lines. Redelivery needs the *first* copy of a line, by landing time
and then line number, so it runs in ``foreachBatch``: lines that come more than
once, in a batch or the stored table of lines already kept, are found by their
digests, and all but the first copy are dropped. Each batch writes to its own
``batch_id=N`` partition with overwrite, and reads earlier state only from
partitions ``< N``, so a batch replayed after a stop rewrites the same rows.

The running hotel counters and daily scores do not depend on which copy of a
repeated line is kept, since the copies are the same text. They use Spark's
state store directly: ``dropDuplicates`` on the line's SHA-256 digest (so the
state holds 32 bytes per distinct line, not its text), then a streaming
aggregation in update mode, whose changed groups are upserted per batch.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.expressions import exact_sum, real_text
from staylens.operators.joins import broadcast_if_small
from staylens.sources import feed as feed_src
from staylens.sources.schema import CSV_HEADER, FEED_SCHEMA
from staylens.session import path_exists

LATE_AFTER_DAYS = 7
# Batches that a backlog of landed files is taken in with.
BACKLOG_BATCHES = 8
# How many tasks list landed files, and how many hold a stream's state.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
STATE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def two_per_core(spark: SparkSession, *settings: str) -> Iterator[None]:
    """Within the block, each of ``settings``, a number of tasks, is two per core at most. By
    default every landed file is listed by a task of its own, at each batch again, and each
    batch opens and saves 200 parts of the state. A stream keeps the parts it starts with."""
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, tasks in before.items():
            spark.conf.set(name, min(int(tasks), 2 * spark.sparkContext.defaultParallelism))
        yield
    finally:
        for name, tasks in before.items():
            spark.conf.set(name, tasks)


def line_digest(c: str = "line") -> F.Column:
    """SHA-256 of a line: 32 bytes that stand in for the whole line text in
    state and lookups; two different lines sharing a digest is not a practical
    concern."""
    return F.unhex(F.sha2(F.col(c), 256))


def utc_date(c: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / F.lit(86400)).cast("int"))


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed feed files as a stream, oldest file first."""
    with two_per_core(spark, LISTING_TASKS):
        return (spark.readStream.schema(FEED_SCHEMA)
                .option("maxFilesPerTrigger", max_files_per_trigger)
                .option("latestFirst", False)
                .parquet(landing_dir))


def files_per_batch(spark: SparkSession, landing_dir: str, least: int = 1) -> int:
    """Files per micro-batch that take in all landed files in :data:`BACKLOG_BATCHES` batches,
    but ``least`` at least. A batch takes seconds and looks through the earlier ones however
    few lines it brings, so a long backlog needs larger batches, not more of them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(landing_dir)
    landed = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max(least, math.ceil(len(landed or ()) / BACKLOG_BATCHES))


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def _earlier(spark: SparkSession, root: str, name: str, batch_id: int, schema: str,
             columns: list[str]) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote under ``name``."""
    path = os.path.join(root, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).where(F.col("batch_id") < F.lit(batch_id)).select(*columns)


def process_feed_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """One micro-batch of landed lines: quarantine, dedupe, type, aggregate.

    The kept rows are written once, typed and with the digest of their line;
    that same table is the record of lines already seen for later batches,
    which read only its digest and landing-time columns.
    """
    spark = batch.sparkSession
    classified = feed_src.classify_lines(batch).withColumn("_digest", line_digest()).persist()
    malformed = classified.where(F.col("kind") == "malformed")
    (feed_src.quarantined_lines(malformed.select("file_name", "line_no", "line", "landed_at"))
     .write.mode("overwrite").parquet(_batch_path(state_dir, "quarantine", batch_id)))
    good = classified.where(F.col("kind") == "good")
    lines = good.groupBy("_digest").agg(F.min("landed_at").alias("_first"), F.count(F.lit(1)).alias("_n")).persist()
    seen = _earlier(spark, state_dir, "reviews", batch_id, "_digest binary, landed_at timestamp",
                    ["_digest", "landed_at"])
    # Earlier lines are found by probing the history with this batch's digests
    # (broadcast when measured small), so the history is scanned, never shuffled.
    matches = seen.join(broadcast_if_small(lines.select("_digest")), "_digest", "left_semi")
    # Lines that come again are few beside the rest, so only these are looked at by file,
    # and no whole line is shuffled.
    again = (lines.where("_n > 1").select("_digest", "_first")
             .unionByName(matches.select("_digest", F.col("landed_at").alias("_first")))
             .groupBy("_digest").agg(F.min("_first").alias("_first")))
    copies = (good.select("_digest", "file_name", "line_no", "landed_at").join(again, "_digest")
              .groupBy("_digest", "file_name", "_first")
              .agg(F.min("line_no").alias("_line_no"), F.min("landed_at").alias("_landed_at")).persist())
    kept = (good.join(broadcast_if_small(copies), ["_digest", "file_name"], "left")
            .where(F.col("_first").isNull() | ((F.col("_landed_at") == F.col("_first")) & (F.col("line_no") == F.col("_line_no")))))
    keep = ["file_name", "line_no", "landed_at", "_digest"]
    typed = feed_src.typed_feed_rows(feed_src.raw_fields(kept, keep), keep)
    typed.write.mode("overwrite").parquet(_batch_path(state_dir, "reviews", batch_id))
    rows = spark.read.parquet(_batch_path(state_dir, "reviews", batch_id))
    day = utc_date("landed_at")
    lag = F.datediff(day, F.col("review_date"))
    (rows.where(F.col("review_date").isNotNull())
     .groupBy(day.alias("landing_day"))
     .agg(F.count(F.lit(1)).alias("n_reviews"),
          F.count_if(lag > F.lit(LATE_AFTER_DAYS)).alias("n_late"),
          F.max(lag).alias("max_lag_days"))
     .write.mode("overwrite").parquet(_batch_path(state_dir, "lateness", batch_id)))
    for stored in (copies, lines, classified):
        stored.unpersist()


def ingest_feed_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                       max_files_per_trigger: int = 1, wait: bool = True):
    """Run ingestion over the files in ``landing_dir`` (available-now
    trigger). Outputs under ``state_dir``: ``reviews`` (kept typed rows with
    their line), ``quarantine`` and ``lateness``, each partitioned by batch."""
    with two_per_core(spark, LISTING_TASKS):
        query = (read_landing(spark, landing_dir, max_files_per_trigger).writeStream
                 .foreachBatch(lambda df, i: process_feed_batch(df, i, state_dir))
                 .option("checkpointLocation", os.path.join(state_dir, "_checkpoint", "ingest"))
                 .trigger(availableNow=True).start())
        if wait:
            query.awaitTermination()
    return query


def ingested_reviews(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored review rows the ingestion kept: ``file_name, line_no`` and
    the typed columns."""
    return (spark.read.parquet(os.path.join(state_dir, "reviews"))
            .drop("batch_id", "landed_at", "_digest"))


def feed_lateness(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per landing day: kept reviews with a date, how many came over a week
    late, and the largest lag in days."""
    return (spark.read.parquet(os.path.join(state_dir, "lateness")).groupBy("landing_day")
            .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n_late").alias("n_late"),
                 F.max("max_lag_days").alias("max_lag_days")))


# ---------------------------------------------------------------- running aggregates

def _unique_good_rows(stream: DataFrame) -> DataFrame:
    """Good lines of the stream, each distinct line text once, typed."""
    good = (feed_src.classify_lines(stream).where(F.col("kind") == "good")
            .withColumn("_digest", line_digest()).dropDuplicates(["_digest"]))
    return feed_src.typed_feed_rows(feed_src.raw_fields(good, []), [])


def _upsert_versions(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    batch.write.mode("overwrite").parquet(_batch_path(table_dir, "updates", batch_id))


def run_update_stream(spark: SparkSession, aggregated: DataFrame, state_dir: str, name: str,
                      wait: bool):
    """Keep the groups of a streaming aggregation up to date in a stored table, which
    :func:`current_values` reads. Files that have landed are taken in, then it stops."""
    table_dir = os.path.join(state_dir, name)
    with two_per_core(spark, LISTING_TASKS, STATE_PARTITIONS):
        query = (aggregated.writeStream.outputMode("update")
                 .foreachBatch(lambda df, i: _upsert_versions(df, i, table_dir))
                 .option("checkpointLocation", os.path.join(state_dir, "_checkpoint", name))
                 .trigger(availableNow=True).start())
        if wait:
            query.awaitTermination()
    return query


def current_values(spark: SparkSession, state_dir: str, name: str, keys: list[str]) -> DataFrame:
    """Latest emitted value of every group: the stored upsert table read as of
    now (each group's row from its most recent batch)."""
    versions = spark.read.parquet(os.path.join(state_dir, name, "updates"))
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    # max_by aggregates map-side, so a key updated in many batches never
    # gathers all its versions in one task.
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def hotel_counters_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                          max_files_per_trigger: int = 1, wait: bool = True):
    """Running per-hotel counts of reviews with real positive and negative text."""
    rows = _unique_good_rows(read_landing(spark, landing_dir, max_files_per_trigger))
    agg = rows.groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(real_text("positive_review", "No Positive")).alias("n_positive"),
        F.count_if(real_text("negative_review", "No Negative")).alias("n_negative"))
    return run_update_stream(spark, agg, state_dir, "hotel_counters", wait)


def daily_scores_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                        max_files_per_trigger: int = 1, wait: bool = True):
    """Running per-hotel daily review counts and exact score sums; late
    reviews update the group of their own day."""
    rows = _unique_good_rows(read_landing(spark, landing_dir, max_files_per_trigger))
    agg = (rows.where(F.col("review_date").isNotNull() & F.col("reviewer_score").isNotNull())
           .groupBy("hotel_name", "review_date")
           .agg(F.count(F.lit(1)).alias("n_reviews"), exact_sum("reviewer_score").alias("score_sum")))
    return run_update_stream(spark, agg, state_dir, "daily_scores", wait)


def daily_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    cur = current_values(spark, state_dir, "daily_scores", ["hotel_name", "review_date"])
    return cur.select("hotel_name", "review_date", "n_reviews",
                      F.try_divide(F.col("score_sum").cast("double"), F.col("n_reviews")).alias("avg_score"))


def hotel_counters(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_values(spark, state_dir, "hotel_counters", ["hotel_name"]).select(
        "hotel_name", "n_reviews", "n_positive", "n_negative")


QUARANTINE_REASONS = ["blank", "header", "open_quote", "field_count"]


def quarantine_counts_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                             max_files_per_trigger: int = 1, wait: bool = True):
    """Running counts of lines without a review, per file and reason. The state of a file
    also knows its lowest line number so far, since the lines of a file may land in parts
    and its first line, the header, is no fault."""
    lines = (feed_src.classify_lines(read_landing(spark, landing_dir, max_files_per_trigger))
             .withColumn("reason", feed_src.quarantine_reason()))
    agg = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.min(F.struct("line_no", "reason")).alias("first_line"),
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in QUARANTINE_REASONS])
    return run_update_stream(spark, agg, state_dir, "quarantine_counts", wait)


def quarantine_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``file_name, landed_at, reason, n_lines`` as of now, for reasons that occur."""
    files = current_values(spark, state_dir, "quarantine_counts", ["file_name"])
    counts = F.array(*[F.struct(F.lit(reason).alias("reason"),
                                (F.col(reason) - F.when(F.col("first_line.reason") == reason, 1).otherwise(0)).alias("n_lines"))
                       for reason in QUARANTINE_REASONS])
    return files.select("file_name", "landed_at", F.inline(counts)).where("n_lines > 0")


# Reference SQL (DuckDB) for the counts over the whole ``review_feed``.
QUARANTINE_COUNTS_SQL = f"""
WITH judged AS (
  SELECT file_name, landed_at, line_no > min(line_no) OVER (PARTITION BY file_name) AS later,
    CASE WHEN trim(line) = '' THEN 'blank' WHEN line = '{CSV_HEADER}' THEN 'header'
         WHEN regexp_full_match(line, '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),)*"(?:[^"]|"")*') THEN 'open_quote'
         WHEN NOT regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|)){{16}}') THEN 'field_count' END AS reason
  FROM review_feed)
SELECT file_name, min(landed_at) AS landed_at, reason, count(*) AS n_lines
FROM judged WHERE later AND reason IS NOT NULL GROUP BY file_name, reason"""
