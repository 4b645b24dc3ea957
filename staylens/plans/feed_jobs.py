"""Ingestion and data-quality jobs over the stored tables.

``review_feed`` holds the raw lines of landed review files; ``hotel_reviews``
is the stored review table. Writes that change a stored table are idempotent:
each run replaces only what it produced, so a rerun after a stop gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staylens.operators import complaints, quality, refresh
from staylens.plans.review_reports import _COUNTRY, _STOP
from staylens.plans.tables import finish, raw_reviews, table, table_path
from staylens.sources import feed as feed_src
from staylens.sources.reviews import parse_reviews_sql, read_raw_reviews
from staylens.sources.schema import CSV_HEADER as _HEADER
from staylens.sources.schema import RAW_COLUMNS, RAW_SCHEMA
from staylens.session import materialize, path_exists


def load_review_csv(spark: SparkSession, tables_dir: str, quarantine: str | None = None,
                    review_table: str | None = None) -> DataFrame:
    """Typed good lines of the landed files. Malformed lines go to
    ``quarantine``; typed rows are appended to ``review_table``, one folder per
    landed file so that reloading a file replaces its rows."""
    feed = table(spark, tables_dir, "review_feed")
    rows = feed_src.load_review_csv(feed)
    if quarantine is not None:
        feed_src.quarantined_lines(feed).write.mode("errorifexists").parquet(quarantine)
    if review_table is not None:
        (rows.hint("rebalance", "file_name").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(review_table))
    return rows


def feed_file_audit(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(feed_src.feed_file_audit(table(spark, tables_dir, "review_feed")), out)


def validate_reviews(spark: SparkSession, tables_dir: str, clean: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Rows failing a format check, with the first failing column; passing
    rows go to ``clean`` and failing ones to ``quarantine`` when given."""
    good, bad = quality.validate_reviews(raw_reviews(spark, tables_dir))
    if clean is not None:
        good.write.mode("errorifexists").parquet(clean)
    if quarantine is not None:
        bad.write.mode("errorifexists").parquet(quarantine)
    return bad


def dedupe_reviews(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(quality.dedupe_reviews(raw_reviews(spark, tables_dir)), out)


def _feed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = feed_src.classify_lines(table(spark, tables_dir, "review_feed"))
    return feed_src.raw_fields(classified, ["landed_at"])


def merge_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviews of the stored table and the feed, with the landing
    time of those only the feed has."""
    return quality.merge_review_feed(raw_reviews(spark, tables_dir), _feed_reviews(spark, tables_dir))


def _read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored reviews with ``batch`` as text, whatever the partition names look like."""
    return spark.read.schema(StructType([*RAW_SCHEMA.fields, StructField("batch", StringType())])).parquet(store)


def merge_feed_into_store(spark: SparkSession, store: str, feed_lines: DataFrame, batch: str) -> int:
    """Append to the stored review folder ``store`` the feed reviews it lacks.

    The new rows go to the partition ``batch=<batch>`` and replace it, and the
    comparison excludes that partition, so rerunning a batch after a stop
    writes the same rows again instead of adding them twice. Returns the
    number of rows appended.

    A plain table without partitions, such as the review file as it was scraped, gets the
    missing reviews as further files instead, without their landing time. A rerun finds
    those that are there already and adds the rest.
    """
    new = feed_src.raw_fields(feed_src.classify_lines(feed_lines), ["landed_at"])
    if path_exists(spark, store) and "batch" not in spark.read.parquet(store).columns:
        missing = materialize(quality.new_feed_reviews(read_raw_reviews(spark, store), new).select(*RAW_COLUMNS))
        missing.write.mode("append").parquet(store)
        return missing.count()
    if path_exists(spark, store):
        stored = _read_store(spark, store)
        existing = stored.where(F.col("batch") != F.lit(batch)).select(*RAW_COLUMNS)
    else:
        existing = spark.createDataFrame([], RAW_SCHEMA)
    rows = quality.new_feed_reviews(existing, new).withColumn("batch", F.lit(batch))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(store))
    return _read_store(spark, store).where(F.col("batch") == F.lit(batch)).count()


def refresh_monthly_scores(spark: SparkSession, tables_dir: str, store: str | None = None, report: str | None = None) -> DataFrame:
    """Hotel months with newly landed reviews: how many reviews and what mean score each had
    before and has now.

    ``store`` is the folder of stored reviews, by default ``hotel_reviews``, which is then
    only read. A given ``store`` gets the new reviews, and the monthly ``report`` gets the
    changed months, or all months if it is not there yet. The report comes first: a run
    that stops before all reviews are stored finds the rest new again next time.
    """
    stored = read_raw_reviews(spark, store or table_path(tables_dir, "hotel_reviews"))
    changes = materialize(refresh.changed_months(stored, _feed_reviews(spark, tables_dir)))
    if report is not None:
        if not path_exists(spark, report):
            refresh.store_months(refresh.all_months(stored), report, 0)
        now = changes.select(*refresh.MONTH, F.col("n_after").alias("n_reviews"), F.col("avg_after").alias("avg_score"))
        refresh.store_months(now, report, refresh.next_version(spark, report))
    if store is not None:
        merge_feed_into_store(spark, store, table(spark, tables_dir, "review_feed"), "feed")
    return changes


def emerging_complaints(spark: SparkSession, tables_dir: str, min_surprise: float = 6.63, out: str | None = None) -> DataFrame:
    """Per hotel, what guests complain about clearly more often in landed reviews that the
    stored table lacks. The merged reviews are stored first, since they are counted twice."""
    merged = merge_review_feed(spark, tables_dir).select("hotel_name", "negative_review", "landed_at")
    return finish(complaints.emerging_complaints(materialize(merged), min_surprise), out)


def reconcile_deliveries(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every announced review file against what landed of it, and landed files that
    nobody announced. A file's size is that of its lines, each with its newline."""
    landed = (table(spark, tables_dir, "review_feed").groupBy("file_name")
              .agg(F.min("landed_at").alias("landed_at"), F.sum(F.octet_length("line") + F.lit(1)).alias("landed_bytes")))
    sent = table(spark, tables_dir, "feed_deliveries").select("file_name", "delivery_id", "byte_size")
    status = (F.when(F.col("landed_at").isNull(), "missing").when(F.col("delivery_id").isNull(), "unannounced")
              .when(F.col("byte_size").isNull(), "unknown").when(F.col("landed_bytes") < F.col("byte_size"), "truncated")
              .when(F.col("landed_bytes") > F.col("byte_size"), "oversized").otherwise("complete"))
    return finish(sent.join(landed, "file_name", "full").select(
        "file_name", "delivery_id", "landed_at", "byte_size", "landed_bytes", status.alias("status")), out)


def publish_reviews_partitioned(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed reviews with ``country`` and ``review_month``; with ``out``, written
    as Parquet partitioned by both, replacing only the partitions written."""
    raw = raw_reviews(spark, tables_dir)
    if out is None:
        return quality.with_country_and_month(raw)
    quality.publish_reviews_partitioned(raw, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RAW17 = ", ".join(RAW_COLUMNS)
_FIELD = '"(?:[^"]|"")*"|[^,"][^,]*|'
_LINES = f"""
lines AS (
  SELECT file_name, line_no, line, landed_at,
    CASE WHEN line = '{_HEADER}' THEN 'header' WHEN trim(line) = '' THEN 'blank'
         WHEN regexp_full_match(line, '(?:{_FIELD})(?:,(?:{_FIELD})){{16}}') THEN 'good'
         ELSE 'malformed' END AS kind
  FROM review_feed),
good AS (
  SELECT file_name, line_no, line, landed_at,
    list_transform(regexp_extract_all(',' || line, ',({_FIELD})', 1),
      lambda f: CASE WHEN f = '' THEN NULL
                     WHEN starts_with(f, '"') THEN replace(substring(f, 2, length(f) - 2), '""', '"')
                     ELSE f END) AS fl
  FROM lines WHERE kind = 'good'),
feed_raw AS (
  SELECT file_name, line_no, line, landed_at,
    {", ".join(f"fl[{i + 1}] AS {c}" for i, c in enumerate(RAW_COLUMNS))}
  FROM good)"""

LOAD_REVIEW_CSV_SQL = "WITH" + _LINES + "\n" + parse_reviews_sql("feed_raw", ("file_name", "line_no"))

FEED_FILE_AUDIT_SQL = "WITH" + _LINES + """
, marked AS (
  SELECT *, kind = 'good' AND (
      landed_at > min(landed_at) FILTER (WHERE kind = 'good') OVER (PARTITION BY line)
      OR line_no > min(line_no) FILTER (WHERE kind = 'good') OVER (PARTITION BY line, file_name)) AS redelivered
  FROM lines)
SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_lines,
  count(*) FILTER (WHERE kind = 'header') AS n_header, count(*) FILTER (WHERE kind = 'blank') AS n_blank,
  count(*) FILTER (WHERE kind = 'malformed') AS n_malformed, count(*) FILTER (WHERE kind = 'good') AS n_good,
  count(*) FILTER (WHERE redelivered) AS n_redelivered
FROM marked GROUP BY file_name"""

_NUM = "'-?[0-9]+(\\.[0-9]+)?'"
VALIDATE_REVIEWS_SQL = f"""
SELECT {_RAW17}, CASE
  WHEN NOT coalesce(length(hotel_address) > 0, false) THEN 'hotel_address'
  WHEN NOT coalesce(regexp_full_match(additional_number_of_scoring, '[0-9]+'), false) THEN 'additional_number_of_scoring'
  WHEN NOT coalesce(regexp_full_match(review_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                    AND try_strptime(review_date, '%m/%d/%Y') IS NOT NULL, false) THEN 'review_date'
  WHEN NOT coalesce(regexp_full_match(average_score, {_NUM}) AND TRY_CAST(average_score AS DOUBLE) BETWEEN 0 AND 10, false) THEN 'average_score'
  WHEN NOT coalesce(length(hotel_name) > 0, false) THEN 'hotel_name'
  WHEN NOT coalesce(regexp_full_match(review_total_negative_word_counts, '[0-9]+'), false) THEN 'review_total_negative_word_counts'
  WHEN NOT coalesce(regexp_full_match(total_number_of_reviews, '[0-9]+'), false) THEN 'total_number_of_reviews'
  WHEN NOT coalesce(regexp_full_match(review_total_positive_word_counts, '[0-9]+'), false) THEN 'review_total_positive_word_counts'
  WHEN NOT coalesce(regexp_full_match(total_number_of_reviews_reviewer_has_given, '[0-9]+'), false) THEN 'total_number_of_reviews_reviewer_has_given'
  WHEN NOT coalesce(regexp_full_match(reviewer_score, {_NUM}) AND TRY_CAST(reviewer_score AS DOUBLE) BETWEEN 0 AND 10, false) THEN 'reviewer_score'
  WHEN NOT coalesce(starts_with(tags, '[') AND ends_with(tags, ']'), false) THEN 'tags'
  WHEN NOT coalesce(regexp_full_match(days_since_review, '-?[0-9]+ days?'), false) THEN 'days_since_review'
  WHEN NOT coalesce(regexp_full_match(lat, {_NUM}) OR lat = 'NA', false) THEN 'lat'
  WHEN NOT coalesce(regexp_full_match(lng, {_NUM}) OR lng = 'NA', false) THEN 'lng'
END AS reason
FROM hotel_reviews WHERE reason IS NOT NULL"""

DEDUPE_REVIEWS_SQL = f"SELECT {_RAW17}, count(*) AS copies FROM hotel_reviews GROUP BY ALL"

MERGE_REVIEW_FEED_SQL = "WITH" + _LINES + f"""
, allrows AS (
  SELECT {_RAW17}, true AS stored, CAST(NULL AS TIMESTAMPTZ) AS landed_at FROM hotel_reviews
  UNION ALL SELECT {_RAW17}, false AS stored, landed_at FROM feed_raw)
SELECT {_RAW17}, CASE WHEN bool_or(stored) THEN NULL ELSE min(landed_at) END AS landed_at
FROM allrows GROUP BY ALL"""

REFRESH_MONTHLY_SCORES_SQL = MERGE_REVIEW_FEED_SQL.replace("WITH", "WITH merged AS (WITH", 1) + f""")
, typed AS (
  SELECT hotel_name, landed_at IS NOT NULL AS is_new,
    CASE WHEN regexp_full_match(reviewer_score, {_NUM}) THEN TRY_CAST(reviewer_score AS DECIMAL(18,6)) END AS score,
    CASE WHEN regexp_full_match(review_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(date_trunc('month', try_strptime(review_date, '%m/%d/%Y')) AS DATE) END AS review_month
  FROM merged)
SELECT hotel_name, review_month, count(*) FILTER (WHERE NOT is_new) AS n_before,
  CAST(sum(score) FILTER (WHERE NOT is_new) AS DOUBLE) / count(*) FILTER (WHERE NOT is_new) AS avg_before,
  count(*) AS n_after, CAST(sum(score) AS DOUBLE) / count(*) AS avg_after
FROM typed WHERE score IS NOT NULL AND review_month IS NOT NULL
GROUP BY hotel_name, review_month HAVING bool_or(is_new)"""

EMERGING_COMPLAINTS_SQL = MERGE_REVIEW_FEED_SQL.replace("WITH", "WITH merged AS (WITH", 1) + f""")
, reviews AS (SELECT row_number() OVER () AS id, hotel_name, landed_at IS NOT NULL AS is_new, lower(coalesce(negative_review, '')) AS complaint FROM merged)
, totals AS (SELECT hotel_name, count(*) FILTER (WHERE is_new) AS a, count(*) FILTER (WHERE NOT is_new) AS b FROM reviews GROUP BY hotel_name)
, words AS (SELECT DISTINCT id, hotel_name, is_new, unnest(string_split(complaint, ' ')) AS word FROM reviews)
, counts AS (SELECT hotel_name, word, count(*) FILTER (WHERE is_new) AS n_new, count(*) FILTER (WHERE NOT is_new) AS n_old
  FROM words WHERE NOT list_contains({_STOP}, word) GROUP BY hotel_name, word)
, cells AS (SELECT hotel_name, word, unnest([n_new, a - n_new, n_old, b - n_old]) AS n,
    unnest([a * (n_new + n_old) / (a + b), a * (a + b - n_new - n_old) / (a + b), b * (n_new + n_old) / (a + b), b * (a + b - n_new - n_old) / (a + b)]) AS e
  FROM counts JOIN totals USING (hotel_name) WHERE a > 0 AND b > 0)
, judged AS (SELECT hotel_name, word, 2 * sum(CASE WHEN n > 0 THEN n * ln(n / e) ELSE 0 END) AS surprise FROM cells GROUP BY hotel_name, word)
SELECT hotel_name, word, n_new, n_old, n_new / a AS share_new, n_old / b AS share_old, surprise
FROM judged JOIN counts USING (hotel_name, word) JOIN totals USING (hotel_name)
WHERE n_new / a > n_old / b AND surprise >= 6.63"""

PUBLISH_REVIEWS_PARTITIONED_SQL = (
    "SELECT *, " + _COUNTRY + " AS country, CAST(date_trunc('month', review_date) AS DATE) AS review_month FROM ("
    + parse_reviews_sql("hotel_reviews") + ")")

RECONCILE_DELIVERIES_SQL = """
WITH landed AS (
  SELECT file_name, min(landed_at) AS landed_at, CAST(sum(strlen(line) + 1) AS BIGINT) AS landed_bytes
  FROM review_feed GROUP BY file_name)
SELECT coalesce(d.file_name, l.file_name) AS file_name, delivery_id, landed_at, byte_size, landed_bytes,
  CASE WHEN l.file_name IS NULL THEN 'missing' WHEN d.file_name IS NULL THEN 'unannounced'
       WHEN byte_size IS NULL THEN 'unknown' WHEN landed_bytes < byte_size THEN 'truncated'
       WHEN landed_bytes > byte_size THEN 'oversized' ELSE 'complete' END AS status
FROM feed_deliveries d FULL JOIN landed l ON d.file_name = l.file_name"""
