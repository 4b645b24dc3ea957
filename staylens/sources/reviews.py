"""Review table: read the raw fields and type them.

The stored review table keeps every field as text, exactly as scraped. All
analytics work on the typed form that :func:`parse_reviews` produces; it is a
single projection, so Catalyst prunes the raw columns a query does not use and
the Parquet scan reads only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.expressions import date_or_null, decimal_or_null, int_or_null
from staylens.sources.schema import RAW_COLUMNS, RAW_SCHEMA, TYPED_COLUMNS


def read_raw_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The stored review table (Parquet, 17 text columns)."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """A review CSV file or folder with a header line, read with the declared
    17-column schema. Quoted fields may hold commas; ``""`` is a quote. Spaces
    around fields are kept, and an empty field is null."""
    return (spark.read
            .schema(RAW_SCHEMA)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path))


def tag_list(c: str | Column = "tags") -> Column:
    """Items between single quotes, each trimmed of spaces; '[]' gives []."""
    c = F.col(c) if isinstance(c, str) else c
    # The capture excludes the padding spaces, which trims each item without a
    # per-element lambda.
    return F.regexp_extract_all(c, F.lit("' *([^']*?) *'"), 1)


def typed_columns() -> list[Column]:
    """The typed review columns as expressions over the raw text columns."""
    return [
        F.col("hotel_address"),
        int_or_null("additional_number_of_scoring").alias("additional_number_of_scoring"),
        date_or_null("review_date").alias("review_date"),
        decimal_or_null("average_score").alias("average_score"),
        F.col("hotel_name"),
        F.col("reviewer_nationality"),
        F.coalesce(F.col("negative_review"), F.lit("")).alias("negative_review"),
        int_or_null("review_total_negative_word_counts").alias("negative_word_count"),
        int_or_null("total_number_of_reviews").alias("total_number_of_reviews"),
        F.coalesce(F.col("positive_review"), F.lit("")).alias("positive_review"),
        int_or_null("review_total_positive_word_counts").alias("positive_word_count"),
        int_or_null("total_number_of_reviews_reviewer_has_given").alias("reviewer_review_count"),
        decimal_or_null("reviewer_score").alias("reviewer_score"),
        tag_list("tags").alias("tags"),
        F.regexp_extract("tags", r"\[(.*)\]", 1).alias("tags_raw"),
        int_or_null(F.substring_index("days_since_review", " ", 1)).alias("days_since_review"),
        decimal_or_null("lat").alias("lat"),
        decimal_or_null("lng").alias("lng"),
    ]


def parse_reviews(raw: DataFrame) -> DataFrame:
    """Type the raw review fields, one typed row per stored row.

    Dates are ``M/d/yyyy`` (anything else is null); scores and coordinates are
    decimal text (``NA`` is null); counts are integer text; the review age is
    the integer before the first space; tags are the trimmed quoted items and
    ``tags_raw`` the text between the outer brackets. Null review texts become
    ''. Names, addresses and nationalities stay exactly as stored.
    """
    return raw.select(*typed_columns())


def load_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Typed reviews from a stored table. A folder written by
    :func:`store_typed_reviews` is read as is; a raw table is parsed on read."""
    df = spark.read.parquet(path)
    if set(TYPED_COLUMNS) <= set(df.columns):
        return df.select(*TYPED_COLUMNS)
    return parse_reviews(df.select(*RAW_COLUMNS))


def store_typed_reviews(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the typed review table once so that later jobs skip the parsing."""
    parse_reviews(raw).write.mode(mode).parquet(path)


# Reference SQL (DuckDB dialect) for parse_reviews over the stored table
# ``hotel_reviews``; other reference queries use it as their first CTE.
_PARSE_TEMPLATE = r"""
SELECT {keep}hotel_address,
  CASE WHEN regexp_full_match(additional_number_of_scoring, '-?[0-9]+')
       THEN TRY_CAST(additional_number_of_scoring AS INTEGER) END AS additional_number_of_scoring,
  CASE WHEN regexp_full_match(review_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(review_date, '%m/%d/%Y') AS DATE) END AS review_date,
  CASE WHEN regexp_full_match(average_score, '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(average_score AS DOUBLE) END AS average_score,
  hotel_name, reviewer_nationality,
  coalesce(negative_review, '') AS negative_review,
  CASE WHEN regexp_full_match(review_total_negative_word_counts, '-?[0-9]+')
       THEN TRY_CAST(review_total_negative_word_counts AS INTEGER) END AS negative_word_count,
  CASE WHEN regexp_full_match(total_number_of_reviews, '-?[0-9]+')
       THEN TRY_CAST(total_number_of_reviews AS INTEGER) END AS total_number_of_reviews,
  coalesce(positive_review, '') AS positive_review,
  CASE WHEN regexp_full_match(review_total_positive_word_counts, '-?[0-9]+')
       THEN TRY_CAST(review_total_positive_word_counts AS INTEGER) END AS positive_word_count,
  CASE WHEN regexp_full_match(total_number_of_reviews_reviewer_has_given, '-?[0-9]+')
       THEN TRY_CAST(total_number_of_reviews_reviewer_has_given AS INTEGER) END AS reviewer_review_count,
  CASE WHEN regexp_full_match(reviewer_score, '-?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(reviewer_score AS DOUBLE) END AS reviewer_score,
  list_transform(regexp_extract_all(tags, '''([^'']*)''', 1), lambda t: trim(t)) AS tags,
  regexp_extract(tags, '\[(.*)\]', 1) AS tags_raw,
  CASE WHEN regexp_full_match(split_part(days_since_review, ' ', 1), '-?[0-9]+')
       THEN TRY_CAST(split_part(days_since_review, ' ', 1) AS INTEGER) END AS days_since_review,
  CASE WHEN regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lat AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match(lng, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(lng AS DOUBLE) END AS lng
FROM {source}
"""


def parse_reviews_sql(source: str, keep: tuple[str, ...] = ()) -> str:
    """Reference SQL typing the raw review columns of ``source``."""
    return _PARSE_TEMPLATE.replace("{keep}", "".join(k + ", " for k in keep)).replace("{source}", source)


PARSE_REVIEWS_SQL = parse_reviews_sql("hotel_reviews")
