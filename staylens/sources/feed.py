"""Landed review files: raw CSV lines with their file name and landing time.

Each file's lines in ``line_no`` order form one CSV file that starts with the
fixed 17-name header. A record is one line: fields split at commas, a field
starting with a double quote runs to its closing quote with ``""`` read as a
quote, and an empty field is null. A line is a *header* (equal to the header
line, wherever it appears), *blank*, *malformed* (an open quote, or not
exactly 17 fields) or *good*. The schema is declared, never inferred.

A good line is a *redelivery* when the same text arrived in a file that landed
earlier, or earlier in the same file. The first copies are found with partial
aggregations (see :func:`first_copies`), never by gathering a line's copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.sources.reviews import typed_columns
from staylens.sources.schema import CSV_HEADER, RAW_COLUMNS

# A quoted field in unrolled form with possessive loops: the same strings as
# "(?:[^"]|"")*" but without one level of regex recursion per character, which
# would overflow the stack on long review texts.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
RECORD = rf"^(?:{_FIELD})(?:,(?:{_FIELD})){{16}}$"
_ONE_FIELD = rf",({_FIELD})"
# Whole fields, then one that starts with a quote and never closes.
OPEN_QUOTE = rf'^(?:(?:{_FIELD}),)*+"[^"]*+(?:""[^"]*+)*+$'


def _unquote_or_null(c: Column) -> Column:
    inner = F.substring(c, F.lit(2), F.length(c) - F.lit(2))
    return (F.when(F.length(c) == 0, F.lit(None).cast("string"))
            .when(c.startswith('"'), F.regexp_replace(inner, '""', '"'))
            .otherwise(c))


def classify_lines(feed: DataFrame) -> DataFrame:
    """Add ``kind`` (header, blank, malformed, good) and, for good lines,
    ``fields``: the 17 raw values with quotes removed and empty as null."""
    line = F.col("line")
    kind = (F.when(line == F.lit(CSV_HEADER), F.lit("header"))
            .when(F.trim(line) == "", F.lit("blank"))
            .when(line.rlike(RECORD), F.lit("good"))
            .otherwise(F.lit("malformed")))
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_ONE_FIELD), 1),
                         _unquote_or_null)
    return (feed.withColumn("kind", kind)
            .withColumn("fields", F.when(F.col("kind") == "good", fields)))


def raw_fields(classified: DataFrame, keep: list[str]) -> DataFrame:
    """Good lines as the 17 raw text columns, plus ``keep``."""
    good = classified.where(F.col("kind") == "good")
    return good.select(*keep, *[F.col("fields")[i].alias(c) for i, c in enumerate(RAW_COLUMNS)])


def first_copies(classified: DataFrame) -> DataFrame:
    """``file_name, line_no`` of every good line that is not a redelivery.

    Copies are collapsed before any exchange: first per (line, file) the
    smallest line number, then per line the earliest landing. Both are partial
    aggregations, so a line repeated any number of times shrinks to one row
    per file before it is shuffled, and no task gathers its copies.
    """
    good = classified.where(F.col("kind") == "good")
    per_file = good.groupBy("line", "file_name").agg(F.min("line_no").alias("line_no"),
                                                     F.min("landed_at").alias("_t"))
    per_line = per_file.groupBy("line").agg(F.min("_t").alias("_first"))
    return (per_file.join(per_line, "line").where(F.col("_t") == F.col("_first"))
            .select("file_name", "line_no"))


def mark_redeliveries(classified: DataFrame) -> DataFrame:
    """Add ``redelivered`` to good lines (null for other lines): true when the
    same text landed in an earlier file, or at a smaller ``line_no`` of the
    same file. The first copies meet the lines on the unique
    ``(file_name, line_no)``."""
    firsts = first_copies(classified).withColumn("_first_copy", F.lit(True))
    return (classified.join(firsts, ["file_name", "line_no"], "left")
            .withColumn("redelivered", F.when(F.col("kind") == "good",
                                              F.col("_first_copy").isNull()))
            .drop("_first_copy"))


def typed_feed_rows(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Type raw review columns by the review-table rules, keeping ``keep``."""
    return raw.select(*keep, *typed_columns())


def load_review_csv(feed: DataFrame) -> DataFrame:
    """Good lines of landed files, typed: ``file_name, line_no`` and the typed
    review columns. Redelivered copies each give a row."""
    return typed_feed_rows(raw_fields(classify_lines(feed), ["file_name", "line_no"]),
                           ["file_name", "line_no"])


def quarantined_lines(feed: DataFrame) -> DataFrame:
    """Malformed lines with ``file_name, line_no, reason`` (and the line)."""
    c = classify_lines(feed).where(F.col("kind") == "malformed")
    open_quote = F.col("line").rlike(r'^(?:[^"]*"[^"]*")*[^"]*"[^"]*$')
    return c.select("file_name", "line_no", "line",
                    F.when(open_quote, F.lit("open quote"))
                    .otherwise(F.lit("not 17 fields")).alias("reason"))


def quarantine_reason() -> Column:
    """Why a classified line gives no review: ``blank``, ``header``, ``open_quote`` or
    ``field_count``; null for a good line."""
    return (F.when(F.col("kind").isin("blank", "header"), F.col("kind"))
            .when(F.col("kind") == "malformed", F.when(F.col("line").rlike(OPEN_QUOTE), "open_quote").otherwise("field_count")))


def ingest_feed(feed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed good lines with redeliveries dropped, as one batch."""
    classified = classify_lines(feed)
    kept = classified.join(first_copies(classified), ["file_name", "line_no"], "left_semi")
    return typed_feed_rows(raw_fields(kept, list(keep)), list(keep))


def feed_file_audit(feed: DataFrame) -> DataFrame:
    """Per landed file: header, blank, malformed, good and redelivered line
    counts. Redeliveries are good lines minus first copies, counted per file,
    so no row-level join is needed."""
    classified = classify_lines(feed)
    k = F.col("kind")
    counts = classified.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(k == "header").alias("n_header"),
        F.count_if(k == "blank").alias("n_blank"),
        F.count_if(k == "malformed").alias("n_malformed"),
        F.count_if(k == "good").alias("n_good"))
    firsts = first_copies(classified).groupBy("file_name").agg(F.count(F.lit(1)).alias("_n_first"))
    return (counts.join(firsts, "file_name", "left")
            .select("file_name", "landed_at", "n_lines", "n_header", "n_blank", "n_malformed", "n_good",
                    (F.col("n_good") - F.coalesce("_n_first", F.lit(0))).alias("n_redelivered")))
