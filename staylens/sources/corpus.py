"""The labelled text corpus: headerless ``label , text`` lines.

A line is split at commas, where a field that starts with a double quote runs
to its closing quote (``""`` is a quote inside it); fields after the second
are dropped. The label is the first field trimmed of spaces and must be
exactly ``Negative`` or ``Positive``; the text is the second field as is,
leading space kept. Lines failing that are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LABELS = ["Negative", "Positive"]

# Quoted field in unrolled, possessive form (no regex recursion per character).
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
_TWO_FIELDS = rf"^({_FIELD}),({_FIELD})(?:,|$)"


def unquote(c: Column) -> Column:
    """A field as parsed by the line pattern: a quoted one (it then starts and
    ends with a quote) without its quotes and with ``""`` read as ``"``."""
    inner = F.substring(c, F.lit(2), F.length(c) - F.lit(2))
    return F.when(c.startswith('"') & (F.length(c) >= 2),
                  F.regexp_replace(inner, '""', '"')).otherwise(c)


def parse_corpus_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_no, line`` rows into ``line_no, line, label_string, text,
    reason``; ``reason`` is null for a good line."""
    has_two = F.col("line").rlike(_TWO_FIELDS)
    label = F.trim(unquote(F.regexp_extract("line", _TWO_FIELDS, 1)))
    text = unquote(F.regexp_extract("line", _TWO_FIELDS, 2))
    reason = (F.when(~has_two, F.lit("no text field"))
              .when(~label.isin(LABELS), F.lit("missing or unknown label")))
    return lines.select("line_no", "line",
                        F.when(has_two, label).alias("label_string"),
                        F.when(has_two, text).alias("text"),
                        reason.alias("reason"))


def read_labelled_corpus(lines: DataFrame) -> DataFrame:
    """Good corpus rows: ``line_no, label_string, text``; repeated lines stay."""
    return (parse_corpus_lines(lines).where(F.col("reason").isNull())
            .select("line_no", "label_string", "text"))


def quarantined_corpus_lines(lines: DataFrame) -> DataFrame:
    """Lines without a valid label, with the raw line and the reason."""
    return (parse_corpus_lines(lines).where(F.col("reason").isNotNull())
            .select("line_no", "line", "reason"))


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``label , text`` CSV file or folder, schema declared; the
    label is trimmed, the text keeps its spaces. Lines with another label than
    Positive or Negative are left out."""
    df = (spark.read.schema("label_string string, text string")
          .option("header", False).option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.select(F.trim("label_string").alias("label_string"),
                     F.coalesce(F.col("text"), F.lit("")).alias("text")).where(F.col("label_string").isin("Positive", "Negative"))


def write_corpus_lines(corpus: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``label , text`` lines, one per corpus row, headerless."""
    (corpus.select(F.concat_ws(" , ", "label_string", F.coalesce("text", F.lit(""))).alias("value"))
     .write.mode(mode).text(path))


# Reference SQL (DuckDB) for the good rows of the corpus lines.
READ_LABELLED_CORPUS_SQL = r"""
WITH p AS (
  SELECT line_no,
    regexp_extract(line, '^("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|)(?:,|$)', 1) AS f1,
    regexp_extract(line, '^("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|)(?:,|$)', 2) AS f2,
    regexp_matches(line, '^("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|)(?:,|$)') AS ok
  FROM labelled_texts)
SELECT line_no, trim(label) AS label_string, text FROM (
  SELECT line_no, ok,
    CASE WHEN starts_with(f1, '"') THEN replace(substring(f1, 2, length(f1) - 2), '""', '"') ELSE f1 END AS label,
    CASE WHEN starts_with(f2, '"') THEN replace(substring(f2, 2, length(f2) - 2), '""', '"') ELSE f2 END AS text
  FROM p)
WHERE ok AND trim(label) IN ('Negative', 'Positive')
"""
