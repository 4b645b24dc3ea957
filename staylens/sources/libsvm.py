"""LIBSVM feature lines: ``label index:value index:value ...``.

Indices are 1-based and strictly ascending. Parsing happens on the DataFrame
with array functions, so a malformed line is rejected (and quarantined with a
reason) instead of failing the job as Spark's own LIBSVM reader would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FEATURES = 13384

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PAIR = r"^([0-9]+):([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"


def parse_libsvm_lines(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per non-blank line: ``line_no, label, indices, values, reason``
    with 0-based ``indices``; ``reason`` is null for a valid line."""
    body = F.regexp_replace("line", r" +$", "")
    tokens = F.split(body, " ", -1)
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    idx = F.transform(pairs, lambda p: F.regexp_extract(p, _PAIR, 1).try_cast("int"))
    val = F.transform(pairs, lambda p: F.regexp_extract(p, _PAIR, 2).try_cast("double"))
    label_ok = F.get(tokens, 0).rlike(_NUMBER)
    pairs_ok = F.forall(pairs, lambda p: p.rlike(_PAIR))
    in_range = F.forall(idx, lambda i: F.coalesce((i >= 1) & (i <= num_features), F.lit(False)))
    ascending = F.forall(
        F.zip_with(F.slice(idx, 2, F.greatest(F.size(idx) - 1, F.lit(0))), idx, lambda a, b: a > b),
        lambda ok: ok)
    reason = (F.when(~label_ok, F.lit("label is not a number"))
              .when(~pairs_ok, F.lit("pair is not index:value"))
              .when(~in_range, F.lit("index out of range"))
              .when(~ascending, F.lit("indices not ascending")))
    return (lines.where(F.length(body) > 0)
            .select("line_no",
                    F.get(tokens, 0).try_cast("double").alias("label"),
                    F.transform(idx, lambda i: i - 1).alias("indices"),
                    val.alias("values"),
                    reason.alias("reason")))


def read_libsvm_features(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Valid lines as one row per pair: ``line_no, label, feature_index, value``
    with 0-based ``feature_index``. A valid line without pairs gives no row."""
    valid = parse_libsvm_lines(lines, num_features).where(F.col("reason").isNull())
    return valid.select("line_no", "label",
                        F.inline(F.arrays_zip(F.col("indices").alias("feature_index"),
                                              F.col("values").alias("value"))))


def quarantined_libsvm_lines(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    bad = parse_libsvm_lines(lines, num_features).where(F.col("reason").isNotNull())
    return bad.join(lines, "line_no").select("line_no", "line", "reason")


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = NUM_FEATURES) -> DataFrame:
    """A LIBSVM text file or folder as ``label, features`` (sparse vectors)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def write_libsvm(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``label, features`` rows as LIBSVM text with 1-based indices."""
    df.select("label", "features").write.mode(mode).format("libsvm").save(path)


# Reference SQL (DuckDB) for the pairs of the valid lines.
READ_LIBSVM_FEATURES_SQL = r"""
WITH t AS (
  SELECT line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS tok
  FROM libsvm_lines WHERE length(regexp_replace(line, ' +$', '')) > 0),
p AS (
  SELECT line_no, tok[1] AS lab, tok[2:] AS pairs,
    list_transform(tok[2:], lambda x: TRY_CAST(regexp_extract(x, '^([0-9]+):', 1) AS INTEGER)) AS idx
  FROM t),
v AS (
  SELECT * FROM p
  WHERE regexp_full_match(lab, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND list_bool_and(list_transform(pairs, lambda x: regexp_full_match(x, '[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) || [true])
    AND list_bool_and(list_transform(idx, lambda i: i BETWEEN 1 AND 13384) || [true])
    AND list_bool_and(list_transform(range(2, len(idx) + 1), lambda k: idx[k] > idx[k - 1]) || [true]))
SELECT line_no, label, CAST(idx[k] - 1 AS INTEGER) AS feature_index,
  CAST(split_part(pairs[k], ':', 2) AS DOUBLE) AS value
FROM (SELECT line_no, CAST(lab AS DOUBLE) AS label, idx, pairs, unnest(range(1, len(pairs) + 1)) AS k FROM v)
"""
