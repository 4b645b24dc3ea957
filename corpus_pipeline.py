"""Turns raw documents into tokens for training, in five stages.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before kept
and ``sf_dir`` the folder with the other tables. All but the last return documents
with their columns. ``run`` writes each stage's result as Parquet to the shared
checkpoint folder and reads it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import decontaminate, lines, near_duplicates, quality, tokens
from staylens.operators.joins import broadcast_if_small
from staylens.plans.tables import table
from staylens.session import checkpoint_dir, materialize


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored number of its own for each row, as ids can repeat or be missing."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()))


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """``numbered`` without the rows whose number is listed, and without the numbers."""
    return numbered.join(broadcast_if_small(materialize(rows.distinct())), "_row", "left_anti").drop("_row")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores below 0.3."""
    model = quality.train_quality_model(docs, table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where("score >= 0.3").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that are near copies of an earlier line, and counts characters anew. Rows
    go by id and then by their place in the table, so ids may repeat or be missing."""
    rows = _numbered(docs).withColumn("_place", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = lines.remove_repeated_lines(rows, "_place")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: the one with the smallest id, or
    any if none has an id."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows, "_row").select("_row", "component_id")
    placed = materialize(rows.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("place")).join(groups, "_row"))
    first = materialize(placed.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"))
    return _without(rows, placed.join(broadcast_if_small(first), "component_id").where(F.col("_row") != F.col("first._row")).select("_row"))


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = _numbered(docs)
    return _without(rows, decontaminate.find_contained_items(rows, table(spark, sf_dir, "benchmark"), "_row").select("_row"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the digest of the text that they decode to."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # Storing the tokens between the two steps keeps one Python worker per task, not two.
    decoded = tokens.decode(materialize(tokens.encode(docs, ranks)), ranks)
    return decoded.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_leaked_tests),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each run writes to a new folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
