"""Table-level jobs over ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``. Each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    decontaminate, language, lines, main_text, near_duplicates, nearest, passages, periodic, prefix_trie, quality, token_counts, tokens,
)
from staylens.operators.joins import broadcast_if_small
from staylens.plans.tables import table
from staylens.session import materialize


def id_remainder(column: str, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``: a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted on labelled documents other
    than the fifth that is held out."""
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    model = quality.train_quality_model(documents, labels)
    return quality.score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 %, and the one to keep."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), percent=85)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found."""
    return decontaminate.find_contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return (main_text.extract_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
            .withColumn("n_chars", F.length("text").cast("long")))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on documents other than the
    quarter that is held out."""
    documents = table(spark, tables_dir, "documents")
    model = language.train_language_model(documents.where(id_remainder("doc_id", 4) != 2))
    return language.predict_language(documents, model).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the bytes of any 200-byte string that stands anywhere else too,
    as counts and the digest of what is left."""
    kept = passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as a count and digests.
    ``tokenizer_dir`` holds the rank file and defaults to the variable TOKENIZER_DIR."""
    ranks = tokens.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = tokens.decode(tokens.encode(table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("tokens", " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that are 80 % similar to an earlier line of any document."""
    return lines.remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and in tokens of the piece model, and whether it is
    over ``limit`` tokens. ``tokenizer_dir`` holds the model file and defaults to the
    variable TOKENIZER_DIR."""
    pieces = token_counts.read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sized = table(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return token_counts.count_tokens(sized, pieces).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def report_runs(documents: DataFrame) -> DataFrame:
    """For each document the number of periodic runs, the longest of them (the first such,
    then the one of the smallest period), and digests of all runs and of the text that is
    left when each run keeps only its first period."""
    found = periodic.collapse_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def report_prefixes(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations, with a digest of the ids of those that end at each
    node. ``also`` may hold ids of conversations without any turn."""
    trie = prefix_trie.prefix_trie(turns, also)
    nodes = materialize(trie.nodes)
    several = broadcast_if_small(nodes.where("n_endings > 1").select("ending_id"))
    digests = materialize(prefix_trie.digest_endings(trie.endings.join(several, "ending_id", "left_semi")))
    alone = F.sha2(F.coalesce(F.col("ending_id").cast("string"), F.lit("")).cast("binary"), 256)
    return nodes.join(broadcast_if_small(digests), "ending_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ids_sha256", alone).alias("ends_sha256"))
