"""Streaming sentiment: scoring guest texts and updating corpus counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.expressions import exact_mean
from staylens.plans import sentiment as nb
from staylens.sources import corpus as corpus_src
from staylens.streaming.feed_stream import current_values, run_update_stream, utc_date

GUEST_TEXT_SCHEMA = T.StructType([
    T.StructField("text_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()), T.StructField("hotel_name", T.StringType()),
    T.StructField("text", T.StringType()),
])
CORPUS_LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()),
                                   T.StructField("line", T.StringType())])


def score_text_stream(spark: SparkSession, landing_dir: str, model_dir: str, out_dir: str,
                      checkpoint: str, max_files_per_trigger: int = 1, wait: bool = True):
    """Score guest texts arriving in ``landing_dir`` with the saved model,
    loaded once, appending to ``out_dir``. The file sink and checkpoint make
    each text's row appear exactly once across restarts."""
    model = nb.load_model(model_dir)
    texts = (spark.readStream.schema(GUEST_TEXT_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    scored = nb.classify_texts(model, texts)
    query = (scored.writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def _count_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    rows = corpus_src.read_labelled_corpus(batch)
    per_doc = (rows.select("line_no", "label_string", F.explode(nb.tokens("text")).alias("token"))
               .groupBy("line_no", "label_string", "token").agg(F.count(F.lit(1)).alias("_tf")))
    (per_doc.groupBy("label_string", "token")
     .agg(F.sum("_tf").alias("tf"), F.count(F.lit(1)).alias("df"))
     .write.mode("overwrite").parquet(os.path.join(state_dir, "terms", f"batch_id={batch_id}")))
    (rows.groupBy("label_string").agg(F.count(F.lit(1)).alias("n_docs"))
     .write.mode("overwrite").parquet(os.path.join(state_dir, "docs", f"batch_id={batch_id}")))


def corpus_count_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                        max_files_per_trigger: int = 1, wait: bool = True):
    """Keep naive Bayes term and document counts up to date as labelled lines
    land. Each batch's counts go to their own partition (replaced on replay)
    and are summed on read."""
    lines = (spark.readStream.schema(CORPUS_LINE_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    query = (lines.writeStream.foreachBatch(lambda df, i: _count_batch(df, i, state_dir))
             .option("checkpointLocation", os.path.join(state_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def corpus_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``label_string, token, tf, df, n_docs`` summed over all batches."""
    terms = (spark.read.parquet(os.path.join(state_dir, "terms")).groupBy("label_string", "token")
             .agg(F.sum("tf").alias("tf"), F.sum("df").alias("df")))
    docs = (spark.read.parquet(os.path.join(state_dir, "docs")).groupBy("label_string")
            .agg(F.sum("n_docs").alias("n_docs")))
    return terms.join(docs, "label_string").select("label_string", "token", "tf", "df", "n_docs")


def guest_mood_stream(spark: SparkSession, landing_dir: str, model_dir: str, state_dir: str,
                      max_files_per_trigger: int = 1, wait: bool = True):
    """Running counts of guest texts and of unhappy ones, per hotel and UTC day. The saved
    model scores each text within its row, so only counts are shuffled and kept."""
    texts = (spark.readStream.schema(GUEST_TEXT_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
             .where("hotel_name is not null and text is not null"))
    scored = nb.score_rows(nb.load_model(model_dir), texts.select("hotel_name", utc_date("received_at").alias("day"), "text"), "")
    agg = scored.groupBy("hotel_name", "day").agg(
        F.count(F.lit(1)).alias("n_texts"), F.count_if(F.col("sentiment") == "Negative").alias("n_negative"))
    return run_update_stream(spark, agg, state_dir, "guest_mood", wait)


def guest_mood(spark: SparkSession, state_dir: str, reviews: DataFrame) -> DataFrame:
    """``hotel_name, day, n_texts, n_negative, avg_score`` as of now, the last being the
    hotel's mean score over the stored ``reviews``, null if it has none."""
    scores = reviews.groupBy("hotel_name").agg(exact_mean("reviewer_score").alias("avg_score"))
    mood = current_values(spark, state_dir, "guest_mood", ["hotel_name", "day"])
    return mood.join(scores, "hotel_name", "left").select("hotel_name", "day", "n_texts", "n_negative", "avg_score")
