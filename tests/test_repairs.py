"""Edge rows that once gave wrong results. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from staylens.functions.expressions import exact_mean
from staylens.operators.tags import stay_length_scores
from staylens.plans import feed_jobs, sentiment_jobs
from staylens.plans import sentiment as nb
from staylens.plans.tables import raw_reviews, table
from staylens.sources import corpus, libsvm
from staylens.streaming import feed_stream


def test_equal_means_are_equal_and_huge_values_do_not_stop_a_report(spark):
    rows = [("a", 2.5)] * 19 + [("a", 2.6)] + [("b", 2.5)] * 57 + [("b", 2.6)] * 3 + [("c", 1e30), ("c", 2.0), ("d", None)]
    got = dict(spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_mean("v")).collect())
    assert got["a"] == got["b"] == 2.505 and got["c"] is None and got["d"] is None


def test_libsvm_index_beyond_an_integer_is_rejected(spark):
    lines = spark.createDataFrame([(1, "0.0 1:2 99999999999:1"), (2, "1.0 3:1")], "line_no long, line string")
    assert [r.line_no for r in libsvm.read_libsvm_features(lines).collect()] == [2]
    assert [r.line_no for r in libsvm.quarantined_libsvm_lines(lines).collect()] == [1]


def test_stay_of_no_nights_does_not_hide_a_later_stay(spark):
    rows = spark.createDataFrame([(["Stayed 0 nights", "Stayed 3 nights"], 8.0)], "tags array<string>, reviewer_score double")
    assert [r.nights for r in stay_length_scores(rows).collect()] == [3]


def test_corpus_file_keeps_only_known_labels(spark, tmp_out):
    path = f"{tmp_out}/corpus"
    spark.createDataFrame([("Positive , fine",), ("nonsense , text",)], "value string").write.text(path)
    assert [r.label_string for r in corpus.read_corpus_csv(spark, path).collect()] == ["Positive"]


def test_punctuation_can_be_replaced(spark):
    assert spark.range(1).select(nb.strip_punctuation(F.lit("a,b!"), " ")).first()[0] == "a b "


def test_merge_into_an_existing_store(spark, sf_dir, tmp_out):
    raw, feed = raw_reviews(spark, sf_dir), table(spark, sf_dir, "review_feed")
    plain, store = f"{tmp_out}/plain", f"{tmp_out}/store"
    raw.write.parquet(plain)
    merged = feed_jobs.merge_feed_into_store(spark, plain, feed, "b1")
    assert merged > 0 and feed_jobs.merge_feed_into_store(spark, plain, feed, "b1") == 0
    assert spark.read.parquet(plain).count() == raw.count() + merged
    raw.withColumn("batch", F.lit(20250301)).write.partitionBy("batch").parquet(store)
    added = feed_jobs.merge_feed_into_store(spark, store, feed, "b1")
    assert added > 0 and feed_jobs.merge_feed_into_store(spark, store, feed, "b1") == added
    assert feed_jobs.merge_feed_into_store(spark, store, feed, "b2") == 0
    assert spark.read.parquet(store).count() == raw.count() + added


def test_unreadable_history_fails_and_missing_history_is_empty(spark, tmp_out):
    args = ("reviews", 5, "_digest binary", ["_digest"])
    assert feed_stream._earlier(spark, tmp_out, *args).count() == 0
    spark.createDataFrame([("not parquet",)], "value string").write.text(f"{tmp_out}/reviews/batch_id=1")
    with pytest.raises(Exception):
        feed_stream._earlier(spark, tmp_out, *args).count()


def test_exported_lines_come_with_their_terms(spark, sf_dir, tmp_out):
    sentiment_jobs.export_libsvm_features(spark, sf_dir, out=f"{tmp_out}/lines")
    sentiment_jobs.export_libsvm_features(spark, sf_dir, index_map=f"{tmp_out}/terms")
    beside, alone = (spark.read.parquet(f"{tmp_out}/{name}") for name in ("lines-terms", "terms"))
    assert beside.count() > 0 and sorted(beside.collect()) == sorted(alone.collect())
