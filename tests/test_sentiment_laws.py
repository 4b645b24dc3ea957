"""Laws for the sentiment jobs whose exact output is open: sampling,
splitting, held-out accuracy, saved models and LIBSVM round trips."""

import math
import os

import pytest
from pyspark.sql import functions as F

from staylens.plans import sentiment as nb
from staylens.plans import sentiment_jobs as sj
from staylens.sources import corpus as corpus_src
from staylens.sources import libsvm as libsvm_src


@pytest.fixture(scope="module")
def corpus(spark, sf_dir):
    return corpus_src.read_labelled_corpus(spark.read.parquet(os.path.join(sf_dir, "labelled_texts.parquet")))


def test_sample_is_repeatable_and_partition_independent(corpus):
    a = {r.line_no for r in nb.sample_corpus(corpus, 300, seed=7).collect()}
    b = {r.line_no for r in nb.sample_corpus(corpus.repartition(5), 300, seed=7).collect()}
    c = {r.line_no for r in nb.sample_corpus(corpus, 300, seed=8).collect()}
    assert len(a) == 300 and a == b and a != c
    assert nb.sample_corpus(corpus, 10**9).count() == corpus.count()
    assert nb.sample_corpus(corpus, None).count() == corpus.count()


def test_sample_keeps_row_values(corpus):
    s = nb.sample_corpus(corpus, 50, seed=3)
    assert s.join(corpus, ["line_no", "label_string", "text"]).count() == 50


def test_split_share_and_independence(corpus):
    n = corpus.count()
    split = nb.split_train_test(corpus)
    n_train = split.where("split = 'train'").count()
    assert abs(n_train - 0.7 * n) <= 4 * math.sqrt(0.21 * n)
    again = nb.split_train_test(corpus.repartition(7))
    assert split.select("line_no", "split").exceptAll(again.select("line_no", "split")).count() == 0


def test_evaluate_laws(spark, sf_dir):
    r = sj.evaluate_sentiment(spark, sf_dir).collect()[0]
    assert 0 < r.n_correct <= r.n_test
    assert r.accuracy == pytest.approx(r.n_correct / r.n_test)
    r2 = sj.evaluate_sentiment(spark, sf_dir, vocabulary_from="train").collect()[0]
    assert r2.n_test == r.n_test


def test_train_save_reload_predicts_identically(spark, sf_dir, tmp_out):
    model_dir = os.path.join(tmp_out, "model")
    feats = os.path.join(tmp_out, "features")
    rep = sj.train_sentiment_model(spark, sf_dir, model_dir=model_dir, libsvm_dir=feats).collect()[0]
    n = corpus_src.read_labelled_corpus(spark.read.parquet(os.path.join(sf_dir, "labelled_texts.parquet"))).count()
    assert rep.n_train + rep.n_test == min(n, 100000)
    assert rep.accuracy == pytest.approx(rep.n_correct / rep.n_test)
    assert libsvm_src.read_libsvm(spark, feats, None).count() == min(n, 100000)
    first = sj.classify_texts(spark, sf_dir, model_dir=model_dir)
    second = nb.classify_texts(nb.load_model(model_dir), spark.read.parquet(os.path.join(sf_dir, "guest_texts.parquet")))
    assert first.exceptAll(second).count() == 0
    rows = first.collect()
    texts = spark.read.parquet(os.path.join(sf_dir, "guest_texts.parquet")).where("text IS NOT NULL").count()
    assert len(rows) == texts
    for r in rows:
        assert 0 <= r.p_positive <= 1 and abs(r.p_positive + r.p_negative - 1) < 1e-9
        assert r.sentiment == ("Positive" if r.p_positive > r.p_negative else "Negative") or r.p_positive == r.p_negative


def test_pipeline_and_relational_models_agree(spark, sf_dir, tmp_out):
    """The saved pipeline fitted on the whole corpus scores guest texts like the
    relational model does."""
    c = corpus_src.read_labelled_corpus(spark.read.parquet(os.path.join(sf_dir, "labelled_texts.parquet")))
    model, featured, _ = nb.train_pipeline(c, train=1.0)
    featured.unpersist()
    texts = spark.read.parquet(os.path.join(sf_dir, "guest_texts.parquet"))
    a = nb.classify_texts(model, texts).select("text_id", "p_positive")
    b = sj.predict_sentiment(spark, sf_dir).select("text_id", F.col("p_positive").alias("q"))
    worst = a.join(b, "text_id").select(F.max(F.abs(F.col("p_positive") - F.col("q")))).collect()[0][0]
    assert worst < 1e-9


def test_export_libsvm_round_trip(spark, sf_dir, tmp_out):
    lines = sj.export_libsvm_features(spark, sf_dir, out=os.path.join(tmp_out, "svm"),
                                      index_map=os.path.join(tmp_out, "map"))
    back = libsvm_src.read_libsvm_features(lines)
    index = spark.read.parquet(os.path.join(tmp_out, "map"))
    as_terms = back.join(index, F.col("feature_index") + 1 == F.col("index")).select(
        "line_no", "term", F.col("value").cast("long").alias("count"))
    expected = sj.term_count_vectors(spark, sf_dir)
    assert as_terms.exceptAll(expected).count() == 0
    assert expected.exceptAll(as_terms).count() == 0
    assert lines.count() == sj.read_labelled_corpus(spark, sf_dir).count()


def test_libsvm_parser_rejects_bad_lines(spark):
    # Made-up feature lines for the test, covering each way a line can break.
    rows = [(1, "1.0 1:2.0 3:1.0"), (2, "0.0 3:1.0 2:1.0"), (3, "0.0 0:1.0"), (4, ""),
            (5, "0.0 4:1.0 "), (6, "x 1:1"), (7, "1.0"), (8, "0.0 1:1.0  2:1.0"), (9, "0.0 13385:1")]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    got = {(r.line_no, r.feature_index, r.value) for r in libsvm_src.read_libsvm_features(lines).collect()}
    assert got == {(1, 0, 2.0), (1, 2, 1.0), (5, 3, 1.0)}
    bad = {r.line_no: r.reason for r in libsvm_src.quarantined_libsvm_lines(lines).collect()}
    assert set(bad) == {2, 3, 6, 8, 9}


def test_tune_smoothing_picks_one(spark, sf_dir):
    rows = sj.tune_smoothing(spark, sf_dir, grid=(0.5, 1.0), folds=2).collect()
    assert len(rows) == 2 and sum(r.chosen for r in rows) == 1
    assert all(0 <= r.mean_accuracy <= 1 for r in rows)


def test_tune_smoothing_matches_cross_validator(spark, sf_dir):
    grid = (0.1, 1.0, 5.0)
    a = sj.tune_smoothing(spark, sf_dir, grid=grid, folds=3).collect()
    b = sj.tune_smoothing_with_pipeline(spark, sf_dir, grid=grid, folds=3).collect()
    for x, y in zip(a, b):
        assert x.smoothing == y.smoothing
        assert x.mean_accuracy == pytest.approx(y.mean_accuracy, abs=1e-12)
        assert x.chosen == y.chosen


def test_relational_evaluation_equals_pipeline(spark, sf_dir, corpus):
    """Same split, vocabulary fitted on all rows: both models judge the same
    held-out rows the same way."""
    mine = sj.evaluate_sentiment(spark, sf_dir).collect()[0]
    _, featured, report = nb.train_pipeline(corpus)
    theirs = report.collect()[0]
    featured.unpersist()
    assert (mine.n_test, mine.n_correct) == (theirs.n_test, theirs.n_correct)
