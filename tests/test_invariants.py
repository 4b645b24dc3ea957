"""Invariants: results do not depend on partitioning, related reports agree,
and a stored typed table reads back as parsed."""

import os

import pytest

from staylens.operators import scores, tags, text
from staylens.plans import sentiment as nb
from staylens.plans.tables import reviews
from staylens.sources.reviews import load_reviews, parse_reviews, store_typed_reviews


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("report", [
    lambda r: text.negative_word_counts(r),
    lambda r: scores.score_by_nationality(r, 20),
    lambda r: scores.score_moving_average(r),
    lambda r: tags.best_hotels_per_tag(r),
    lambda r: text.top_complaints_per_hotel(r, 3),
])
def test_results_survive_repartition(spark, sf_dir, report):
    r = reviews(spark, sf_dir)
    assert _same(report(r), report(r.repartition(7, "review_date")))


def test_stored_typed_table_reads_back(spark, sf_dir, tmp_out):
    raw = spark.read.parquet(os.path.join(sf_dir, "hotel_reviews.parquet"))
    path = os.path.join(tmp_out, "typed")
    store_typed_reviews(raw, path)
    assert _same(load_reviews(spark, path), parse_reviews(raw))


def test_train_only_vocabulary_option(spark, sf_dir):
    from staylens.sources.corpus import read_labelled_corpus
    c = read_labelled_corpus(spark.read.parquet(os.path.join(sf_dir, "labelled_texts.parquet")))
    _, featured, report = nb.train_pipeline(c, vocabulary_from="train")
    r = report.collect()[0]
    assert r.n_train + r.n_test == c.count() and 0 <= r.accuracy <= 1
    featured.unpersist()
