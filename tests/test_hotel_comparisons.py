"""Adjusted scores, similar hotels, the refreshed monthly report, and models without labelled
rows. Rows that are not read from tables are made up for the tests."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.functions.expressions import exact_sum, mean_of_sums
from staylens.operators import adjusted, refresh, scores, similar
from staylens.plans import feed_jobs as fj
from staylens.plans import review_reports as rr
from staylens.plans import sentiment_jobs as sj
from staylens.plans.tables import reviews
from tests.compare import duck, rows_equal

REVIEW = "hotel_name string, reviewer_nationality string, reviewer_score double"


def least_squares(rows):
    """Adjusted score of each hotel from one dense system of all scores."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    hotels, nations = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    system = np.zeros((len(rows), len(hotels) + len(nations)))
    for i, (hotel, nation, _) in enumerate(rows):
        system[i, hotels.index(hotel)] = system[i, len(hotels) + nations.index(nation)] = 1
    effects = np.linalg.lstsq(system, np.array([r[2] for r in rows]), rcond=None)[0]
    group = {x: x for x in [*hotels, *((n,) for n in nations)]}

    def root(x):
        return x if group[x] == x else root(group[x])

    for hotel, nation, _ in rows:
        group[root(hotel)] = root((nation,))
    shift = {g: np.mean([effects[len(hotels) + nations.index(n)] for h, n, _ in rows if root(h) == g]) for g in {root(h) for h in hotels}}
    return {hotel: effects[i] + shift[root(hotel)] for i, hotel in enumerate(hotels)}


def test_adjusted_scores_are_the_least_squares_solution(spark, sf_dir):
    rng = random.Random(2)
    rows = [(f"h{rng.randrange(12)}", rng.choice(" abcdefg"), rng.randint(25, 100) / 10) for _ in range(300)]
    rows += [("far", "x", 9.0), ("far", "x", 8.0), ("far", "y", 3.0), ("further", "y", 4.0), ("alone", "z", 5.5), ("none", None, 1.0), ("none", "a", None)]
    stored = [tuple(r) for r in reviews(spark, sf_dir).select("hotel_name", "reviewer_nationality", "reviewer_score").collect()]
    for sample in (rows, stored):
        expected = least_squares(sample)
        got = {r.hotel_name: r for r in adjusted.adjusted_hotel_scores(spark.createDataFrame(sample, REVIEW)).collect()}
        assert got.keys() == expected.keys()
        assert all(abs(got[h].adjusted_score - expected[h]) < 1e-9 for h in expected)
        values = [s for h, n, s in sample if h == sample[0][0] and n is not None and s is not None]
        assert got[sample[0][0]].n_reviews == len(values) and abs(got[sample[0][0]].avg_score - np.mean(values)) < 1e-9
    assert adjusted.adjusted_hotel_scores(spark.createDataFrame([], REVIEW)).count() == 0


@pytest.mark.parametrize("block", [1_024, 7])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_hotels_match_sql(spark, monkeypatch, scale, block):
    monkeypatch.setattr(similar, "BLOCK_HOTELS", block)
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ok, why = rows_equal([tuple(r) for r in rr.similar_hotels(spark, tables).collect()], duck(tables).sql(rr.SIMILAR_HOTELS_SQL).fetchall())
    assert ok, why


def test_hotels_without_common_words_are_not_similar(spark):
    rows = [("a", "dirty room", None), ("b", "dirty bath", ""), ("c", None, "dirty lift"), ("d", "", None)]
    table = spark.createDataFrame(rows, "hotel_name string, negative_review string, positive_review string")
    assert {(r.hotel_name, r.similar_hotel) for r in similar.similar_hotels(table).collect()} == {("a", "b"), ("b", "a")}
    assert similar.similar_hotels(table.where("false")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changed_months_match_sql(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = [tuple(r) for r in fj.refresh_monthly_scores(spark, tables).collect()]
    ok, why = rows_equal(got, duck(tables).sql(fj.REFRESH_MONTHLY_SCORES_SQL).fetchall())
    assert ok and got, why


def test_refresh_updates_store_and_report_once(spark, sf_dir, tmp_out):
    store, report = f"{tmp_out}/reviews", f"{tmp_out}/report"
    spark.read.parquet(f"{sf_dir}/hotel_reviews.parquet").write.parquet(store)
    first = fj.refresh_monthly_scores(spark, sf_dir, store, report)
    assert first.count() > 0
    stored = spark.read.parquet(store)
    assert stored.distinct().count() == fj.merge_review_feed(spark, sf_dir).count()
    assert fj.refresh_monthly_scores(spark, sf_dir, store, report).count() == 0
    assert spark.read.parquet(store).count() == stored.count()
    months = refresh.read_monthly_report(spark, report)
    whole = refresh.all_months(stored)
    assert months.count() == whole.count() and months.exceptAll(whole.select(months.columns)).count() == 0


def test_sums_of_values_that_do_not_fit_are_null(spark):
    table = spark.createDataFrame([("a", 1, 1e17), ("a", 1, 8.0), ("a", 2, 4.0), ("b", 1, 8.1)], "hotel_name string, day int, reviewer_score double")
    parts = table.groupBy("hotel_name", "day").agg(exact_sum("reviewer_score").alias("total"), F.count("*").alias("n"))
    assert dict(parts.groupBy("hotel_name").agg(mean_of_sums("total", "n")).collect()) == {"a": None, "b": 8.1}
    dated = table.withColumn("review_date", F.date_add(F.lit("2025-01-01"), "day"))
    assert {(r.hotel_name, r.avg_window) for r in scores.score_moving_average(dated).collect()} == {("a", None), ("b", 8.1)}


def test_models_without_labelled_rows(spark, sf_dir, tmp_out):
    for name in ("labelled_texts", "libsvm_lines", "guest_texts", "hotel_reviews"):
        rows = spark.read.parquet(f"{sf_dir}/{name}.parquet").limit(50)
        rows.where("false" if name in ("labelled_texts", "libsvm_lines") else "true").write.parquet(f"{tmp_out}/{name}.parquet")
    texts = spark.read.parquet(f"{tmp_out}/guest_texts.parquet").where("text is not null").count()
    assert {tuple(r)[1:] for r in sj.predict_sentiment(spark, tmp_out).collect()} == {(None, None, None)}
    assert sj.predict_sentiment(spark, tmp_out).count() == texts
    assert [tuple(r) for r in sj.evaluate_sentiment(spark, tmp_out).collect()] == [(0, 0, None)]
    assert {r.changed for r in sj.compare_punctuation_handling(spark, tmp_out).collect()} == {None}
    assert {r.share_pred_positive for r in sj.sentiment_by_hotel(spark, tmp_out).collect()} == {None}
    assert sj.misclassified_reviews(spark, tmp_out).count() == 0
    assert sj.classify_libsvm_lines(spark, tmp_out).count() == 0
    assert {(r.mean_accuracy, r.chosen) for r in sj.tune_smoothing(spark, tmp_out).collect()} == {(None, False)}
    with pytest.raises(ValueError, match="no labelled rows"):
        sj.train_sentiment_model(spark, tmp_out)


def test_comparing_hotels_takes_little_memory_beside_their_words():
    words = np.tile(np.arange(20_000) * 7919, 100)
    owner, weights = np.repeat(np.arange(100), 20_000), np.ones(2_000_000)
    left, right = np.arange(60), np.arange(60, 100)
    tracemalloc.start()
    products = similar._products(words, weights, owner, left, right)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert products.shape == (60, 40) and (products == 20_000).all()
    assert peak < 1.5 * (words.nbytes + weights.nbytes)
