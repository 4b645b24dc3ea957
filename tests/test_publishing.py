"""Hotel pages, result files, emerging complaints and the score model. Rows that are not
read from tables are made up for the tests."""

import json
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from staylens.operators.complaints import emerging_complaints
from staylens.operators.pages import hotel_pages
from staylens.plans import score_jobs
from staylens.plans.tables import reviews
from staylens.sources.reviews import parse_reviews
from staylens.sources.schema import RAW_COLUMNS, RAW_SCHEMA


def raw(**values):
    return tuple(values.get(c) for c in RAW_COLUMNS)


def test_page_of_a_hotel_without_anything(spark):
    rows = spark.createDataFrame([raw(hotel_name="bare", tags="[]"), raw(negative_review="b a1 b")], RAW_SCHEMA)
    pages = {r.hotel_name: r for r in hotel_pages(parse_reviews(rows)).collect()}
    assert tuple(pages["bare"]) == ("bare", 1, 0, 0, None, [], [], [], [])
    assert pages[None].complaints == ["b", "a1"]
    assert hotel_pages(parse_reviews(rows.where("false"))).count() == 0


def test_complaints_need_old_and_new_reviews(spark):
    rows = [("a", f"fine {i}", None) for i in range(20)] + [("a", "noise noise", "new")] * 5 + [("b", "noise", "new"), ("c", "noise", None)]
    merged = spark.createDataFrame(rows, "hotel_name string, negative_review string, landed_at string")
    found = emerging_complaints(merged).collect()
    assert [(r.hotel_name, r.word, r.n_new, r.n_old, r.share_new, r.share_old) for r in found] == [("a", "noise", 5, 0, 1.0, 0.0)]
    assert emerging_complaints(merged.where("false")).count() == 0


def test_score_model_beats_the_mean_and_reloads(spark, sf_dir, tmp_out):
    report = score_jobs.predict_reviewer_score(spark, sf_dir, model_dir=f"{tmp_out}/model", effects_dir=f"{tmp_out}/effects").first()
    rows = reviews(spark, sf_dir).where("reviewer_score is not null")
    assert report.n_train + report.n_test == rows.count() and report.rmse < 0.95 * report.baseline_rmse
    again = score_jobs.predict_reviewer_score(spark, sf_dir).first()
    assert (again.n_train, again.n_test) == (report.n_train, report.n_test) and abs(again.rmse - report.rmse) < 1e-6
    model = PipelineModel.load(f"{tmp_out}/model")
    model.write().save(f"{tmp_out}/copy")
    first, second = (score_jobs.predict_scores(m, rows).agg(F.sum("predicted_score")).first()[0] for m in (model, PipelineModel.load(f"{tmp_out}/copy")))
    assert abs(first - second) < 1e-6
    influence = score_jobs.input_influence(spark.read.parquet(f"{tmp_out}/effects")).collect()
    assert {"complaint", "praise", "tag", "nationality"} <= {r.input for r in influence} and influence[0].influence > 0


def test_score_model_learns_what_lowers_the_score(spark):
    rows = [raw(hotel_name="h", negative_review=bad, positive_review=good, reviewer_score=str(5.0 + 3 * (good == "clean") - 2 * (bad == "dirty")))
            for bad in ("dirty", "", "slow") for good in ("clean", "", "big") for _ in range(10)]
    train = score_jobs.with_items(parse_reviews(spark.createDataFrame(rows, RAW_SCHEMA)))
    _, effects = score_jobs.fit_score_model(train, prior_reviews=1)
    by_item = {(r.input, r.value): r.effect for r in effects.collect()}
    assert by_item["complaint", "dirty"] < -1 and by_item["praise", "clean"] > 1.5 and abs(by_item["complaint", "slow"]) < 0.5


def test_score_model_without_rows(spark, tmp_out):
    spark.createDataFrame([raw(hotel_name="h", reviewer_score="n/a")], RAW_SCHEMA).write.parquet(f"{tmp_out}/hotel_reviews.parquet")
    assert tuple(score_jobs.predict_reviewer_score(spark, tmp_out).first()) == (0, 0, None, None)
