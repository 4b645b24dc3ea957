"""Delivered files, saved LIBSVM models and punctuation handling."""

import math
import os

import pytest
from pyspark.sql import functions as F

from staylens.plans import feed_jobs as fj
from staylens.plans import sentiment_jobs as sj
from staylens.sources.libsvm import parse_libsvm_lines
from tests.compare import duck, rows_equal


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciled_deliveries_match_sql(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = [tuple(r) for r in fj.reconcile_deliveries(spark, tables).collect()]
    ok, why = rows_equal(got, duck(tables).sql(fj.RECONCILE_DELIVERIES_SQL).fetchall())
    assert ok, why


def test_libsvm_lines_are_classified_by_the_saved_model(spark, sf_dir, tmp_out):
    model_dir = os.path.join(tmp_out, "model")
    weights = sj.train_from_libsvm(spark, sf_dir, model_dir=model_dir).collect()
    terms = {(w.label, w.feature_index): w.log_likelihood for w in weights}
    priors = {w.label: w.log_prior for w in weights}
    lines = parse_libsvm_lines(spark.read.parquet(os.path.join(sf_dir, "libsvm_lines.parquet"))).where("reason is null").collect()
    got = {r.line_no: r for r in sj.classify_libsvm_lines(spark, sf_dir, model_dir=model_dir).collect()}
    assert len(got) == len(lines) > 0
    for line in lines:
        scores = {c: p + sum(v * terms[c, i] for i, v in zip(line["indices"], line["values"])) for c, p in priors.items()}
        best = max(sorted(scores), key=scores.get)
        row = got[line.line_no]
        assert (row.label, row.prediction) == (line.label, best)
        assert math.isclose(row.probability, 1 / sum(math.exp(s - scores[best]) for s in scores.values()), rel_tol=1e-9)


def test_punctuation_matters_only_where_there_is_some(spark, sf_dir):
    texts = spark.read.parquet(os.path.join(sf_dir, "guest_texts.parquet"))
    rows = sj.compare_punctuation_handling(spark, sf_dir)
    plain = rows.join(texts.where(~F.col("text").rlike(r"[,;.:()\\[\\]!?]")), "text_id", "left_semi")
    assert plain.where("changed or p_positive_deleted <> p_positive_replaced").isEmpty()
    assert not rows.where("p_positive_deleted <> p_positive_replaced").isEmpty()
    known = sj.predict_sentiment(spark, sf_dir).join(rows, "text_id")
    assert known.count() == rows.count()
    assert known.where("abs(p_positive - p_positive_deleted) > 1e-9").isEmpty()
