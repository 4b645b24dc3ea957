"""Sentiment and corpus jobs against their reference SQL run in DuckDB."""

import os

import pytest

from staylens.plans import sentiment_jobs as sj
from tests.compare import duck, rows_equal

PAIRS = [
    (sj.read_labelled_corpus, sj.READ_LABELLED_CORPUS_SQL),
    (sj.build_sentiment_corpus, sj.BUILD_SENTIMENT_CORPUS_SQL),
    (sj.tokenize_corpus, sj.TOKENIZE_CORPUS_SQL),
    (sj.corpus_vocabulary, sj.CORPUS_VOCABULARY_SQL),
    (sj.term_count_vectors, sj.TERM_COUNT_VECTORS_SQL),
    (sj.label_index, sj.LABEL_INDEX_SQL),
    (sj.sentiment_term_weights, sj.SENTIMENT_TERM_WEIGHTS_SQL),
    (sj.strip_punctuation, sj.STRIP_PUNCTUATION_SQL),
    (sj.predict_sentiment, sj.PREDICT_SENTIMENT_SQL),
    (sj.read_libsvm_features, sj.READ_LIBSVM_FEATURES_SQL),
    (sj.train_from_libsvm, sj.TRAIN_FROM_LIBSVM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, job, sql, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = job(spark, tables).collect()
    want = duck(tables).sql(sql).fetchall()
    ok, why = rows_equal([tuple(r) for r in got], want)
    assert ok, why
    assert len(got) > 0
