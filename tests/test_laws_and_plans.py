"""Laws for the approximate and model-driven reports, and plan checks."""

import os

import pytest
from pyspark.sql import functions as F

from staylens.functions.text import review_words
from staylens.plans import review_reports as rr
from staylens.plans import sentiment as nb
from staylens.plans import sentiment_jobs as sj
from staylens.plans.tables import reviews
from staylens.sources import corpus as corpus_src


def test_approx_quantiles_rank_error(spark, sf_dir):
    r = reviews(spark, sf_dir).where(F.col("reviewer_score").isNotNull())
    got = {x.hotel_name: x for x in rr.approx_score_quantiles(spark, sf_dir).collect()}
    per_hotel = r.groupBy("hotel_name").agg(F.sort_array(F.collect_list("reviewer_score")).alias("s")).collect()
    for row in per_hotel:
        s, n = row.s, len(row.s)
        q = got[row.hotel_name]
        assert q.n_reviews == n
        for frac, v in ((0.1, q.p10), (0.5, q.p50), (0.9, q.p90)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - frac * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_approx_distinct_within_five_percent(spark, sf_dir):
    exact = {r[0]: r[1] for r in reviews(spark, sf_dir).where(F.col("reviewer_nationality").isNotNull())
             .groupBy("hotel_name").agg(F.count_distinct(F.trim("reviewer_nationality"))).collect()}
    got = rr.approx_distinct_nationalities(spark, sf_dir).collect()
    good = sum(abs(r.approx_nationalities - exact[r.hotel_name]) <= 0.05 * exact[r.hotel_name] for r in got)
    assert good >= 0.95 * len(got)
    assert all(r.approx_nationalities <= r.n_reviews for r in got)


def test_approx_top_words_bounds(spark, sf_dir):
    words = reviews(spark, sf_dir).select(F.explode(review_words("negative_review")).alias("w"))
    true = {r.w: r["count"] for r in words.groupBy("w").count().collect()}
    total = sum(true.values())
    got = {r.word: r.approx_n for r in rr.approx_top_negative_words(spark, sf_dir).collect()}
    assert len(got) == 50
    for w, n in got.items():
        assert true[w] <= n <= true[w] + 0.001 * total
    kth = sorted(true.values(), reverse=True)[49]
    assert all(w in got for w, n in true.items() if n > kth + 0.002 * total)


def test_review_text_scoring_reports(spark, sf_dir):
    by_hotel = sj.sentiment_by_hotel(spark, sf_dir).collect()
    corpus = nb.build_sentiment_corpus(reviews(spark, sf_dir), keep=["hotel_name"])
    assert sum(r.n_texts for r in by_hotel) == corpus.count()
    assert all(0 <= r.share_pred_positive <= 1 for r in by_hotel)
    wrong = sj.misclassified_reviews(spark, sf_dir)
    assert wrong.where(F.col("label_string") == F.col("predicted")).count() == 0
    # Per hotel, predictions and labels can differ at least by their positive counts.
    assert wrong.count() >= sum(abs(r.n_pred_positive - r.n_labelled_positive) for r in by_hotel)


def test_review_texts_score_as_guest_texts_do(spark, sf_dir):
    corpus = sj._corpus(spark, sf_dir)
    labels = nb.label_index(corpus)
    texts = nb.build_sentiment_corpus(reviews(spark, sf_dir)).select("text").distinct()
    relational = nb.score_texts(texts, nb.term_weights(corpus, nb.corpus_vocabulary(corpus)), labels, "text")
    scored = nb.score_rows(nb.fit_classifier(corpus, nb.corpus_vocabulary(corpus), labels), texts, "")
    assert "SortAggregate" not in scored._jdf.queryExecution().executedPlan().toString()
    want = {r.text: r for r in relational.collect()}
    got = scored.collect()
    assert len(got) == len(want)
    for r in got:
        assert abs(r.p_positive - want[r.text].p_positive) < 1e-9
        assert r.sentiment == want[r.text].sentiment or abs(r.p_positive - 0.5) < 1e-9


def test_corpus_csv_round_trip(spark, sf_dir, tmp_out):
    c = sj.read_labelled_corpus(spark, sf_dir).where(~F.col("text").contains('"') & ~F.col("text").contains(","))
    out = os.path.join(tmp_out, "corpus")
    corpus_src.write_corpus_lines(c, out)
    lines = spark.read.text(out).withColumnRenamed("value", "line").withColumn("line_no", F.monotonically_increasing_id())
    back = corpus_src.read_labelled_corpus(lines).select("label_string", F.ltrim("text").alias("text"))
    assert back.exceptAll(c.select("label_string", F.ltrim("text").alias("text"))).count() == 0


def test_quarantine_reasons(spark, sf_dir):
    lines = spark.read.parquet(os.path.join(sf_dir, "labelled_texts.parquet"))
    bad = corpus_src.quarantined_corpus_lines(lines)
    good = corpus_src.read_labelled_corpus(lines)
    assert bad.count() + good.count() == lines.count()
    assert bad.where(F.col("line").startswith("Positive , ") | F.col("line").startswith("Negative , ")).count() == 0


PLAN_QUERIES = [rr.negative_word_counts, rr.positive_word_counts, rr.hotels_in_country,
                rr.hotel_scores_in_country, rr.positive_review_counts, rr.negative_review_counts,
                rr.recent_reviews, rr.hotels_by_min_score, rr.hotels_by_min_reviews,
                rr.score_by_nationality, rr.score_by_experience, rr.daily_score, rr.monthly_score,
                rr.hotel_tags, rr.hotel_tags_by_category, rr.tag_score, rr.search_hotels]


@pytest.mark.parametrize("job", PLAN_QUERIES, ids=[j.__name__ for j in PLAN_QUERIES])
def test_plan_has_one_scan_no_join_no_python(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_exact_name_filter_reaches_the_scan(spark, sf_dir):
    plan = rr.hotel_tags(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hotel_name), EqualTo(hotel_name," in plan
    assert "ReadSchema: struct<hotel_name:string,tags:string>" in plan


def test_corpus_line_rules(spark):
    # Made-up corpus lines: quoted text with a comma and an inner quote, padded
    # and lower-case labels, a missing text field, and text cut at a comma.
    rows = [(1, 'Positive , great stay'), (2, 'Negative,"small, ""dark"" room",x'), (3, ' positive , ok'),
            (4, 'Negative'), (5, 'Negative , '), (6, 'Positive , clean, quiet'), (7, '"Positive", fine')]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    good = {r.line_no: (r.label_string, r.text) for r in corpus_src.read_labelled_corpus(lines).collect()}
    assert good == {1: ("Positive", " great stay"), 2: ("Negative", 'small, "dark" room'),
                    5: ("Negative", " "), 6: ("Positive", " clean"), 7: ("Positive", " fine")}
    bad = {r.line_no for r in corpus_src.quarantined_corpus_lines(lines).collect()}
    assert bad == {3, 4}
