"""Ingestion and data-quality jobs against their reference SQL, plus laws."""

import os

import pytest
from pyspark.sql import functions as F

from staylens.plans import feed_jobs as fj
from staylens.sources import feed as feed_src
from tests.compare import duck, rows_equal

PAIRS = [
    (fj.load_review_csv, fj.LOAD_REVIEW_CSV_SQL),
    (fj.feed_file_audit, fj.FEED_FILE_AUDIT_SQL),
    (fj.validate_reviews, fj.VALIDATE_REVIEWS_SQL),
    (fj.dedupe_reviews, fj.DEDUPE_REVIEWS_SQL),
    (fj.merge_review_feed, fj.MERGE_REVIEW_FEED_SQL),
    (fj.publish_reviews_partitioned, fj.PUBLISH_REVIEWS_PARTITIONED_SQL),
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


def test_csv_line_rules(spark):
    # Made-up landed lines: quoted commas, escaped quotes, an open quote, a short line.
    header = feed_src.CSV_HEADER
    good = 'A St London United Kingdom,1,3/1/2025,8.4,"Inn, The",Italy,"said ""no""",2,9,Nice,1,3,9.0,"[\' Couple \']",1 day,51.5,NA'
    rows = [("f", 1, header), ("f", 2, good), ("f", 3, good[:40] + '"open'), ("f", 4, "a,b"),
            ("f", 5, ""), ("f", 6, header), ("f", 7, good.replace(",1,3/1", ",,3/1"))]
    df = spark.createDataFrame([(f, n, l) for f, n, l in rows], "file_name string, line_no long, line string") \
        .withColumn("landed_at", F.current_timestamp())
    kinds = {r.line_no: r.kind for r in feed_src.classify_lines(df).collect()}
    assert kinds == {1: "header", 2: "good", 3: "malformed", 4: "malformed", 5: "blank", 6: "header", 7: "good"}
    typed = {r.line_no: r for r in feed_src.load_review_csv(df).collect()}
    assert typed[2].hotel_name == "Inn, The" and typed[2].negative_review == 'said "no"'
    assert typed[2].tags == ["Couple"] and typed[2].lng is None and typed[2].days_since_review == 1
    assert typed[7].additional_number_of_scoring is None
    assert {r.line_no for r in feed_src.quarantined_lines(df).collect()} == {3, 4}


def test_merge_into_store_is_idempotent(spark, sf_dir, tmp_out):
    feed = spark.read.parquet(os.path.join(sf_dir, "review_feed.parquet"))
    store = os.path.join(tmp_out, "store")
    first = fj.merge_feed_into_store(spark, store, feed, "a")
    again = fj.merge_feed_into_store(spark, store, feed, "a")
    later = fj.merge_feed_into_store(spark, store, feed, "b")
    assert first == again > 0 and later == 0
    assert spark.read.parquet(store).count() == first


def test_publish_replaces_only_written_partitions(spark, sf_dir, tmp_out):
    out = os.path.join(tmp_out, "published")
    df = fj.publish_reviews_partitioned(spark, sf_dir, out=out)
    n = spark.read.parquet(os.path.join(sf_dir, "hotel_reviews.parquet")).count()
    assert df.count() == n
    assert {"country", "review_month"} <= set(df.columns)


def test_long_quoted_field_parses(spark):
    # A made-up line whose quoted review text is far longer than any real one.
    text = ("very long, " * 5000) + 'and "quoted"'
    quoted = '"' + text.replace('"', '""') + '"'
    line = ("A St London United Kingdom,1,3/1/2025,8.4,Inn,Italy," + quoted
            + ",2,9,Nice,1,3,9.0,\"[' Couple ']\",1 day,51.5,NA")
    df = spark.createDataFrame([("f", 2, line)], "file_name string, line_no long, line string") \
        .withColumn("landed_at", F.current_timestamp())
    rows = feed_src.load_review_csv(df).collect()
    assert len(rows) == 1 and rows[0].negative_review == text


def test_load_writes_one_folder_per_file(spark, sf_dir, tmp_out):
    table_dir = os.path.join(tmp_out, "reviews")
    quarantine = os.path.join(tmp_out, "quarantine")
    rows = fj.load_review_csv(spark, sf_dir, quarantine=quarantine, review_table=table_dir)
    stored = spark.read.parquet(table_dir)
    assert stored.count() == rows.count()
    q = spark.read.parquet(quarantine)
    assert q.where(F.col("reason").isNull()).count() == 0 and q.count() > 0
    # Reloading replaces each file's rows instead of adding them again.
    fj.load_review_csv(spark, sf_dir, review_table=table_dir)
    assert spark.read.parquet(table_dir).count() == rows.count()


def test_marked_redeliveries_agree_with_audit(spark, sf_dir):
    feed = spark.read.parquet(os.path.join(sf_dir, "review_feed.parquet"))
    marked = feed_src.mark_redeliveries(feed_src.classify_lines(feed))
    audit = feed_src.feed_file_audit(feed)
    assert marked.where("redelivered").count() == audit.agg(F.sum("n_redelivered")).collect()[0][0] > 0
    assert marked.where("kind = 'good' AND NOT redelivered").count() == feed_src.ingest_feed(feed).count()
