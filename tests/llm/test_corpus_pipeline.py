"""Stages of the corpus pipeline on rows whose ids repeat or are missing. All texts are made up."""

import hashlib
import os

import corpus_pipeline
from staylens.llm import jobs
from tests.llm.test_documents import words


def test_one_row_of_each_text_is_kept_whatever_its_id(spark):
    first, second, third = (" ".join(words(100, seed)) for seed in (1, 2, 3))
    rows = [(7, first), (1, first), (1, first), (None, first), (2, first + " end"), (2, second), (None, third), (None, third), (3, None), (4, "")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (2, second), (None, third), (3, None), (4, "")], key=str)


def test_only_the_row_with_the_benchmark_item_is_dropped(spark, tmp_out):
    item, other = (" ".join(words(40, seed)) for seed in (4, 5))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    docs = spark.createDataFrame([(1, item), (1, other), (None, "so " + item), (None, other)], "doc_id long, text string")
    kept = corpus_pipeline.drop_leaked_tests(spark, docs, tmp_out).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, other), (None, other)], key=str)


def test_repeated_lines_go_and_others_stay_whatever_their_ids(spark):
    repeated, first, second, third = (" ".join(words(30, seed)) for seed in (6, 7, 8, 9))
    texts = [(1, f"{repeated}\n{first}"), (1, f"{second}\n{repeated}"), (None, f"{repeated}\n{third}"), (None, repeated + " end"), (2, "short line"), (3, "short line"), (4, None)]
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in texts], "doc_id long, text string, n_chars int").coalesce(1)
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert [tuple(r)[:2] for r in sorted(kept, key=str)] == sorted(
        [(1, f"{repeated}\n{first}"), (1, second), (None, third), (None, ""), (2, "short line"), (3, "short line"), (4, None)], key=lambda r: str(kept[0].__class__(*r, 0)))
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in kept)


def test_bad_texts_go_and_clean_ones_stay(spark, tmp_out):
    good = [(k, " ".join(words(60, k))) for k in range(100)]
    bad = [(k, " ".join(word + "***" for word in words(60, k))) for k in range(100, 200)]
    spark.createDataFrame([(k, int(k < 100)) for k, _ in good + bad if k % 2], "doc_id long, quality int").write.parquet(f"{tmp_out}/labels.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, spark.createDataFrame(good + bad, "doc_id long, text string"), tmp_out)
    assert {r.doc_id for r in kept.collect()} == set(range(100))


def test_whole_pipeline_keeps_what_its_tokens_say(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = corpus_pipeline.run(spark, tables).collect()
    assert 0 < len(got) <= spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(len(r.tokens) == r.n_tokens and len(r.text_sha256) == 64 for r in got)


def test_document_reports_of_odd_rows(spark, tmp_out):
    passage = "x" + "y z " * 60
    texts = [(1, passage + "tail"), (2, passage), (3, None), (4, ""), (4, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    digest = {text: hashlib.sha256(text.encode()).hexdigest() for text in ("", "tail", passage, passage + "tail")}
    tokens = {(r.doc_id, r.n_tokens > 0, r.decoded_sha256) for r in jobs.encode_documents(spark, tmp_out).collect()}
    assert tokens == {(1, True, digest[passage + "tail"]), (2, True, digest[passage]), (3, False, digest[""]), (4, False, digest[""])}
    removed = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.remove_repeated_passages(spark, tmp_out).collect()}
    assert removed == {(1, 245, 241, 1, digest["tail"]), (2, 241, 241, 1, digest[""]), (3, 0, 0, 0, digest[""]), (4, 0, 0, 0, digest[""])}
