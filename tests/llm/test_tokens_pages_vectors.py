"""Encoding, page text, archive audits and vector search. All content is made up."""

import os
import time

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from staylens.llm import main_text, nearest, tokens, warc


def test_tokens_equal_those_of_the_public_encoder(spark):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "  \n\n a  ", "it's we'll''s <|endoftext|>", "a\x1cb \x1f c\x85 d\xa0\xa0e", "½ ²3 Ⅷ x", "日本語 １２", "é‍🙂🙂", "word " * 3_000, "same", "same"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in tokens.decode(tokens.encode(table, ranks), ranks).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert list(got[i].tokens) == known.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")
    assert tokens.encode(table.where("false"), ranks).count() == 0


def test_main_text_leaves_out_page_furniture(spark):
    html = ("<html><head><title>T</title><script>var x='<p>no</p>'</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies, a lot of them, all day long.</div><div id=content><h1>Head &amp; line</h1><p>First,  long\n paragraph, with <b>bold</b> text.<p>Second&nbsp;one<br>goes on, and on."
            "</div><div class=comments><p>Reader comment, long enough to score, with commas, and more.</p></div><aside>Side</aside><footer>&copy; us</footer></body>")
    table = spark.createDataFrame([(1, "u", html), (2, "u", None), (3, None, ""), (4, "u", "plain &lt;words"), (5, "u", "<p>cut <a hre")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}
    assert got == {1: "Head & line First, long paragraph, with bold text. Second one goes on, and on.", 2: "", 3: "", 4: "plain <words", 5: "cut"}


def test_main_text_keeps_the_whole_article_at_any_length():
    line = "Some words, " * 3 + "and more of them " * 10
    for tag in ("article", "main"):
        for n in (1, 8, 40):
            text = [" ".join(line.split())] * n
            page = (f"<body><nav>Menu</nav><{tag}><header><h1>Head</h1></header><div>{''.join(f'<p>{x}</p>' for x in text)}<div class=share>Share</div></div>"
                    f"<section><p>Short end.</p></section></{tag}><div><p>Other page.</p></div></body>")
            assert main_text.main_text(page) == " ".join(["Head", *text, "Short end."])


def test_main_text_keeps_articles_in_page_wide_wrappers():
    line = "Some words, " * 3 + "and more of them " * 10
    article, text = f"<h1>Head</h1><p>{line}</p><p>{line}</p>", " ".join(["Head", *line.split(), *line.split()])
    comments = f'<div class="comments"><article class="comment"><p>{line * 9}</p></article></div>'
    for page in (f'<div class="site no-sidebar"><nav>Menu</nav><article>{article}</article>{comments}</div>', f'<div id="page-with-nav"><div>{article}</div><div class="sidebar">Side</div></div>',
                 f'<form action="/x"><div class="menu">Menu</div><div>{article}</div><input><div class="footer">Foot</div></form>'):
        assert main_text.main_text(f"<body>{page}</body>") == text
    assert main_text.main_text("<form><p>Nothing but this.</p></form>") == "Nothing but this."


def test_deep_pages_take_time_in_line_with_their_length():
    for tag in ("div", "b"):
        start = time.process_time()
        main_text.main_text(f"<{tag}>" * 20_000 + "<p>deep")
        assert time.process_time() - start < 2


def test_words_of_any_length_are_encoded():
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for size in (150, 250, 1_000_000):
        word = "".join(np.random.default_rng(size).choice(list("abcdefghinsté"), size))
        assert tokens.merge(word.encode(), ranks) == known.encode_ordinary(word)


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(500).select(F.col("id").alias("page_id"), F.concat(F.lit("http://x/"), "id").alias("url"), F.repeat(F.lit("text "), (F.col("id") % 400).cast("int")).alias("html"))
    archive = warc.lay_out_archive(warc.hash_records(pages.unionByName(pages.where("page_id < 3"))), files=3).cache()
    assert archive.count() == 500
    assert warc.audit_replicas(archive, archive).count() == 0
    damaged = archive.where("page_id <> 7").withColumn("digest", F.when(F.col("page_id") == 8, F.lit("gone bad")).when(F.col("page_id") == 9, None).otherwise(F.col("digest")))
    found = warc.audit_replicas(archive, damaged).join(archive, ["file", "offset"])
    assert {(r.page_id, r.damage) for r in found.collect()} == {(7, "missing"), (8, "altered"), (9, "altered")}
    assert {r.damage for r in warc.audit_replicas(damaged, archive).where("damage <> 'altered'").collect()} == {"extra"}


def test_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((1_500, 16)) * rng.uniform(0.5, 2, (1_500, 1))
    points[100:140] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(2_000, None), (2_020, [0.0] * 16), (2_040, [float("nan")] * 16), (2_060, [1.0]), (2_080, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    found = got.groupby("query_id")["vec_id"].apply(list)
    assert set(found.index) == set(range(0, 1_500, 20))
    recall = [len(set(np.lexsort((np.arange(1_500), -scores[q].round(12)))[:20]) & set(near)) / 20 for q, near in found.items()]
    assert np.mean(recall) >= 0.9
    assert found[100][:3] == [101, 102, 103] or scores[100].max() > scores[100][101]
    assert np.allclose(got["score"], [scores[q, v] for q, v in zip(got["query_id"], got["vec_id"])])
    assert nearest.nearest_neighbours(table.where("vec_id < 1"), F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_search_ignores_one_long_vector_and_fills_every_list(spark):
    rng = np.random.default_rng(6)
    points = rng.standard_normal((3_000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[1] *= 1_000
    table = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas().groupby("query_id")["vec_id"].apply(set)
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert all(len(got[q]) == 20 for q in range(0, 3_000, 50))
    assert np.mean([len(got[q] & set(np.argsort(-scores[q])[:20])) / 20 for q in range(0, 3_000, 50)]) >= 0.9
    few = nearest.nearest_neighbours(table.where("vec_id < 15"), F.lit(True)).groupBy("query_id").count().collect()
    assert [r["count"] for r in few] == [14] * 15
