"""Document operators against brute force, on small tables with odd rows.

All texts are made up for the tests.
"""

import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staylens.llm import decontaminate, lines, near_duplicates, passages, quality
from staylens.llm import language as languages
from staylens.llm.textbytes import shingles, text_buffers


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(["ba", "ke", "lo", "mi", "tu", "zé"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base = words(300, 1)
    edited = base[:150] + ["changed"] + base[151:]
    passage = " ".join(words(60, 2))
    out = [(1, " ".join(base)), (2, " ".join(base).upper().replace("É", "é")), (3, " ".join(edited)), (4, None), (5, ""), (6, " \t\n"), (7, "one two"), (8, "one  two"),
           (9, " ".join(words(80, 3)) + " " + passage), (10, passage + "\n" + " ".join(words(90, 4))), (11, "a" * 700), (12, "x" * 199), (None, " ".join(base))]
    return out + [(20 + k, " ".join(base[:k * 3] + ["odd"] + base[k * 3 + 1:])) for k in range(30)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # Extra columns with the names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x")).withColumn("score", F.lit(5)).withColumn("group", F.lit(1))


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + 5]) for k in range(len(found) - 4)} if len(found) > 4 else {tuple(found)} - {()}


@pytest.mark.parametrize("block", [512, 7])
def test_near_duplicates_match_all_pairs(documents, rows, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    sets = {i: shingle_set(text) for i, text in rows if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents, percent=85).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


@pytest.mark.parametrize("dense, piece", [(30_000, 1 << 19), (2, 1 << 19), (30_000, 150)])
def test_passages_match_counting_every_string(documents, rows, monkeypatch, dense, piece):
    monkeypatch.setattr(passages, "DENSE_ANCHOR", dense)
    monkeypatch.setattr(passages, "PIECE_BYTES", piece)
    data = {i: (text or "").encode() for i, text in rows if i is not None}
    seen = collections.Counter(x[k:k + 200] for x in data.values() for k in range(len(x) - 199))
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed) for r in passages.remove_repeated_passages(documents).collect() if r.doc_id is not None}
    for i, x in data.items():
        gone = np.zeros(len(x), bool)
        for k in range(len(x) - 199):
            if seen[x[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert got[i] == (np.frombuffer(x, np.uint8)[~gone].tobytes(), len(x), gone.sum())


def test_lines_match_all_pairs(spark):
    base = words(40, 5)
    texts = [(1, " ".join(base) + "\nshort line\n" + " ".join(words(20, 6))), (2, "short line\n" + " ".join(base[:-1] + ["end"]) + "\n" + " ".join(base[:20])),
             (3, " ".join(base) + "\n" + " ".join(base)), (4, None), (5, ""), (None, " ".join(base))]
    got = lines.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_lines", F.lit("x"))).collect()
    kept = {r.doc_id: (r.text, r.n_removed) for r in got}
    assert kept == {1: (texts[0][1], 0), 2: ("short line\n" + " ".join(base[:20]), 1), 3: ("", 2), 4: (None, 0), 5: ("", 0), None: (" ".join(base), 0)}


def test_only_runs_that_lines_share_are_joined(spark, monkeypatch):
    base = words(40, 5)
    texts = [(1, " ".join(base)), (2, " ".join(base[:-1] + ["end"])), (3, "\n".join(" ".join(f"{word}{k}" for word in words(30, k)) for k in range(20)))]
    joined, similar = [], lines._similar
    monkeypatch.setattr(lines, "_similar", lambda later, *rest: joined.append(later.collect()) or similar(later, *rest))
    got = {r.doc_id: r.n_removed for r in lines.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 1, 3: 0}
    assert {row.id for row in joined[0]} == {1, 2}


def test_contained_items_are_found_in_long_texts(spark):
    item = words(40, 7)
    long = words(20_000, 8)
    texts = [(1, " ".join(long[:9_000] + item + long[9_000:])), (2, " ".join(long)), (3, " ".join(item[:20])), (4, None), (5, " ".join(item[:38])), (5, " ".join(item[:38]))]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    found = decontaminate.find_contained_items(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, round(r.containment, 3)) for r in found} == {(1, 1, 1.0), (5, 1, round(34 / 36, 3))}


def test_the_smallest_items_are_always_found():
    long = [f"{word}{k}" for k, word in enumerate(words(8_000, 9))]
    texts = [" ".join(long[k:k + n]) for n in (5, 6, 9, 12) for k in range(0, 7_900, 4)]
    items = decontaminate.Items(list(range(len(texts))), pa.array(texts), 0.8)
    runs, _ = shingles(*text_buffers(pa.array([" ".join(long)])))
    assert {item for _, _, item in items.candidates(runs)} == set(range(len(texts)))


def test_empty_tables_give_no_rows(documents, spark):
    none = documents.where("false")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == 0
    assert decontaminate.find_contained_items(none, items).count() == 0
    assert decontaminate.find_contained_items(documents, items.where("false")).count() == 0


def test_quality_is_learned_for_held_out_texts(spark):
    good = [(k, " ".join(words(60, k)), 1) for k in range(200)]
    bad = [(k, " ".join(w + "***" for w in words(60, k)), 0) for k in range(200, 300)]
    table = spark.createDataFrame(good + bad + [(900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    model = quality.train_quality_model(table.where("doc_id % 5 > 0").select("doc_id", "text"), table.select("doc_id", "quality"))
    scored = quality.score_quality(table, model)
    assert scored.count() == 302 and scored.where("score is null or score < 0 or score > 1").count() == 0
    assert scored.where("doc_id % 5 = 0 and doc_id < 900 and (score >= 0.5) <> (quality = 1)").count() == 0


def test_languages_and_switches(spark):
    def text(syllables, seed, n=40):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(n))
    first, second = ["sch", "ung", "ein"], ["ção", "lha", "nho"]
    table = spark.createDataFrame([(k, text(first if k % 2 else second, k), "a" if k % 2 else "b") for k in range(120)], "doc_id long, text string, lang string")
    model = languages.train_language_model(table.where("doc_id < 90"))
    odd = spark.createDataFrame([(500, None), (501, "12 34 !"), (502, ""), (503, text(first, 1, 30) + " " + text(second, 2, 10))], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict_language(table.select("doc_id", "text").unionByName(odd), model).collect()}
    assert all(got[k][0] == ("a" if k % 2 else "b") for k in range(90, 120))
    assert [got[k] for k in (500, 501, 502)] == [("und", 0.0)] * 3
    assert got[503][0] == "a" and abs(got[503][1] - 0.75) < 0.1


def test_forward_backward_matches_listing_all_labellings():
    rng = np.random.default_rng(1)
    emissions, transitions = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    first, length = np.array([0, 4, 5]), np.array([4, 1, 4])
    shares, moves = np.zeros((9, 3)), np.zeros((3, 3))
    for start, size in zip(first, length):
        every = list(itertools.product(range(3), repeat=size))
        weight = np.array([np.exp(sum(emissions[start + i, x] for i, x in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:]))) for path in every])
        for path, share in zip(every, weight / weight.sum()):
            for i, x in enumerate(path):
                shares[start + i, x] += share
            for a, b in zip(path, path[1:]):
                moves[a, b] += share
    got = languages.marginals(emissions, transitions, first, length)
    assert np.allclose(got[0], shares) and np.allclose(got[1], moves)


def test_rare_languages_are_learned_beside_many_copies(spark, monkeypatch):
    monkeypatch.setattr(languages, "fit", lambda texts, names: collections.Counter(names))
    common = spark.range(20_000).selectExpr("concat('text ', id) text", "'common' lang")
    copies = spark.range(20_000).selectExpr("'the same text' text", "'copied' lang")
    rare = spark.createDataFrame([("one", "rare"), ("two", "rare"), ("long " * 5_000, "long")], "text string, lang string")
    sample = languages.train_language_model(common.unionByName(copies).unionByName(rare))
    assert 100 < sample.pop("common") < 300
    assert sample == {"copied": 1, "rare": 2, "long": 1}
