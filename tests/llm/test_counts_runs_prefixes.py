"""Token counts, periodic runs and the prefix trie against brute force. All texts and
chat turns are made up for the tests."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from staylens.llm import jobs, periodic, prefix_trie, token_counts

WHITE = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_those_of_the_public_library(spark, model_path, monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 50)
    rng = random.Random(3)
    alphabet = "abe  \n\t▁é日本語🙂\x00.,'²½ing123"
    texts = [None, "", " ", "  a  b ", "<s>x</s><unk><0x0A>", "word " * 500, "a" * 3_000, "same", "same"]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 200))) for _ in range(500)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    known = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = token_counts.read_pieces(model_path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table, pieces).collect()}
    assert got == {i: len(known.encode(text or "")) for i, text in enumerate(texts)}
    assert token_counts.count_tokens(table.where("false"), pieces).count() == 0


def test_a_word_of_a_million_letters_is_counted(model_path):
    word = "".join(random.Random(4).choice("abcdefghinst") for _ in range(1_000_000))
    known = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert token_counts.count_pieces(" " + word, token_counts.read_pieces(model_path)) == len(known.encode(word))


def test_documents_over_the_limit_are_marked(spark, tmp_out):
    rows = [(1, "é a"), (2, None), (3, "a b c d e f")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    got = sorted(map(tuple, jobs.count_document_tokens(spark, tmp_out, limit=5).collect()))
    assert got == [(1, 4, 2, False), (2, 0, 0, False), (3, 11, 6, True)]


def every_run(words, least=12):
    """Start, length and period of each run, found by comparing all words one period apart."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place < len(words) - period:
            stop = place
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop - place + period >= max(least, 2 * period):
                found.setdefault((place, stop - place + period), period)
            place = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        letters, size = rng.choice([1, 2, 3, 8]), rng.choice([0, 1, 11, 12, 40, 150])
        words = [rng.choice("abcdéfgh"[:letters]) for _ in range(size)]
        if size > 20 and rng.random() < 0.7:
            start = rng.randrange(size)
            period = 1 + (size - start) // rng.randint(2, 9)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
        yield rng.choice(["", " "]) + rng.choice(WHITE).join(words)


@pytest.mark.parametrize("most", [1 << 21, 3])
def test_runs_match_comparing_all_words(monkeypatch, most):
    monkeypatch.setattr(periodic, "MOST_CANDIDATES", most)
    texts = [None, *repeating_texts(most, 400)]
    runs, collapsed = periodic.collapse(pa.array(texts, pa.string()), 12)
    for text, found, kept in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = every_run(words)
        assert [tuple(run.values()) for run in found] == expected
        assert kept == " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in expected))


def test_run_report_of_odd_rows(spark):
    texts = ["a b " * 8, "x " + "a b " * 8 + "c " * 16, "", None, "no run here", "a b " * 8]
    table = spark.createDataFrame([(None if i == 4 else i % 5, text) for i, text in enumerate(texts)], "doc_id long, text string").withColumn("runs", F.lit(1))
    got = sorted((tuple(r) for r in jobs.report_runs(table).collect()), key=str)
    digest = [hashlib.sha256(x.encode()).hexdigest() for x in ("", "0,16,2\n", "1,16,2\n17,16,1\n", "a b", "x a b c", "no run here")]
    assert got == sorted([(0, 1, 0, 16, 2, 8000, digest[1], digest[3]), (0, 1, 0, 16, 2, 8000, digest[1], digest[3]), (1, 2, 1, 16, 2, 8000, digest[2], digest[4]),
                          (2, 0, None, None, None, None, digest[0], digest[0]), (3, 0, None, None, None, None, digest[0], digest[0]),
                          (None, 0, None, None, None, None, digest[0], digest[5])], key=str)
    assert jobs.report_runs(table.where("false")).count() == 0


def brute_trie(conversations):
    """All nodes from listing every beginning of every conversation."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    ends = {node: ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node)) for node, ids in members.items()}
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, ids in members.items())


@pytest.mark.parametrize("task_turns", [1 << 20, 100, 12])
def test_trie_matches_listing_every_beginning(spark, monkeypatch, task_turns):
    monkeypatch.setattr(prefix_trie, "TASK_TURNS", task_turns)
    rng = random.Random(task_turns)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "", "é 🙂"])) for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9]))] for c in range(0, 900, 3)}
    for c in range(2_000, 2_100):
        conversations[c] = conversations[3]
    rows = [(c, None if place == 0 else place, role or None, text or None, "x") for c, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "hi", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = sorted(tuple(-1 if x is None else x for x in r) for r in jobs.report_prefixes(table, ids).collect())
    assert got == brute_trie(conversations)


def test_trie_of_repeated_rows_and_of_none(spark):
    table = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")], "conv_id int, turn int, role string, text string")
    got = sorted(tuple(-1 if x is None else x for x in r) for r in jobs.report_prefixes(table).collect())
    assert got == brute_trie({1: [("user", "hi")] * 2, 2: [("user", "hi")]})
    assert jobs.report_prefixes(table.where("false")).count() == 0
    only = jobs.report_prefixes(table.where("false"), table.select("conv_id").distinct()).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in only] == [(1, 0, 2, 1)]
