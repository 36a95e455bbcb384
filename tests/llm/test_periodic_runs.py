"""Periodic runs against a search word by word, on texts made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.periodic_runs import periodic_runs, run_digests, runs_of

R = random.Random(8)


def runs_word_by_word(words):
    """Follow every period from every place; a stretch belongs to its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def random_text():
    words = []
    for _ in range(R.randrange(6)):
        unit = [R.choice("abcde"[:R.randrange(1, 6)]) for _ in range(R.randrange(1, 12))]
        words += (unit * R.randrange(1, 9))[:R.randrange(1, 70)]
    return words


def test_runs_equal_brute_force():
    for _ in range(200):
        texts = [random_text() for _ in range(R.randrange(1, 6))]
        assert runs_of(texts) == [runs_word_by_word(t) for t in texts]


def test_long_runs():
    assert runs_of([["a"] * 50_000, ["x", *["a", "b", "c"] * 9_000, "a", "y"]]) == [[(0, 50_000, 1)], [(1, 27_001, 3)]]


def test_rows_of_any_kind(spark):
    texts = [None, "", " \t\n", "a a a a a", "a a\ta\na a a", "A a A a A a A a", " ".join("xyz" * 4) + " end", "é é é é é é"]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(4, texts[4], None), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    a = ([(0, 6, 1)], "a")
    assert sorted(got, key=str) == sorted([
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "a a a a a"), (4, *a), (4, *a), (None, *a),
        (5, [(0, 8, 2)], "A a"), (6, [(0, 12, 3)], "x y z end"), (7, [(0, 6, 1)], "é")], key=str)
    assert periodic_runs(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("text, best", [
    ("b b b b b b x a a a a a a a", (7, 7, 1, 7000)),          # the longest in periods
    ("a a a a a a x b b b b b b", (0, 6, 1, 6000)),            # of equal ones the first
    ("a b c a b c a b c a b c a", (0, 13, 3, 4333)),
    ("no run", (None,) * 4),
])
def test_run_that_repeats_most(spark, text, best):
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.start, row.length, row.period, row.exponent_milli) == best


def test_digest_lists_every_run(spark):
    text = "a a a a a a x b b b b b b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    want = spark.range(1).select(F.sha2(F.lit("0,6,1\n7,6,1\n"), 256), F.sha2(F.lit("a x b"), 256)).first()
    assert run_digests(docs).select("runs_sha256", "collapsed_sha256").first() == tuple(want)
