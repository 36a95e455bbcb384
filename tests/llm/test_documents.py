"""Fingerprints, near copies, repeated passages, toxicity and page texts on rows
made up for these tests."""

import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, html_text, near_duplicates, toxicity, vector_search
from tidemark.llm.storage import stored
from tidemark.operators.components import components
from tidemark.llm.tool_calls import link_tool_calls

R = random.Random(4)


def words(n):
    return ["".join(R.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


def docs_of(spark, texts):
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, n_chars int")


def test_fingerprints_estimate_overlap(spark):
    a, b = words(900), words(300)
    texts = [" ".join(a), " ".join(a[:600] + b), " ".join(a[:600]), None, "", "one two"]
    df = docs_of(spark, texts).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("fingerprint"))
    f = {r.doc_id: r.fingerprint for r in df.collect()}
    assert f[3] == f[4] == [] and len(f[5]) == 1
    pair = spark.createDataFrame([(f[0], f[1], f[2], f[3])], "a array<long>, b array<long>, c array<long>, e array<long>")
    col = F.col
    near, inside, n, empty, none = pair.select(
        fingerprints.resemblance(col("a"), col("b")), fingerprints.containment(col("c"), col("a")),
        fingerprints.distinct_shingles(col("a")), fingerprints.resemblance(col("e"), col("e")),
        fingerprints.resemblance(col("a"), col("e"))).first()
    assert abs(near - 0.5) < 0.17 and inside > 0.75 and abs(n - 896) < 300 and (empty, none) == (1, 0)
    whole = fingerprints.merge_groups(df.where("doc_id < 2").withColumn("g", F.lit(1)), ["g"]).first().fingerprint
    assert whole == sorted({*f[0], *f[1]})[:fingerprints.SIZE]


def test_near_duplicates_equal_brute_force(spark):
    texts = [None, "", "  ", "two words", "two words", "TWO  words"]
    for _ in range(12):
        base = words(120)
        for edits in R.choices(range(7), k=8):
            copy = list(base)
            for at in R.sample(range(120), edits):
                copy[at] = words(1)[0]
            texts.append(" ".join(copy))
    sets = [{tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
            for w in ((t or "").lower().split() for t in texts)]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs_of(spark, texts), 3, 85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == component
    assert all(got[i].n_shingles == len(s) and got[i].kept == (component[i] == i) for i, s in enumerate(sets))
    assert near_duplicates.near_duplicate_groups(docs_of(spark, texts).limit(0)).count() == 0


def test_copies_less_like_each_other_join_their_original(spark):
    original = words(600)
    texts = []
    for _ in range(150):
        copy = list(original)
        for at in R.sample(range(0, 600, 3), 14):
            copy[at] = words(1)[0]
        texts.append(" ".join(copy))
    texts.insert(70, " ".join(original))
    got = near_duplicates.near_duplicate_groups(docs_of(spark, texts), 3, 85).collect()
    assert {r.component_id for r in got} == {0} and [r.doc_id for r in got if r.kept] == [0]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_toxicity_learns_telling_words(spark):
    # "grumblefoot" stands for an insult
    texts = [" ".join(words(30) + ["grumblefoot"] * (i % 5 == 0)) for i in range(300)] + [None, ""]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    scored = docs.withColumn("s", toxicity.score(toxicity.fit(docs, labels), spark, F.col("text"))["score"]).collect()
    assert all((r.s >= toxicity.THRESHOLD) == (r.doc_id % 5 == 0 and r.doc_id < 300) for r in scored)
    assert toxicity.fit(docs, labels.limit(0)).evidence("any") == (0.5, 0, 0)


def test_page_texts(spark):
    article = "<h1>Title &amp; more</h1><p>First  part,\n with <b>bold</b> words. It goes on for a while.<p>Second part."
    page = (f"<html><head><title>x</title><script>var a = '<p>no</p>';</script></head><body><nav><ul><li><a href=#>Home"
            f"</a></li><li><a href=#>About</a></li></ul></nav><article>{article}</article>"
            "<div class='comments'><p>Nice one, thank you.</p></div><footer>&copy; someone</footer>")
    rows = [(1, page, 5), (2, None, 5), (3, "", 5), (4, "<div><<<", 5)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, html string, text int")).collect()}
    assert got[1].split("\n") == ["Title & more", "First part, with bold words. It goes on for a while.", "Second part."]
    assert got[2] == got[3] == ""


def test_vector_search_equals_brute_force(spark):
    values = np.random.default_rng(2).integers(-20, 20, (400, 6))
    values[50:60] = values[40]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(values)] + [(None, [1] * 6, 1.0), (999, None, 1.0)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, score double")
    got = {}
    for r in vector_search.top_inner_products(df, df.where("vec_id % 20 = 0"), 7, pivots=5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for q in range(0, 400, 20):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        assert sorted(got[q]) == [(k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert vector_search.top_inner_products(df.limit(0), df).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # calls and results made up for this test
    calls = spark.createDataFrame([
        (1, "a", 1, "add", '{"y": 2, "x": 1}', None), (1, "b", 3, "add", '{"x": "1"}', ["a"]),
        (1, "c", 5, "add", "{", ["b", "gone"]), (2, "a", 1, "nope", "{}", ["z"]), (2, "z", 1, "add", '{"x": 1, "q": 0}', ["a"]),
    ], "conv_id long, call_id string, turn int, tool string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, "a", 2, "3"), (1, "b", 4, "4"), (1, "x", 9, "lost")],
                                    "conv_id long, call_id string, turn int, content string")
    parameters = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", False)],
                                       "tool string, parameter string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, parameters).collect()}
    assert {k: (r.step, r.problems) for k, r in got.items()} == {
        (1, "a"): (0, []), (1, "b"): (1, ["type:x"]), (1, "c"): (2, ["invalid_json", "no_result"]),
        (1, "x"): (None, ["no_call"]), (2, "a"): (None, ["cycle", "no_result", "unknown_tool"]),
        (2, "z"): (None, ["cycle", "no_result", "unexpected:q"])}
    assert got[1, "a"].message == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'


def test_nearest_examples_equal_exact_cosine():
    r = np.random.default_rng(3)
    n_terms, sparse = 60, []
    for _ in range(900):
        terms = np.sort(r.choice(n_terms, r.integers(1, 9), replace=False))
        weights = r.random(len(terms)) + 0.1
        sparse.append((terms, weights / np.sqrt((weights ** 2).sum())))
    labels = r.integers(0, 2, len(sparse))
    index = toxicity.BlockIndex(sparse, labels, n_terms)
    dense = np.zeros((len(sparse), n_terms))
    for row, (terms, weights) in zip(dense, sparse):
        row[terms] = weights
    for terms, weights in sparse[:80]:
        cosine = dense[:, terms] @ weights
        near, votes = index.nearest(terms, weights, 15)
        best = np.argsort(-cosine, kind="stable")[:15]
        best = best[cosine[best] > 0]
        assert np.allclose(near, cosine[best], atol=1e-5)
        clear = np.abs(np.diff(near, append=0)) > 1e-5  # votes of ties may stand in either order
        if clear.all():
            assert votes.tolist() == labels[best].tolist()


def test_toxicity_of_odd_rows(spark):
    """Made-up texts: null, empty and very long ones, repeated rows and a missing id."""
    bad, good = "zorp blick " * 5, "plain calm words here "
    rows = [(i, bad + good if i % 4 == 0 else good * (1 + i % 3), "clash") for i in range(80)]
    rows += [(80, None, None), (81, "", None), (82, bad * 20_000, None), (None, bad, None), (0, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)] + [(None, 1), (81, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = [(r.doc_id, r.s.score) for r in docs.select("doc_id", toxicity.score(model, spark, F.col("text")).alias("s")).collect()]
    assert len(got) == len(rows) and all(0 <= s <= 1 for _, s in got)
    assert all((s >= toxicity.THRESHOLD) == (i in (None, 82) or i < 80 and i % 4 == 0) for i, s in got)
    empty = toxicity.fit(docs.limit(0), labels)
    assert docs.limit(0).select(toxicity.score(empty, spark, F.col("text"))).isEmpty()


def test_stored_results_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").split("\n") if "shuffle_" in f}

    before = shuffle_files()
    kept = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files() - before and kept.count() == 100
