"""Toxicity scores from the most similar labelled texts.

A text is compared by TF-IDF cosine with a bounded set of labelled examples, and the
nearest ones vote with their similarity. Its terms are words and word beginnings, which
catch compounds and inflections; a recurring one counts as further terms, so that how
often a text uses it matters even where it is the only one. Only terms that tell the classes apart count
(chi-squared over the examples); how rare they are is taken from the whole corpus. The
neighbours are exact: the examples lie in an inverted index cut into blocks, whose
largest weights bound what a block can score, so only promising blocks are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.tokens import Recent, forget_encoder
from tidemark.sources.tables import read_table

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
THRESHOLD = 0.7
_CERTAIN = 30.0    # chi-squared of a term that is no chance finding among a million,
_SEEN = 4          # if it occurs in so many examples at least
_COUNTED = 50_000  # terms that a task counts before it hands them on
_BLOCK = 256
_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _terms(word: str) -> list[str]:
    """A word, and its beginnings of 4 to 8 letters, marked as such."""
    return [word, *[word[:n] + "-" for n in range(4, min(len(word), 9))]]


def _levels(counts: Counter) -> Iterator[str]:
    """Terms with how often they occur at least: once, twice, three times."""
    return (f"{term} {n}" for term, count in counts.items() for n in range(1, min(count, 3) + 1))


class BlockIndex:
    """Inverted index of unit-length example vectors, in blocks of examples. Alike
    examples are neighbours in it, so few blocks hold the best matches."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_terms: int):
        """``vectors``: each example's terms and their weights, at least one of each."""
        order = sorted(range(len(vectors)), key=lambda k: (vectors[k][0][vectors[k][1].argmax()], -vectors[k][1].max()))
        self.labels = labels[order].astype(float)
        blocks = range(0, len(order), _BLOCK)
        self.largest = np.zeros((n_terms, len(blocks)), np.float32)
        # per block: the weights of each term that occurs in it, and where a term's row is (0: an empty one)
        self.postings: list[np.ndarray] = []
        self.rows = np.zeros((len(blocks), n_terms), np.int32)
        for block, start in enumerate(blocks):
            part = [vectors[k] for k in order[start:start + _BLOCK]]
            held = np.unique(np.concatenate([terms for terms, _ in part]))
            self.rows[block, held] = np.arange(1, len(held) + 1)
            weights = np.zeros((len(held) + 1, len(part)), np.float32)
            for example, (terms, values) in enumerate(part):
                weights[self.rows[block, terms], example] = values
            self.postings.append(weights)
            self.largest[held, block] = weights[1:].max(1)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and labels of the ``k`` examples with the largest cosine
        above 0; of equal ones those in the block read first, and there the first."""
        weights = weights.astype(np.float32)
        bounds = weights @ self.largest[terms] * np.float32(1.00001)  # no rounding may hide a match
        found, labels = np.zeros(0), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            worst = found[-1] if len(found) == k else 0.0
            if bounds[block] <= worst:
                break
            scores = weights @ self.postings[block][self.rows[block, terms]]
            if scores.max() > worst:
                hits = np.flatnonzero(scores > worst)
                found = np.concatenate([found, scores[hits]])
                labels = np.concatenate([labels, self.labels[block * _BLOCK + hits]])
                best = np.argsort(-found, kind="stable")[:k]
                found, labels = found[best], labels[best]
        return found, labels


@dataclass
class ToxicityModel:
    terms: dict[str, int]
    rarity: np.ndarray
    index: BlockIndex | None
    base: float          # share of toxic examples
    plain: float         # the same among examples without any telling term
    neighbours: int = NEIGHBOURS

    def __post_init__(self):
        plain = {t.partition(" ")[0] for t in self.terms}
        self._known = Recent(lambda word: [t for t in _terms(word) if t in plain])

    def __reduce__(self):
        return ToxicityModel, (self.terms, self.rarity, self.index, self.base, self.plain, self.neighbours)

    def term_ids(self, text: str | None) -> list[int]:
        counts = Counter(chain.from_iterable(map(self._known.__getitem__, _words(text))))
        return [self.terms[t] for t in _levels(counts) if t in self.terms]

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(self.term_ids(text), int)
        weights = self.rarity[terms]
        return terms, weights / (np.sqrt((weights ** 2).sum()) or 1)

    def evidence(self, text: str | None) -> tuple[float, int, int]:
        """Score, and how many of the nearest examples are toxic and clean."""
        terms, weights = self.vector(text)
        near, labels = self.index.nearest(terms, weights, self.neighbours) if len(terms) else (np.zeros(0),) * 2
        if not len(near):
            return self.plain, 0, 0
        return (float((near @ labels + self.base) / (near.sum() + 1)), int(labels.sum()), int((1 - labels).sum()))


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) whose doc_id has a 0/1 label in ``labels``
    (doc_id, toxic); null labels and ids are left out. Of more than
    ``max_examples`` labelled rows, those with the smallest hash of their id are
    used. Word frequencies are counted over all of ``docs``. Without any example
    every text scores 0.5."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    chosen = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    # at most max_examples texts, whatever the size of the corpus
    examples = stored(docs.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "labelled-examples")
    n = [examples.where(F.col("toxic") == k).count() for k in (0, 1)]
    if not sum(n):
        return ToxicityModel({}, np.zeros(0), None, 0.5, 0.5)
    terms = _telling(examples, *n)
    base = n[1] / sum(n)
    shared = spark.sparkContext.broadcast(ToxicityModel(terms, np.ones(len(terms)), None, base, base))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for df in batches:
            for text in df["text"]:
                seen.update(shared.value.term_ids(text))
                seen[-1] += 1
        yield pd.DataFrame({"term": list(seen), "n": list(seen.values())}, dtype="int64")

    found = dict(docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    rarity = np.log(1 + found[-1] / np.array([found.get(t, 1) for t in terms.values()], float))
    model = ToxicityModel(terms, rarity, None, base, base)
    shared_model = spark.sparkContext.broadcast(model)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            both = [shared_model.value.vector(t) for t in df["text"]]
            yield pd.DataFrame({"doc_id": df["doc_id"], "toxic": df["toxic"], "terms": [t for t, _ in both],
                                "weights": [w for _, w in both]})

    rows = examples.mapInPandas(vectors, "doc_id long, toxic int, terms array<int>, weights array<double>") \
        .toPandas().sort_values("doc_id")
    toxic, telling = rows["toxic"].to_numpy(), rows["terms"].map(len).to_numpy() > 0
    if telling.any():
        known = rows[telling]
        model.index = BlockIndex([(np.asarray(t, int), np.asarray(w)) for t, w in zip(known["terms"], known["weights"])],
                                 toxic[telling], len(terms))
    model.plain = float((toxic[~telling].sum() + model.base) / ((~telling).sum() + 1))
    return model


def _telling(examples: DataFrame, clean: int, toxic: int) -> dict[str, int]:
    """The terms whose share among the toxic examples is higher beyond chance (chi-squared)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_encoder()  # a reused worker may still hold a tokenizer's words
        seen = Counter(), Counter()

        def table() -> pd.DataFrame:
            terms = list(seen[0] | seen[1])
            return pd.DataFrame({"term": pd.Series(terms, dtype=object), "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})

        for df in batches:
            for text, label in zip(df["text"], df["toxic"]):
                seen[label].update(_levels(Counter(chain.from_iterable(map(_terms, _words(text))))))
                if len(seen[0]) + len(seen[1]) > _COUNTED:
                    yield table()
                    seen[0].clear()
                    seen[1].clear()
        yield table()

    held, total = F.col("clean") + F.col("toxic"), float(clean + toxic)
    cross = F.col("toxic") * (clean - F.col("clean")) - F.col("clean") * (toxic - F.col("toxic"))
    chi_squared = total * cross * cross / F.greatest(held * (total - held) * clean * toxic, F.lit(1.0))
    sums = (examples.select("text", "toxic").mapInPandas(count, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((held >= _SEEN) & (cross > 0) & (chi_squared >= _CERTAIN)))
    return {r["term"]: k for k, r in enumerate(sums.orderBy("term").select("term").collect())}


def score(model: ToxicityModel, spark: SparkSession, text: Column) -> Column:
    """struct(score, toxic_examples, clean_examples) of a text column. A text
    without telling terms, such as a null one, scores as examples without them."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, toxic_examples int, clean_examples int")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.evidence(t) for t in texts],
                            columns=["score", "toxic_examples", "clean_examples"])

    return run(text)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_on_folder(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit on the data folder's labels, without the held-out ones."""
    return fit(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; held-out rows measure its accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.withColumn("found", score(fit_on_folder(spark, docs, data_dir), spark, F.col("text")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score",
                        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
                        "found.toxic_examples", "found.clean_examples")
