"""Exact top-k inner-product search over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, and stored in
blocks of neighbouring distances: rings around the pivot. A few sampled vectors give
each query a score that its k-th best cannot fall below. By the triangle inequality
a ring's distances bound the scores inside it, so a query skips every ring that
cannot reach that score; what remains is multiplied out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.sources.tables import read_table

_SAMPLE = 4096      # vectors that place the pivots and set the first thresholds
_PIVOTS = 24
_BLOCK_BYTES = 1 << 18
_BLOCK = "pivot int, near double, far double, norm double, ids binary, vectors binary"


def _matrix(values, width: int) -> np.ndarray:
    """Rows of equal width; missing components are 0."""
    out = np.zeros((len(values), width), np.int64)
    for row, v in zip(out, values):
        row[:len(v)] = v
    return out


def _place_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Means of the sample's clusters (ten rounds of k-means)."""
    pivots = sample[:n].astype(float)
    for _ in range(10):
        nearest = _distances(sample, pivots).argmin(1)
        for k in range(len(pivots)):
            if (nearest == k).any():
                pivots[k] = sample[nearest == k].mean(0)
    return pivots


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors.astype(float) ** 2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots ** 2).sum(1)
    return np.sqrt(np.maximum(square, 0))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is used only where it is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _reachable(queries: np.ndarray, from_pivot: np.ndarray, near, far, norm) -> np.ndarray:
    """No vector of length up to ``norm``, ``near`` to ``far`` away from a pivot,
    scores higher than this with queries ``from_pivot`` away from it."""
    gap = np.maximum(0, np.maximum(near - from_pivot, from_pivot - far))
    bound = ((queries.astype(float) ** 2).sum(1) + norm ** 2 - gap ** 2) / 2
    return bound * (1 + 1e-9 * np.sign(bound)) + 1e-3


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = _PIVOTS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: query_id,
    rank (from 1), vec_id, score. Equal scores rank by vec_id; a query's own vec_id
    is left out; with fewer candidates all are returned.

    Both inputs have vec_id and ``vector`` (array<long>); other columns are ignored.
    Null vectors and ids take no part, and missing components count as 0."""
    spark = vectors.sparkSession
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector")
    vectors, queries = clean(vectors), clean(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_SAMPLE).toPandas()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    seeds, seed_ids = _matrix(sample["vector"], width), sample["vec_id"].to_numpy()
    centres = _place_pivots(seeds, pivots)
    rows_per_block = max(16, _BLOCK_BYTES // (8 * max(1, width)))

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            apart = _distances(_matrix(df["vector"], width), centres)
            pivot = apart.argmin(1)
            yield df.assign(pivot=pivot, distance=apart[np.arange(len(df)), pivot])

    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of rows with one pivot, in the order of their distances."""
        for df in batches:
            for pivot, ring in df.groupby("pivot", sort=False):
                for start in range(0, len(ring), rows_per_block):
                    part = ring.iloc[start:start + rows_per_block]
                    values = _matrix(part["vector"], width)
                    yield pd.DataFrame([{
                        "pivot": pivot, "near": part["distance"].min(), "far": part["distance"].max(),
                        "norm": np.sqrt((values.astype(float) ** 2).sum(1).max()),
                        "ids": part["vec_id"].to_numpy(np.int64).tobytes(), "vectors": values.tobytes()}])

    def keyed(df: DataFrame) -> DataFrame:
        return (df.mapInPandas(key, "vec_id long, vector array<long>, pivot int, distance double")
                .repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
                .mapInPandas(block, _BLOCK))

    index = stored(keyed(vectors), "vector-index")
    # one row per pivot: how far its rings reach, and their longest vector
    reach = {r["pivot"]: r for r in index.groupBy("pivot").agg(
        F.min("near").alias("near"), F.max("far").alias("far"), F.max("norm").alias("norm")).collect()}

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query block once for every pivot where one of its queries can
        still find a vector, with the scores to beat."""
        for df in batches:
            for ids, values in zip(df["ids"], df["vectors"]):
                own = np.frombuffer(ids, np.int64)
                asked = np.frombuffer(values, np.int64).reshape(len(own), width)
                scores = _products(asked, seeds).astype(float)
                scores[own[:, None] == seed_ids] = -np.inf
                beat = np.sort(scores, 1)[:, -k] if scores.shape[1] >= k else np.full(len(own), -np.inf)
                apart = _distances(asked, centres)
                for pivot, r in reach.items():
                    open_ = _reachable(asked, apart[:, pivot], r["near"], r["far"], r["norm"]) >= beat
                    if open_.any():
                        yield pd.DataFrame([{"pivot": pivot, "query_ids": own[open_].tobytes(),
                                             "queries": asked[open_].tobytes(), "beat": beat[open_].tobytes()}])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            for r in df.itertuples():
                own, ids = np.frombuffer(r.query_ids, np.int64), np.frombuffer(r.ids, np.int64)
                asked = np.frombuffer(r.queries, np.int64).reshape(len(own), width)
                beat = np.frombuffer(r.beat, float)
                apart = _distances(asked, centres[r.pivot:r.pivot + 1])[:, 0]
                open_ = np.flatnonzero(_reachable(asked, apart, r.near, r.far, r.norm) >= beat)
                if not len(open_):
                    continue
                scores = _products(asked[open_], np.frombuffer(r.vectors, np.int64).reshape(len(ids), width))
                q, v = np.nonzero((scores >= beat[open_][:, None]) & (own[open_][:, None] != ids))
                found = pd.DataFrame({"query_id": own[open_][q], "vec_id": ids[v], "score": scores[q, v]})
                yield (found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                       .groupby("query_id", sort=False).head(k))

    routed = keyed(queries).mapInPandas(route, "pivot int, query_ids binary, queries binary, beat binary")
    found = routed.join(index, "pivot").mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """For each ``every``-th embedding, the ``k`` others that score highest, with
    components in steps of 1/64. Vectors with a null, infinite or NaN component
    are left out."""
    component = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(component(x)) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(component(x) * 64)).alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
