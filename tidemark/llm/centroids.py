"""Exact k-means on integer vectors, by dictionaries of subvectors.

Vectors in small integer steps repeat themselves in every few dimensions. They are
stored in segments: per pair of dimensions, the distinct subvectors of the segment
and for each vector the code of its own. A round measures every subvector
once against each centroid and sums these partial distances by code; all numbers are
integers, so the distances are exact. Segments are bounded in size, and only sums per
centroid leave them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.sources.tables import read_table

BLOCK = 2               # dimensions of a subvector
SEGMENT = 1 << 16       # vectors that share their dictionaries
LARGEST = 1 << 26       # components up to which squared distances fit in 64 bits
_SEGMENT = "ids binary, codes binary, subvectors binary, sizes array<int>"


def _encode(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A segment: codes by block and vector, and the blocks' subvectors one after another."""
    if max(vectors.max(), -vectors.min()) > LARGEST:
        raise OverflowError(f"a component exceeds {LARGEST}")
    codes, subvectors = [], []
    for k in range(0, vectors.shape[1], BLOCK):
        part = vectors[:, k:k + BLOCK]
        low = part.min(0)
        widths = part.max(0) - low + 1
        key = np.ravel_multi_index(tuple((part - low).T), tuple(widths))
        _, first, code = np.unique(key, return_index=True, return_inverse=True)
        codes.append(code.astype(np.uint16))
        subvectors.append(part[first])
    return {"ids": ids.tobytes(), "codes": np.array(codes).tobytes(), "subvectors": b"".join(s.tobytes() for s in subvectors),
            "sizes": [len(s) for s in subvectors]}


def _segments(width: int):
    schema = pa.schema([("ids", pa.binary()), ("codes", pa.binary()), ("subvectors", pa.binary()), ("sizes", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segment():
            vectors = np.concatenate([v for _, v in held])
            return pa.RecordBatch.from_pylist([_encode(np.concatenate([i for i, _ in held]), vectors)], schema)

        held, n = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SEGMENT):
                part = batch.slice(start, SEGMENT)
                if n + part.num_rows > SEGMENT:  # codes have 16 bits
                    yield segment()
                    held, n = [], 0
                held.append((part.column("vec_id").to_numpy(), part.column("vector").flatten().to_numpy().reshape(-1, width)))
                n += part.num_rows
        if held:
            yield segment()

    return run


def _nearest(row, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Per vector of a segment its nearest centroid (of equal ones the first) and the
    squared distance; and the dictionaries with their codes."""
    sizes = np.array(row["sizes"])
    codes = np.frombuffer(row["codes"], np.uint16).reshape(len(sizes), -1)
    flat = np.frombuffer(row["subvectors"], np.int64)
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    blocks, at = [], 0
    for k, (size, code) in enumerate(zip(sizes, codes)):
        part = centroids[:, k * BLOCK:(k + 1) * BLOCK]
        entries = flat[at:at + size * part.shape[1]].reshape(size, part.shape[1])
        at += entries.size
        total += ((entries[:, None] - part) ** 2).sum(2)[code]
        blocks.append((entries, code))
    nearest = total.argmin(1)
    return nearest, total[np.arange(len(nearest)), nearest], blocks


def _sums(centroids: np.ndarray):
    """Per centroid the number of its vectors and the sum of each component, from how
    often each code occurs among them. The number stands as component -1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        for batch in batches:
            for row in batch.to_pylist():
                nearest, _, blocks = _nearest(row, centroids)
                sums = [np.bincount(nearest, minlength=k)]
                for entries, code in blocks:
                    times = np.bincount(nearest * len(entries) + code, minlength=k * len(entries))
                    sums += list((times.reshape(k, -1) @ entries).T)
                cluster, component = np.meshgrid(np.arange(k), np.arange(-1, len(sums) - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.ravel(), pa.int64()) for x in (cluster, component, np.array(sums))],
                    names=["cluster", "component", "total"])

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nearest, distance, _ = _nearest(row, centroids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["ids"], np.int64)), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                    names=["vec_id", "cluster", "distance"])

    return run


def cluster(vectors: DataFrame, width: int, clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector, and the final centroids.

    ``vectors``: vec_id and ``vector``, an array of ``width`` integers without nulls, of at
    most 2**26 in size; a larger one fails the job, as its distances would not fit.
    The first centroids are the ``clusters`` vectors whose id has the smallest SHA-256 hash
    (all vectors, if fewer). Each round assigns every vector to the nearest centroid (ties:
    the smaller number) and moves the centroids to their vectors' mean, rounded down;
    a centroid without vectors stays. Rows without a vec_id are left out; rows that
    repeat one are vectors of their own. An empty table has no clusters."""
    vectors = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    first = (vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector")
             .limit(clusters).collect())
    segments = stored(vectors.mapInArrow(_segments(width), _SEGMENT), "vector-segments")
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), width)
    for _ in range(rounds if first else 0):
        sums = (segments.mapInArrow(_sums(centroids), "cluster long, component long, total long")
                .groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
        total = {(r["cluster"], r["component"]): int(r["total"]) for r in sums}
        centroids = np.array([[total[c, k] // total[c, -1] for k in range(width)] if total.get((c, -1)) else old
                              for c, old in enumerate(centroids.tolist())], np.int64)
    return segments.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with components in steps of 1/64. Only embeddings
    of 64 finite components are clustered."""
    whole = (F.size("embedding") == 64) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(whole).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    assigned, centroids = cluster(vectors, 64)
    assigned = stored(assigned, "assigned-vectors")
    # a row per centroid
    spread = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).cast("long").alias("inertia")).collect()}
    about = [(k, spread[k], sum(spread.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for k, c in enumerate(centroids.tolist()) if k in spread]
    facts = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                                "centroid_sha256")
