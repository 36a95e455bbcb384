"""Clustering against plain k-means on integers, on vectors made up for these tests."""

import hashlib
import random

import pytest

from tidemark.llm.centroids import cluster, embedding_clusters

R = random.Random(2)


def plain(vectors, k, rounds):
    """Clusters and centroids of (id, vector) pairs, by the definition."""
    centres = [v for _, v in sorted(vectors, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    apart = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (apart(v, centres[c]), c))
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in vectors:
            members[nearest(v)].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for c, m in zip(centres, members)]
    return sorted((i, nearest(v), apart(v, centres[nearest(v)])) for i, v in vectors), centres


@pytest.mark.parametrize("n, width, size", [(300, 6, 9), (300, 5, 2), (40, 1, 3), (200, 4, 2 ** 26), (3, 2, 5)])
def test_clusters_equal_plain_k_means(spark, n, width, size):
    vectors = [(i, [R.randint(-size, size) for _ in range(width)]) for i in range(n)]
    vectors += vectors[:2]  # repeated rows count twice
    rows = spark.createDataFrame([(i, v, "clash") for i, v in vectors] + [(None, [0] * width, None)],
                                 "vec_id long, vector array<long>, cluster string").repartition(3)
    got, centres = cluster(rows, width, clusters=5, rounds=3)
    want, want_centres = plain(vectors, 5, 3)
    assert sorted(map(tuple, got.collect())) == want and centres.tolist() == want_centres


def test_no_vectors_no_clusters(spark):
    got, centres = cluster(spark.createDataFrame([], "vec_id long, vector array<long>"), 4)
    assert got.isEmpty() and len(centres) == 0


def test_components_that_do_not_fit_fail(spark):
    with pytest.raises(Exception, match="exceeds"):
        cluster(spark.createDataFrame([(1, [2 ** 27])], "vec_id long, vector array<long>"), 1)


def test_embeddings_that_are_not_whole_are_left_out(spark, tmp_path):
    good = [[x / 8 + i for x in range(64)] for i in range(4)]
    rows = [*enumerate(good), (10, None), (11, [1.0]), (12, [None] * 64), (13, [float("nan")] * 64), (14, [float("inf")] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = embedding_clusters(spark, str(tmp_path)).collect()
    assert sorted(r.vec_id for r in got) == [0, 1, 2, 3]
    assert {(r.distance, r.cluster_inertia, r.inertia) for r in got} == {(0, 0, 0)}
    first = next(r for r in got if r.vec_id == 0)
    assert first.centroid_sha256 == hashlib.sha256(",".join(str(8 * x) for x in range(64)).encode()).hexdigest()
