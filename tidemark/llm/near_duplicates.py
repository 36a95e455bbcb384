"""Groups of nearly equal documents, found with a forest of sorted signatures.

Every document has one MinHash signature per tree. A tree sorts the documents by
their signatures, so that alike ones, which share a long prefix, come to stand next
to each other. Where few documents share a short prefix, all of them are compared;
in a crowded region the prefix gets longer until few are left, and the neighbours in
the order are compared first. That joins most of a region; its documents that are still
in different groups are then all compared by longer sketches. Every link is confirmed
on the full sets of word shingles.

Documents with the same set are one node, whatever their number. Candidates are
confirmed a few per document first; those inside a group that already hangs together
cannot change it and are passed over.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import components
from tidemark.llm.shingles import shingle_hashes
from tidemark.llm.storage import stored
from tidemark.llm.tokens import Recent, documents_of, id_and_text, in_batches
from tidemark.sources.tables import read_table

TREES = 20
DEPTH = 6           # hashes in a tree's signature
SHORTEST = 4        # hashes that candidates share at least
CROWD = 8           # documents up to which a region is compared completely at once
SKETCH = 1024       # hashes, a byte of each, that tell alike documents of a crowded region
BLOCK = 4096        # documents of a crowded region that meet as many others in one piece,
BLOCK_SHINGLES = 5_000_000  # as long as they have no more shingles than this

_r = np.random.default_rng(11)
_SEEDS = _r.integers(0, 2 ** 63, TREES * DEPTH, np.uint64)
_FACTORS = _r.integers(0, 2 ** 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_SEEDS = _r.integers(0, 2 ** 63, SKETCH, np.uint64)
_SKETCH_FACTORS = _r.integers(0, 2 ** 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)


def _lowest(shingles: np.ndarray, seeds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of a set for each seed."""
    lowest = np.full(len(seeds), 2 ** 32 - 1, np.uint64)
    step = 2048 * TREES * DEPTH // len(seeds)
    for k in range(0, len(shingles), step):
        part = (shingles[k:k + step, None] ^ seeds) * factors >> np.uint64(32)
        lowest = np.minimum(lowest, part.min(0))
    return lowest


def _signature(shingles: np.ndarray) -> bytes:
    return _lowest(shingles, _SEEDS, _FACTORS).astype(">u4").tobytes()


def _describe(size: int):
    """Per document: the size of its shingle set, a digest of it and signatures."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()),
                        ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for doc, text in documents_of(batches):
                s = np.unique(shingle_hashes(text, size))
                yield 500, (doc, len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None,
                            _signature(s) if len(s) else None)

        yield from in_batches(rows(), schema)

    return run


def _neighbours(percent: int):
    """Candidate pairs among documents in the order of one or more trees; and, with
    ``region`` set, each document of a crowded region as a pair with itself."""
    def pairs(keys: list[bytes], rows: list[tuple], depth: int) -> Iterator[tuple]:
        """Pairs in a region whose documents share the first ``depth`` hashes."""
        if len(rows) <= CROWD:
            yield from ((a, b) for k, a in enumerate(rows) for b in rows[:k])
            return
        yield from zip(rows[1:], rows)
        if depth == DEPTH:
            yield from zip(rows[2:], rows)
            return
        end = 4 + 4 * (depth + 1)
        start = 0
        for k in range(1, len(rows) + 1):
            if k == len(rows) or keys[k][:end] != keys[start][:end]:
                if k - start > 1:
                    yield from pairs(keys[start:k], rows[start:k], depth + 1)
                start = k

    def emit(keys, rows, carried):
        for (a, n), (b, m) in pairs(keys, rows, SHORTEST):
            if a != b and 100 * min(n, m) >= percent * max(n, m):  # sets of other sizes cannot be linked
                yield 16, (min(a, b), max(a, b), None, None)
        if carried or len(rows) > CROWD:
            yield from ((44, (node, node, keys[0][:4 + 4 * SHORTEST], size)) for node, size in rows[carried:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            keys, rows, carried = [], [], 0
            for key, node, size in documents_of(batches):
                same = keys and key[:4 + 4 * SHORTEST] == keys[0][:4 + 4 * SHORTEST]
                if keys and (not same or len(keys) == 100_000):
                    yield from emit(keys, rows, carried)
                    keys, rows, carried = (keys[-1:], rows[-1:], 1) if same else ([], [], 0)
                keys.append(key)
                rows.append((node, size))
            if keys:
                yield from emit(keys, rows, carried)

        yield from in_batches(found(), pa.schema([("a", pa.int64()), ("b", pa.int64()), ("region", pa.binary()),
                                                ("size", pa.int64())]))

    return run


def _alike(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets share so much of what both hold."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(other) - common)


def _confirm(percent: int):
    """Keep the pairs whose sets are alike enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for a, b, one, other in documents_of(batches):
                if _alike(_unpacked(one), _unpacked(other), percent):
                    yield 16, (a, b)

        yield from in_batches(rows(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def _root(joined: dict[int, int], group: int) -> int:
    while joined[group] != group:
        joined[group] = group = joined[joined[group]]
    return group


def _packed(hashes: np.ndarray) -> bytes:
    """A set of hashes in six bytes each, which keep them apart within two documents."""
    return np.unique(hashes >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((SKETCH + len(s), (node, _lowest(_unpacked(s), _SKETCH_SEEDS, _SKETCH_FACTORS).astype(np.uint8).tobytes(), s))
            for node, s in documents_of(batches))
    yield from in_batches(rows, pa.schema([("node", pa.int64()), ("sketch", pa.binary()), ("shingles", pa.binary())]))


def _across(percent: int):
    """Links that join groups of documents in one piece: less than there are documents.
    Two documents are compared on their full sets if their sketches agree as far as those
    of linked ones do and nothing has joined their groups yet. Rows come ordered by piece."""
    share = percent / 100
    least = SKETCH * share - 4.5 * (SKETCH * share * (1 - share)) ** 0.5

    def links(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        sizes = Counter(group for _, group, *_ in rows)
        rows.sort(key=lambda r: (-sizes[r[1]], r[1]))  # the largest group is never compared with itself
        nodes, groups, sides = (np.array([r[k] for r in rows]) for k in range(3))
        sketches = np.frombuffer(b"".join(r[3] for r in rows), np.uint8).reshape(-1, SKETCH)
        sets = Recent(lambda k: _unpacked(rows[k][4]), 1024)
        two_sided = sides.min() != sides.max()
        joined = {g: g for g in sizes}
        start = 0
        for k in range(sizes[groups[0]], len(rows)):
            if groups[k] != groups[k - 1]:
                start = k
            others = np.flatnonzero(sides[:start] != sides[k]) if two_sided else np.arange(start)
            for part in np.array_split(others, len(others) // 2048 + 1):
                agree = np.count_nonzero(sketches[part] == sketches[k], axis=1)
                near = np.flatnonzero(agree >= least)
                for at in part[near[np.argsort(-agree[near], kind="stable")]].tolist():  # the likeliest first
                    mine, theirs = _root(joined, int(groups[k])), _root(joined, int(groups[at]))
                    if mine != theirs and _alike(sets[k], sets[at], percent):
                        joined[mine] = theirs
                        yield int(nodes[k]), int(nodes[at])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((16, (min(a, b), max(a, b))) for _, piece in groupby(documents_of(batches), key=lambda r: r[0])
                for a, b in links([r[1:] for r in piece]))
        yield from in_batches(rows, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct), component_id (the
    smallest doc_id among those it is linked to, over any number of links) and kept
    (whether that is its own).

    Two documents are linked if they share at least ``percent`` of the distinct
    ``shingle``-word runs of both. A pair at 80 per cent is missed by all trees with
    a probability below 0.0001, a closer one less often. Null, empty and blank texts are
    linked with nothing. Rows without a doc_id are left out; rows that repeat one
    are repeated in the result."""
    text = id_and_text(docs, id_column, text_column).where("doc_id is not null")
    described = stored(text.mapInArrow(_describe(shingle), "doc_id long, n_shingles long, same binary, signature binary"),
                       "signatures")
    nodes = stored(described.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size")),
        "distinct-documents")
    trees = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substring(
        "signature", 4 * DEPTH * t + 1, F.lit(4 * DEPTH))))
    order = nodes.select("node", "size", trees.alias("tree", "key")).select(
        F.concat(F.unhex(F.lpad(F.hex("tree"), 8, "0")), "key").alias("key"), "node", "size")
    found = stored(order.repartitionByRange(F.substring("key", 1, 4 + 4 * SHORTEST)).sortWithinPartitions("key", "node")
                   .mapInArrow(_neighbours(percent), "a long, b long, region binary, size long"), "neighbours")
    candidates = stored(found.where("region is null").groupBy("a", "b").agg(F.count("*").alias("trees")), "candidates")
    crowds = found.where("region is not null").select("region", F.col("a").alias("node"), "size")

    compared = found.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(text.join(compared, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        _sets(shingle), "node long, shingles binary"), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        one, other = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
        return (pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", "of_a", "of_b")
                .mapInArrow(_confirm(percent), "a long, b long"))

    # each document's smallest candidate; then the likeliest between two groups; then all between groups, and those of
    # crowded regions with the document that has most links there; then what joins the groups that crowded
    # regions still have
    links = stored(confirmed(candidates.groupBy("b").agg(F.min("a").alias("a"))), "links")
    groups = stored(components(links), "groups")
    between = _between(candidates, groups)
    best = between.groupBy("one", "other").agg(F.max_by(F.struct("a", "b"), F.struct("trees", "a", "b")).alias("pair"))
    for chosen in (lambda: confirmed(best.select("pair.*")),
                   lambda: confirmed(_between(candidates, groups).select("a", "b").union(
                       _with_centres(_apart(crowds, groups), links)).distinct()),
                   lambda: _joining(_apart(crowds, groups), sets, percent)):
        found = stored(chosen(), "links")
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = stored(components(links), "groups")

    member = described.select("doc_id", "n_shingles", "same").join(nodes.select("same", "node"), "same", "left")
    component = F.coalesce("component", "node", "doc_id")
    return (member.join(groups.withColumnRenamed("id", "node"), "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((len(s), (doc, s)) for doc, text in documents_of(batches)
                for s in [_packed(shingle_hashes(text, size))])
        yield from in_batches(rows, pa.schema([("node", pa.int64()), ("shingles", pa.binary())]))

    return run


def _between(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidates whose documents are not in one group yet, with both groups."""
    for c, name in (("a", "ga"), ("b", "gb")):
        candidates = candidates.join(groups.select(F.col("id").alias(c), F.col("component").alias(name)), c, "left") \
            .withColumn(name, F.coalesce(name, c))
    return candidates.where("ga <> gb").withColumn("one", F.least("ga", "gb")).withColumn("other", F.greatest("ga", "gb"))


def _apart(crowds: DataFrame, groups: DataFrame) -> DataFrame:
    """Regions whose documents are not all in one group yet: region, node, size, group."""
    now = crowds.join(groups.select(F.col("id").alias("node"), "component"), "node", "left").select(
        "region", "node", "size", F.coalesce("component", "node").alias("group"))
    several = now.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return now.join(several.select("region"), "region")


def _with_centres(apart: DataFrame, links: DataFrame) -> DataFrame:
    """Every document with the one of its region that has most links: copies of one
    original are often less like each other than like the original."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    centres = (apart.join(degrees, "node").groupBy("region")
               .agg(F.max(F.struct("degree", "node", "group")).alias("centre")))
    return (apart.join(centres, "region").where("group <> centre.group")
            .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())


def _joining(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links between documents of different groups in one region that join them. A
    region of many or long documents is cut into blocks, and each two blocks meet in a piece of their own."""
    apart = stored(apart, "regions-apart")
    known = sets.join(apart.select("node").distinct(), "node", "left_semi").mapInArrow(
        _sketches, "node long, sketch binary, shingles binary")
    sizes = apart.groupBy("region").agg(F.count("*").alias("n"), F.sum("size").alias("all"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("all") / BLOCK_SHINGLES)).cast("int")
    met = (apart.join(sizes, "region").withColumn("side", F.pmod(F.xxhash64("node"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .withColumn("piece", F.concat_ws("/", F.hex("region"), F.least("side", "other"), F.greatest("side", "other"))))
    return (met.join(known, "node").select("piece", "node", "group", "side", "sketch", "shingles")
            .repartition("piece").sortWithinPartitions("piece").mapInArrow(_across(percent), "a long, b long").distinct())


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word runs."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
