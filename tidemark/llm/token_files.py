"""A corpus as compressed token files.

``write_token_files`` tokenizes documents in ascending order of their id and
stores the ids as range-coded blocks that share one frequency table. A folder has

* ``blocks``: Parquet rows with the coded blocks. A row holds whole documents that
  follow each other, with their ids, sizes and the number of ids before the first.
* ``frequencies``: how often each token id occurs in the whole corpus.

Both are written by Spark, so they can lie in any store that Spark writes to, and
a lost task leaves nothing behind. Blocks decode independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import rans
from tidemark.llm.tokens import (BATCH_BYTES, documents_of, encoder, id_and_text, in_batches, share_tokenizer,
                                 tokenizer_path)
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

_BLOCK = pa.schema([
    ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("lanes", pa.int32()), ("stream", pa.binary()), ("positions", pa.list_(pa.int64())),
    ("states", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))])
_BLOCK_DDL = ("first long, doc_ids array<long>, sizes array<long>, lanes int, stream binary, "
              "positions array<long>, states array<binary>, checksums array<long>")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, block_tokens: int = 1 << 19,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, to ``folder``.

    ``tokenizer`` is a vocabulary file's path. A null or empty text is ``end_id``
    alone. Null document ids come first; rows with equal ids follow each other in
    the order of their texts. A block ends with the document that brings it to
    ``block_tokens`` ids."""
    spark = docs.sparkSession
    spec = share_tokenizer(spark, tokenizer)
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("first", pa.int64()), ("ids", pa.binary()),
                        ("seen", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, part = encoder(spec), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()

        def rows():
            first, held, size, counts = 0, [], 0, np.zeros(0, np.int64)
            for doc, text in documents_of(batches):
                ids = words.text(text) + end
                yield len(ids), (part, doc, first, ids, None, None)
                first += len(ids) // 4
                held.append(ids)
                size += len(ids)
                if size >= BATCH_BYTES:
                    counts, held, size = _counted(counts, held), [], 0
            if first:  # a last row holds how often the task has each id
                counts = _counted(counts, held)
                seen = np.flatnonzero(counts)
                yield 12 * len(seen), (part, None, first, None, seen, counts[seen])

        yield from in_batches(rows(), schema)

    unpacked = new_work_dir(spark, "tokens")
    (id_and_text(docs, id_column, text_column).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(tokenize, "part int, doc_id long, first long, ids binary, seen array<int>, counts array<long>")
     .write.option("compression", "zstd").parquet(unpacked))
    written = spark.read.parquet(unpacked)
    tokens = written.where("counts is null").select("part", "doc_id", "first", "ids")
    tasks = written.where("counts is not null")

    # one number per task tells where its documents begin in the corpus
    totals = tasks.select("part", "first").orderBy("part").collect()
    before = dict(zip([p for p, _ in totals], np.cumsum([0, *[n for _, n in totals]]).tolist()))

    (tasks.select("seen", "counts").mapInArrow(_summed_counts, "token int, n long").groupBy("token").agg(F.sum("n").alias("n"))
     .coalesce(1).write.parquet(f"{folder}/frequencies"))
    table = spark.sparkContext.broadcast(_frequency_table(spark, folder))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks():
            held: list[tuple] = []
            size, follows = 0, None
            for part, doc, first, ids in documents_of(batches):
                if held and (size >= block_tokens or (part, first) != follows):
                    yield _code_block(held, table.value)
                    held, size = [], 0
                held.append((before[part] + first, doc, ids))
                size += len(ids) // 4
                follows = (part, first + len(ids) // 4)
            if held:
                yield _code_block(held, table.value)

        yield from in_batches(blocks(), _BLOCK)

    tokens.mapInArrow(code, _BLOCK_DDL).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def _counted(counts: np.ndarray, ids: list[bytes]) -> np.ndarray:
    """``counts`` by token id, with those of more ids."""
    more = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(counts))
    more[:len(counts)] += counts
    return more


def _summed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per token id from the counts of several tasks."""
    sums = np.zeros(0, np.int64)
    for batch in batches:
        seen, counts = (batch[c].flatten().to_numpy() for c in ("seen", "counts"))
        now = np.zeros(max(len(sums), seen.max(initial=-1) + 1), np.int64)
        np.add.at(now, seen, counts)
        now[:len(sums)] += sums
        sums = now
    seen = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(sums[seen])], names=["token", "n"])


def _frequency_table(spark: SparkSession, folder: str) -> rans.Table | None:
    """The corpus's table; it has a row per token id at most, whatever the data."""
    rows = spark.read.parquet(f"{folder}/frequencies").toPandas()
    return rans.Table(rows["token"].to_numpy(), rows["n"].to_numpy()) if len(rows) else None


def _code_block(docs: list[tuple], table: rans.Table) -> tuple[int, tuple]:
    block = rans.encode(np.frombuffer(b"".join(ids for _, _, ids in docs), "<u4"), table)
    return len(block["stream"]), (
        docs[0][0], [d for _, d, _ in docs], [len(ids) // 4 for _, _, ids in docs], block["lanes"],
        block["stream"], block["positions"], block["states"], block["checksums"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in ``folder``: ``start`` counts the
    ids before it, ``ids`` are little-endian 32-bit integers. Fails on a block that
    does not match its checksums."""
    table = spark.sparkContext.broadcast(_frequency_table(spark, folder))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for k in range(batch.num_rows):
                    block = batch.slice(k, 1).to_pylist()[0]
                    sizes, start = block["sizes"], block["first"]
                    ids = memoryview(rans.decode(block, sum(sizes), table.value).tobytes())
                    at = 0
                    for doc, n in zip(block["doc_ids"], sizes):
                        yield 4 * n, (doc, start + at, bytes(ids[4 * at:4 * (at + n)]))
                        at += n

        yield from in_batches(rows(), schema)

    return spark.read.parquet(f"{folder}/blocks").mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents as token files, read those back, and list where each
    document's ids lie, with a checksum of them."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder,
                      tokenizer or tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
