"""Packing tokenized documents into training sequences of a fixed length.

Each task packs its own documents online and in bounded space: a fixed number of
windows is open at a time. A document's full-length parts leave as sequences of
their own; the rest goes into the window that it fills best. When none has room,
the fullest is topped up with the document's head and leaves full. What is open
at a task's end is merged into full windows, and the one remainder of each task
(less than a sequence) is merged with those of the others, so only the very last
sequence of the corpus is short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import (documents_of, encoder, id_and_text, in_batches, share_tokenizer,
                                 tokenizer_path)
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

_REMAINDERS = 1 << 62  # sequence numbers from here on hold what tasks had left


class OpenWindows:
    """Open windows of ``length`` ids, at most ``limit`` at a time. A piece is
    (document, first id in it, ids, document's size); ids are 4 bytes each."""

    def __init__(self, length: int, limit: int, emit: Callable[[list], None]):
        self._length, self._limit, self._emit = length, limit, emit
        self._open: list[tuple[int, list]] = []

    def add(self, doc, ids: bytes, limit: int | None = None) -> None:
        self._place((doc, 0, ids, len(ids) // 4), self._limit)

    def _place(self, piece: tuple, limit: int) -> None:
        doc, start, ids, size = piece
        while ids:
            n = len(ids) // 4
            if n >= self._length:
                room, held, at = self._length, [], None
            else:
                fitting = [(self._length - used, k) for k, (used, _) in enumerate(self._open)
                           if self._length - used >= n]
                if fitting:
                    room, at = min(fitting)
                elif len(self._open) < limit:
                    self._open.append((0, []))
                    room, at = self._length, len(self._open) - 1
                else:
                    room, at = min((self._length - used, k) for k, (used, _) in enumerate(self._open))
                held = self._open[at][1]
            taken = min(room, n)
            held.append((doc, start, ids[:4 * taken], size))
            if taken == room:
                self._emit(held)
                if at is not None:
                    self._open.pop(at)
            else:
                self._open[at] = (self._length - room + taken, held)
            start, ids = start + taken, ids[4 * taken:]

    def close(self) -> list:
        """Merge the open windows into full ones; the pieces of the remainder."""
        held = [p for _, pieces in sorted(self._open, key=lambda w: -w[0]) for p in pieces]
        self._open = []
        for piece in held:
            self._place(piece, 1)
        return self._open[0][1] if self._open else []


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, open_windows: int = 32,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence: doc_id, start (the
    document's ids before it), length, doc_tokens, sequence_id, offset (in the
    sequence) and ids (little-endian 32-bit integers).

    ``tokenizer`` is a vocabulary file's path; ``end_id`` follows every document,
    so a null or empty text is one id. Every id lies in exactly one piece. Rows
    with equal or null doc_id are packed as documents of their own. The packed
    sequences are written to the session's shared folder and read back."""
    spark = docs.sparkSession
    spec = share_tokenizer(spark, tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(spec), end_id.to_bytes(4, "little")
        task = TaskContext.get().partitionId()
        full: list[list] = []
        windows = OpenWindows(length, open_windows, full.append)
        number = task << 32

        def rows(pieces: list, sequence: int):
            offset = 0
            for doc, start, ids, size in pieces:
                n = len(ids) // 4
                yield len(ids), (doc, start, n, size, sequence, offset, ids)
                offset += n

        def packed():
            nonlocal number
            for doc, text in documents_of(batches):
                windows.add(doc, words.text(text) + end)
                for pieces in full:
                    yield from rows(pieces, number)
                    number += 1
                full.clear()
            rest = windows.close()
            for pieces in full:
                yield from rows(pieces, number)
                number += 1
            yield from rows(rest, _REMAINDERS + task)

        yield from in_batches(packed(), schema)

    folder = new_work_dir(spark, "packed")
    (id_and_text(docs, id_column, text_column)
     .mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
     .write.option("compression", "zstd").parquet(folder))
    written = spark.read.parquet(folder)
    return (written.where(F.col("sequence_id") < _REMAINDERS)
            .unionByName(_merge_remainders(written.where(F.col("sequence_id") >= _REMAINDERS), length)))


def _merge_remainders(pieces: DataFrame, length: int) -> DataFrame:
    """Lay the tasks' remainders end to end and cut them into sequences. Each
    task has one remainder of less than ``length`` ids, so one row per task is
    ordered to find where it starts."""
    begins = (pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"))
              .select("sequence_id", (F.sum("n").over(Window.orderBy("sequence_id")) - F.col("n")).alias("before")))
    placed = pieces.join(begins, "sequence_id").withColumn("at", F.col("before") + F.col("offset"))
    # a piece is shorter than a sequence, so it crosses one border at most
    room = F.lit(length) - F.col("at") % length
    cut = F.when(F.col("length") > room, F.array(F.struct(F.lit(0).alias("skip"), room.alias("n")),
                                                 F.struct(room.alias("skip"), (F.col("length") - room).alias("n")))) \
        .otherwise(F.array(F.struct(F.lit(0).cast("long").alias("skip"), F.col("length").alias("n"))))
    part = placed.withColumn("part", F.explode(cut))
    at = F.col("at") + F.col("part.skip")
    return part.select(
        "doc_id", (F.col("start") + F.col("part.skip")).alias("start"), F.col("part.n").alias("length"), "doc_tokens",
        (F.lit(_REMAINDERS) + F.floor(at / length)).alias("sequence_id"), (at % length).alias("offset"),
        F.substring("ids", (4 * F.col("part.skip") + 1).cast("int"), (4 * F.col("part.n")).cast("int")).alias("ids"))


def packed_documents(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's ids lie in the packed sequences, with a checksum
    of each piece."""
    packed = pack(read_table(spark, data_dir, "documents"), tokenizer or tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
