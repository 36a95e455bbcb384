"""Tokenizing whole texts with a word-level BPE vocabulary.

The vocabulary (a ``tokenizers`` JSON file) lower-cases, drops white space and
never merges across it, nor across the borders between letters, digits and signs.
So a text's ids are the ids of these pieces, one after the other. Every distinct piece
is encoded once and remembered, which makes long corpora several times cheaper than
encoding text by text. Remembered pieces are bounded in number; a forgotten one is
encoded again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output rows are handed back to Spark in batches of about this many bytes.
BATCH_BYTES = 16 << 20

# Texts of these characters are lower-cased and split here. Of others, every word with
# a character beside these goes through the tokenizer's own normalizer and splitter.
_COMMON = re.compile("[ -~\t-\rÀ-ÖØ-öø-ÿ]*")
_PIECE = re.compile("[a-zß-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^a-z0-9ß-öø-ÿ \t-\r]+")


class Recent(dict):
    """Remembers what ``make`` returned for recently used keys: the newest
    ``limit`` keys, and those of the generation before as long as they recur."""

    def __init__(self, make: Callable, limit: int = 250_000):
        super().__init__()
        self._make, self._limit, self._older = make, limit, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


def _byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    itself = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b) if b in itself else chr(next(others)) for b in range(256))


class WordIds:
    """Ids of a text (UTF-8 bytes) as little-endian 32-bit integers. BPE works on
    pieces of words, spelled in byte characters; ``encode_piece`` gives a piece's
    ids, by default through the ``tokenizers`` library. Whole words are remembered
    only from texts with unusual characters."""

    def __init__(self, spec: str, encode_piece: Callable[[str], list[int]] | None = None):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(spec)
        self._added = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
        self._find_added = re.compile("|".join(map(re.escape, self._added)) or "(?!)")
        self._spelling = dict(enumerate(_byte_characters()))
        model = self._library.model
        self._encode = encode_piece or (lambda piece: [t.id for t in model.tokenize(piece)])
        self._pieces = Recent(self._piece, 400_000)
        self._words = Recent(self._word, 300_000)

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece of common characters."""
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self._spelling)
        return array("I", self._encode(piece)).tobytes()

    def _common(self, text: str) -> bytes | None:
        """Ids of a text of common characters without added tokens; else None."""
        if _COMMON.fullmatch(text) and not any(token in text for token in self._added):
            return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text.lower())))
        return None

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if (common := self._common(text)) is not None:
            return common
        ids: list[int] = []
        end = 0
        for found in self._find_added.finditer(text):
            ids += [*self._unusual(text[end:found.start()]), self._added[found[0]]]
            end = found.end()
        return array("I", ids + self._unusual(text[end:])).tobytes()

    def _unusual(self, text: str) -> list[int]:
        """Ids of any text without added tokens, normalized and split by the library."""
        plain = self._library.normalizer.normalize_str(text) if text else ""
        pieces = self._library.pre_tokenizer.pre_tokenize_str(plain) if plain else []
        return [i for piece, _ in pieces for i in self._encode(piece)]

    def text(self, text: bytes | None) -> bytes:
        text = text or b""
        common = self._common(text.decode())
        return b"".join(map(self._words.__getitem__, text.split())) if common is None else common


_ENCODERS: dict = {}


def encoder(shared_spec, make: Callable[[str], WordIds] = WordIds) -> WordIds:
    """This Python worker's encoder for a broadcast vocabulary; it is kept from
    task to task, with the words that it remembers."""
    spec = shared_spec.value
    key = (make, hash(spec))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = make(spec)
    return _ENCODERS[key]


def forget_encoder() -> None:
    """Free the memory that this Python worker's encoder holds, for other work."""
    _ENCODERS.clear()


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """The vocabulary file's content, broadcast: a file of the driver's need not
    exist on the executors, and its size does not depend on the data."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the two columns that tokenizing reads, so that no other column's
    name can clash; text as UTF-8 bytes."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").cast("binary").alias("text"))


def in_batches(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of about BATCH_BYTES from (size in bytes, row) pairs."""
    held, size = [], 0
    for n, row in rows:
        held.append(row)
        size += n + 64
        if size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches as tuples, a few hundred at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns))
