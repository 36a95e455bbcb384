"""BPE encoding by dynamic programming over prefixes, and decoding.

BPE gives every prefix of a word exactly one last token. So the encoder walks a
word once from left to right and stores that token for each prefix: among the
vocabulary's tokens that end there (an automaton over the vocabulary lists them),
it is the one that follows the last token of the shorter prefix without any merge
across their border ever having come first. Back-pointers from the word's end then
give the ids. The work is linear in a word's length; nothing is merged step by step.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tokens import (Recent, WordIds, documents_of, encoder, id_and_text, in_batches,
                                 share_tokenizer, tokenizer_path)
from tidemark.sources.tables import read_table

_END = " "  # stands for the end-of-word mark; no piece holds a blank


class PrefixEncoder:
    """Encodes a piece (spelled in byte characters) without running merges."""

    def __init__(self, spec: str):
        import ahocorasick

        model = json.loads(spec)["model"]
        mark = model["end_of_word_suffix"]
        vocab = {t.removesuffix(mark) + _END * t.endswith(mark): i for t, i in model["vocab"].items()}
        self._rank: dict[int, int] = dict.fromkeys(vocab.values(), -1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            pair = tuple(model["vocab"][t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = model["vocab"]["".join(merge.split(" ") if isinstance(merge, str) else merge)]
            self._merged.setdefault(pair, rank)
            if whole not in self._parts:
                self._rank[whole], self._parts[whole] = rank, pair
        self._tokens = ahocorasick.Automaton()
        for token, i in vocab.items():
            self._tokens.add_word(token, (len(token), i))
        self._tokens.make_automaton()
        self._adjacent = Recent(lambda pair: self._compatible(*pair), 500_000)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side: undo their merges, latest
        first, and see that no merge across the border was due while both of
        its sides were there. Among equal merges the leftmost comes first."""
        left_until = right_until = math.inf
        while True:
            across = self._merged.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            made_left, made_right = self._rank[left], self._rank[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left_until, left = made_left, self._parts[left][1]
            else:
                right_until, right = made_right, self._parts[right][0]

    def __call__(self, piece: str) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(piece) + 2)
        for end, (size, token) in self._tokens.iter(piece + _END):
            if last[end + 1] is None:
                start = end + 1 - size
                if start == 0 or last[start] and self._adjacent[last[start][1], token]:
                    last[end + 1] = (start, token)
        ids, at = [], len(piece) + 1
        while at:
            at, token = last[at]
            ids.append(token)
        return ids[::-1]


def _word_encoder(spec: str) -> WordIds:
    return WordIds(spec, PrefixEncoder(spec))


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids array<int>) of every text, as the ``tokenizers`` library
    encodes it without special tokens added. ``tokenizer`` is a vocabulary file's
    path. A null or blank text has no ids; rows with equal or null doc_id each
    keep their own row."""
    spec = share_tokenizer(docs.sparkSession, tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        ids = encoder(spec, _word_encoder)
        rows = ((len(b), (doc, np.frombuffer(b, "<i4"))) for doc, text in documents_of(batches)
                for b in [ids.text(text)])
        yield from in_batches(rows, schema)

    return id_and_text(docs, id_column, text_column).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str, ids_column: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with a column ``into``: the tokens of ``ids_column`` as the
    library's decode() joins them for a vocabulary without a decoder, by one blank.
    Null ids give an empty text; a column already named ``into`` is replaced."""
    spec = share_tokenizer(encoded.sparkSession, tokenizer)
    kept = encoded.drop(into)
    schema = T.StructType([*kept.schema.fields, T.StructField(into, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec, _token_texts)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = [" ".join(map(tokens.__getitem__, ids or ())) for ids in part.column(ids_column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, into])

    return kept.mapInArrow(run, schema)


def _token_texts(spec: str) -> dict[int, str]:
    content = json.loads(spec)
    return ({i: t for t, i in content["model"]["vocab"].items()}
            | {t["id"]: t["content"] for t in content["added_tokens"]})


def encoding_round_trip(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, to
    compare tokenizations of a corpus without keeping the ids."""
    path = tokenizer or tokenizer_path("word_bpe_49k.json")
    decoded = decode(encode(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
