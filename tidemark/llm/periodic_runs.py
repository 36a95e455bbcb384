"""Stretches of a text that repeat the same words over and over.

Such runs come from broken extraction and looping generators, and harm a model that
learns from them. A run with period q holds equal words q apart, so two places q apart
on a grid of step 3q lie in it, and how far both read alike in either direction gives its
exact ends. Over all periods the grids have about n log n places.

How far two places read alike is answered by a grammar of the texts (recompression):
blocks of one symbol and then pairs of symbols become new symbols, level by level,
and equal stretches get the same symbols but for their ends. A comparison climbs
to large symbols and descends again, passing whole blocks at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import documents_of, id_and_text, in_batches

REPEATS = 4             # a run is at least so many periods long,
SHORTEST = 6            # and so many words
_WORDS_AT_ONCE = 200_000
_CANDIDATES_AT_ONCE = 500_000


class Level:
    """One string of the grammar: its symbols, where each begins in the words, and
    the block of equal symbols it stands in."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray):
        self.symbols, self.starts = symbols, starts
        edges = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        self.blocks = np.concatenate([[0], edges])
        sizes = np.diff(self.blocks, append=len(symbols))
        self.first = np.repeat(self.blocks, sizes)
        self.end = np.repeat(self.blocks + sizes, sizes)

    def passed(self, one: np.ndarray, other: np.ndarray, back: bool) -> np.ndarray:
        """Words that both places pass over together: the rest of a block of equal
        symbols, where a symbol begins (``back``: ends) at both; else 0."""
        a, b = np.searchsorted(self.starts, one), np.searchsorted(self.starts, other)
        here = (self.starts[a] == one) & (self.starts[b] == other)
        a, b = a - back, b - back
        here &= self.symbols[a] == self.symbols[b]
        if back:
            return here * (one - self.starts[a - np.minimum(a - self.first[a], b - self.first[b])])
        return here * (self.starts[a + np.minimum(self.end[a] - a, self.end[b] - b)] - one)


def _names(one: np.ndarray, other: np.ndarray, fresh: int) -> np.ndarray:
    """Equal pairs of numbers get equal names, from ``fresh`` on."""
    return np.unique(one * (int(other.max(initial=0)) + 1) + other, return_inverse=True)[1] + fresh


def grammar(words: np.ndarray, ends: int) -> list[Level]:
    """The levels over ``words`` (numbers below 2**31), from the words themselves to
    a single symbol per text. Numbers below ``ends`` separate texts and are never merged."""
    levels = [Level(words, np.arange(len(words) + 1))]
    fresh = int(words.max()) + 1
    side = np.random.default_rng(5)
    while len(levels[-1].symbols) > 2 * ends and len(levels) < 100:
        below = levels[-1]
        symbols, starts = below.symbols[below.blocks], below.starts[below.blocks]
        sizes = below.end[below.blocks] - below.blocks
        several = np.flatnonzero(sizes > 1)
        symbols[several] = _names(symbols[several], sizes[several], fresh)
        fresh += len(several)
        # pairs whose left symbol is of one half of all symbols and whose right one is of the other
        half = (symbols * (2 * side.integers(2 ** 40) + 1) >> 20 & 1) + 2 * (symbols < ends)
        left = np.flatnonzero((half[:-1] == 0) & (half[1:] == 1))
        symbols[left] = _names(symbols[left], symbols[left + 1], fresh)
        fresh += len(left)
        kept = np.ones(len(symbols), bool)
        kept[left + 1] = False
        levels.append(Level(symbols[kept], np.append(starts[kept], len(words))))
    return levels


def common(levels: list[Level], one: np.ndarray, other: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words the texts have in common from two places on (``back``: before
    them). Exact: it ends only where two words differ."""
    length = np.zeros(len(one), np.int64)
    words, sign = levels[0].symbols, -1 if back else 1
    open_, top = np.flatnonzero(words[one - back] == words[other - back]), 1
    while len(open_):
        for level in [*levels[:top], *levels[:top - 1][::-1]]:
            so_far = sign * length[open_]
            length[open_] += level.passed(one[open_] + so_far, other[open_] + so_far, back)
        so_far = sign * length[open_] - back
        open_ = open_[words[one[open_] + so_far] == words[other[open_] + so_far]]
        top = min(2 * top, len(levels))
    return length


def _candidates(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods) where the words ``period`` apart are equal, on each period's
    grid. ``ends`` are the texts' ends, the longest text first."""
    sizes = np.diff(ends, prepend=0)
    found, n = [], 0
    for period in range(1, int(sizes[0]) // REPEATS + 1):
        # only texts that are long enough for this period
        end = ends[np.searchsorted(-sizes, -REPEATS * period, "right") - 1]
        step = (REPEATS - 1) * period
        at = np.flatnonzero(words[step:end - period:step] == words[step + period:end:step]) * step + step
        if len(at):
            found.append((at, np.full(len(at), period)))
            n += len(at)
        if n > _CANDIDATES_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*found)))
            found, n = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def runs_of(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    """Per text (a list of words), its runs as (start, length, period), by start and
    then period."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    # the separators 0, 1, ... stand before, between and after the texts
    numbers = defaultdict(count(len(texts) + 1).__next__)
    parts = [np.zeros(1, np.int64)]
    for k, which in enumerate(order, 1):
        parts += [np.fromiter(map(numbers.__getitem__, texts[which]), np.int64, len(texts[which])), np.array([k])]
    words = np.concatenate(parts)
    ends = np.cumsum([len(texts[which]) + 1 for which in order])
    runs: list[list] = [[] for _ in texts]
    if len(texts[order[0]]) < SHORTEST:
        return runs
    levels = grammar(words, len(texts) + 1)
    found = {}
    for at, period in _candidates(words, ends):
        start = at - common(levels, at, at + period, back=True)
        end = at + period + common(levels, at, at + period)
        long = np.flatnonzero(end - start >= np.maximum(SHORTEST, REPEATS * period))
        # periods come in ascending order, and a stretch belongs to its smallest
        for s, e, p in zip(start[long].tolist(), end[long].tolist(), period[long].tolist()):
            found.setdefault((s, e), p)
    for (start, end), period in sorted(found.items(), key=lambda r: (r[0][0], r[1])):
        text = int(np.searchsorted(ends, start))
        first = int(ends[text]) - len(texts[order[text]])
        runs[order[text]].append((start - first, end - start, period))
    return runs


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text without what runs repeat: of each run its first period stays."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(place)), ("collapsed", pa.string())])

    def groups() -> Iterator[list[tuple]]:
        """Documents that are handled at once, by their number of words."""
        held, n = [], 0
        for doc, text in documents_of(batches):
            words = (text or b"").split()
            held.append((doc, words))
            n += len(words)
            if n > _WORDS_AT_ONCE or len(held) > 10_000:
                yield held
                held, n = [], 0
        if held:
            yield held

    def rows():
        for held in groups():
            for (doc, words), runs in zip(held, runs_of([w for _, w in held])):
                text = _collapsed(words, runs)
                yield len(text), (doc, [dict(zip(("start", "length", "period"), r)) for r in runs], text)

    yield from in_batches(rows(), schema)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, runs (start, length, period; counted in words
    from 0, ordered by start and then period) and collapsed, the words that remain when every
    run keeps only its first period, joined by single blanks.

    A run is a stretch with smallest period q, at least 6 words and 4 periods long, that
    reaches as far as words q apart are equal. Words end at ASCII white space and are
    compared exactly. Null, empty and blank texts have no runs and collapse to an empty text.
    Rows may repeat a doc_id or have none; other columns are ignored."""
    return id_and_text(docs, id_column, text_column).mapInArrow(
        _find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` the number of its runs, the one that repeats most (of equal
    ones the first), and digests of all runs and of the collapsed text."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                    lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "best.*",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
