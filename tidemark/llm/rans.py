"""Range coding of integer sequences with asymmetric numeral systems (rANS).

One static table of frequencies serves all blocks. A block's symbols are dealt
out to many lanes that are coded side by side, so NumPy codes one symbol of every
lane per step. Words leave and enter the stream in lane order. A block is cut into
sections; the lanes' states and the stream position at each section's start are
kept as checkpoints, so sections can be decoded independently, each with its own
checksum.
"""

from __future__ import annotations

import zlib

import numpy as np

_LOW = 1 << 31  # states stay in [_LOW, _LOW << 32); 32 bits move at a time
MAX_LANES = 2048
SECTION_STEPS = 128


class Table:
    """Frequencies scaled to a power of two, at least 1 for each symbol seen."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        order = np.argsort(symbols)
        self.symbols, counts = symbols[order].astype(np.uint32), counts[order].astype(np.float64)
        self.bits = max(16, int(len(symbols)).bit_length() + 4)
        total = 1 << self.bits
        share = np.maximum(1, np.floor(counts / counts.sum() * (total - len(symbols)))).astype(np.int64)
        share[np.argmax(share)] += total - share.sum()
        self.share = share.astype(np.uint64)
        self.begin = (np.cumsum(share) - share).astype(np.uint64)
        self.slots = np.repeat(np.arange(len(symbols), dtype=np.uint32), share)


def encode(values: np.ndarray, table: Table) -> dict:
    """A non-empty block: its stream and, for each section, the stream position,
    the lanes' states and a checksum of the values."""
    symbols = np.searchsorted(table.symbols, values)
    lanes = int(min(MAX_LANES, max(1, len(values) // 64)))
    steps = -(-len(values) // lanes)
    state = np.full(lanes, _LOW, np.uint64)
    chunks: list[np.ndarray] = []
    states, words, emitted = [], [], 0
    for step in range(steps - 1, -1, -1):
        now = symbols[step * lanes:(step + 1) * lanes]
        share, part = table.share[now], state[:len(now)]
        full = part >= share << np.uint64(63 - table.bits)
        out = part[full].astype(np.uint32)
        chunks.append(out)
        emitted += len(out)
        part = np.where(full, part >> np.uint64(32), part)
        times, rest = np.divmod(part, share)
        state[:len(now)] = (times << np.uint64(table.bits)) + rest + table.begin[now]
        if step % SECTION_STEPS == 0:
            states.append(state.tobytes())
            words.append(emitted)
    size = SECTION_STEPS * lanes
    return {"stream": np.concatenate(chunks[::-1]).tobytes() if emitted else b"", "lanes": lanes,
            "states": states[::-1], "positions": [emitted - w for w in words[::-1]],
            "checksums": [zlib.crc32(values[k:k + size].astype("<u4").tobytes()) for k in range(0, len(values), size)]}


def decode_section(block: dict, section: int, n_values: int, table: Table) -> np.ndarray:
    """The values of one section of a block of ``n_values``; ValueError if they
    do not match their checksum."""
    lanes, mask = block["lanes"], np.uint64((1 << table.bits) - 1)
    first = section * SECTION_STEPS * lanes
    last = min(n_values, first + SECTION_STEPS * lanes)
    state = np.frombuffer(block["states"][section], np.uint64).copy()
    stream, at = np.frombuffer(block["stream"], "<u4"), block["positions"][section]
    out = np.empty(last - first, np.uint32)
    for begin in range(0, last - first, lanes):
        n = min(lanes, last - first - begin)
        part = state[:n]
        slot = part & mask
        now = table.slots[slot]
        out[begin:begin + n] = now
        part = table.share[now] * (part >> np.uint64(table.bits)) + slot - table.begin[now]
        short = np.flatnonzero(part < _LOW)
        part[short] = (part[short] << np.uint64(32)) | stream[at:at + len(short)]
        at += len(short)
        state[:n] = part
    values = table.symbols[out]
    if zlib.crc32(values.tobytes()) != block["checksums"][section]:
        raise ValueError(f"section {section} of a token block does not match its checksum")
    return values


def decode(block: dict, n_values: int, table: Table) -> np.ndarray:
    return np.concatenate([decode_section(block, k, n_values, table) for k in range(len(block["states"]))])
