"""Hashed word shingles of texts."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different ones stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words of a UTF-8 text, in order.
    A-Z count as a-z, and words end at ASCII white space. A text of fewer words is
    one shingle; without words there is none."""
    words = (text or b"").lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(h) - size + 1) if len(h) else 0
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(h))):
        out = out * _FACTOR + h[k:k + n]
    return mix(out)
