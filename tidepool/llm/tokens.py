"""Words of many texts at once, as numpy arrays over their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidepool.llm.common import mixed

# A polynomial hash modulo 2**64; the base is odd and so has an inverse.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2**64."""
    known = _powers[base]
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = _powers[base] = np.concatenate([known, known * step])
    return known[:n]


class Bytes:
    """The UTF-8 bytes of texts one after the other, ``gap`` zero bytes after
    each and before the first.  Null texts are empty."""

    def __init__(self, texts: pa.Array, gap: int = 1, lower: bool = True) -> None:
        found = [b"" if x is None else x for x in texts.cast(pa.binary()).to_pylist()]
        pad = b"\0" * gap
        self.flat = np.frombuffer(pad + b"".join([y for x in found for y in (x, pad)]), np.uint8)
        if lower:
            self.flat = LOWER[self.flat]
        self.lengths = np.array([len(x) for x in found], np.int64)
        self.starts = gap + np.concatenate([[0], np.cumsum(self.lengths + gap)[:-1]]).astype(np.int64)

    def prefix_hashes(self) -> np.ndarray:
        """``hashes[i]`` covers the bytes before ``i``; see ``hash_of``."""
        terms = (self.flat.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(self.flat))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every word: the longest runs of bytes
        other than ASCII white space."""
        inside = ~SPACE[self.flat]
        gaps = np.ones(len(self.flat), bool)
        edge = np.zeros(len(self.flat) + 1, np.int8)
        np.add.at(edge, self.starts, 1)
        np.add.at(edge, self.starts + self.lengths, -1)
        gaps = np.cumsum(edge[:-1], dtype=np.int8) == 0
        inside &= ~gaps
        change = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
        begin, end = change[::2], change[1::2]
        return hash_of(self.prefix_hashes(), begin, end), np.searchsorted(self.starts, begin, "right") - 1


def hash_of(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from ``begin`` to ``end``, equal for equal bytes."""
    return mixed((hashes[end] - hashes[begin]) * powers(INVERSE, len(hashes))[begin])


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and how often each occurs (or its weights' sum)."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]
