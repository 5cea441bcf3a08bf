"""Random walks that turn edit distance into Hamming distance.

All walks share one table of coin flips.  At step ``j`` a walk notes the
character under its pointer and moves on by the flip for (``j``, character).
Two texts that differ by few edits fall back into step soon after each edit,
so their notes differ in few steps.  On average a walk moves one character in
two steps.
"""

from __future__ import annotations

import numpy as np

from tidepool.llm.common import mixed

END = 0


def symbols(text: str) -> np.ndarray:
    """Characters as symbols 1 to 255; ``END`` is left for the end of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return _SYMBOL_OF[codes] if not codes.size or codes.max() < len(_SYMBOL_OF) else _symbol(codes)


def _symbol(codes: np.ndarray) -> np.ndarray:
    return (mixed(codes.astype(np.uint64) + np.uint64(1)) % np.uint64(255) + np.uint64(1)).astype(np.uint8)


_SYMBOL_OF = _symbol(np.arange(1 << 16))


def _flips(steps: int) -> np.ndarray:
    """The coin for each step and symbol; a walk stays at the end of its text."""
    cells = np.arange(steps * 256, dtype=np.uint64) + np.uint64(0x5DEECE66D)
    flips = (mixed(cells) >> np.uint64(63)).astype(np.int32).reshape(steps, 256)
    flips[:, END] = 0
    return flips


def walk(flat: np.ndarray, starts: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
    """Notes of a walk from each of ``starts`` over the symbols ``flat``, as an
    array of steps by walks.  ``steps`` may differ between walks if it
    descends; later notes of a shorter walk are ``END``."""
    steps = np.broadcast_to(steps, len(starts))
    longest = int(steps[0]) if len(steps) else 0
    notes = np.zeros((longest, len(starts)), np.uint8)
    active = np.searchsorted(-steps, -np.arange(longest), "left")
    at = starts.astype(np.int64)
    for flip, note, n in zip(_flips(longest), notes, active.tolist(), strict=True):
        here = at[:n]
        seen = flat.take(here)
        note[:n] = seen
        here += flip.take(seen)
    return notes
