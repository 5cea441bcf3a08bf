"""Find stretches of a text that repeat the same words, and collapse them.

A run is a stretch of consecutive words with smallest period q: words q apart
are identical, no neighbouring word extends it, and it holds at least
``REPEATS`` periods and ``MIN_WORDS`` words.  Every such stretch covers
``REPEATS`` neighbouring points of the grid 0, q, 2q, ..., so all grids
together name every run with n * log(n) comparisons of single words.  How far
the period holds to both sides of such a point is a longest common extension:
only the suffixes at positions of a difference cover are sorted, any two
positions reach such a pair after few words, and a range minimum over the
common prefixes of sorted neighbours answers the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.common import slices

REPEATS, MIN_WORDS = 4, 6
# Every difference modulo CYCLE is one between two members of COVER.
CYCLE, COVER = 31, np.array([1, 5, 11, 24, 25, 27])

_member = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
# AHEAD[a, b]: the fewest steps after which both a and b are at members.
AHEAD = np.array([[np.argmax(_member[a : a + CYCLE] & _member[b : b + CYCLE]) for b in range(CYCLE)] for a in range(CYCLE)])


class CommonExtensions:
    """For pairs of positions: how many words from there on are equal.

    ``words`` are numbers from 0; a separator is a negative number that
    occurs once."""

    def __init__(self, words: np.ndarray) -> None:
        last = min(0, int(words.min(initial=0)))
        self.words = np.concatenate([words, last - 1 - np.arange(3 * CYCLE)]).astype(np.int32)
        cycles = len(words) // CYCLE + 2
        sampled = (np.arange(cycles)[:, None] * CYCLE + COVER).ravel()

        # Names of the next CYCLE words in their order: bytes compare as the words do.
        ordered = (self.words.astype(np.int64) - int(self.words.min())).astype(">u4")
        blocks = np.lib.stride_tricks.sliding_window_view(ordered, CYCLE)[sampled[sampled + CYCLE <= len(ordered)]]
        rows = np.ascontiguousarray(blocks).view(f"V{4 * CYCLE}").ravel()
        order = np.argsort(rows, kind="stable")
        new = np.concatenate([[False], rows[order[1:]] != rows[order[:-1]]])
        names = np.empty(len(rows), np.int64)
        names[order] = np.cumsum(new)

        # Ranks by 1, 2, 4, ... blocks; the block after one lies len(COVER) further on.
        levels = [names]
        while levels[-1].max() < len(names) - 1:
            following = np.full(len(names), -1)
            step = len(COVER) << (len(levels) - 1)
            following[: max(0, len(names) - step)] = levels[-1][step:]
            levels.append(np.unique(levels[-1] * (len(names) + 1) + following + 1, return_inverse=True)[1])
        rank = levels[-1]
        self.rank = np.zeros(len(self.words), np.int64)
        self.rank[sampled[: len(rank)]] = rank

        # Common prefixes of neighbours in sorted order, then minima of 2, 4, ... of them.
        order = np.argsort(rank)
        one, other, equal = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            inside = np.maximum(one, other) < len(rank)
            same = inside & (levels[depth][np.where(inside, one, 0)] == levels[depth][np.where(inside, other, 0)])
            for place in (one, other):
                place[same] += len(COVER) << depth
            equal[same] += CYCLE << depth
        a, b = sampled[order[:-1]] + equal, sampled[order[1:]] + equal
        self.minima = [equal + self._direct(a, b, np.full(len(a), CYCLE))]
        while 2 << (len(self.minima) - 1) <= len(self.minima[0]):
            half, below = 1 << (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(below[:-half], below[half:]))

    def _direct(self, one: np.ndarray, other: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from both positions on, counted up to ``limit``."""
        found = limit.copy()
        live = np.arange(len(one))
        for step in range(CYCLE):
            live = live[limit[live] > step]
            if not len(live):
                break
            same = self.words[one[live] + step] == self.words[other[live] + step]
            found[live[~same]] = step
            live = live[same]
        return found

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Lengths for positions ``one`` and ``other``, which differ."""
        ahead = AHEAD[one % CYCLE, other % CYCLE]
        found = self._direct(one, other, ahead)
        on = np.flatnonzero(found == ahead)
        ranks = np.sort([self.rank[one[on] + ahead[on]], self.rank[other[on] + ahead[on]]], axis=0)
        depth = np.frexp(ranks[1] - ranks[0])[1] - 1
        for level in np.unique(depth):
            at = depth == level
            low, high = ranks[0][at], ranks[1][at] - (1 << int(level))
            found[on[at]] += np.minimum(self.minima[level][low], self.minima[level][high])
        return found


def grid_points(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last position and period of every row of grid points at which
    ``REPEATS`` neighbouring points hold one word.  Texts lie one after the
    other, a separator after each, the longest first; a period is tried as far
    as texts are long enough for it."""
    ends = np.cumsum(lengths + 1)
    found = [np.empty((3, 0), np.int64)]
    for period in range(1, int(lengths.max(initial=0)) // REPEATS + 1):
        active = int(np.searchsorted(-lengths, -REPEATS * period, "right"))
        grid = words[: ends[active - 1] : period]
        same = grid[1:] == grid[:-1]
        hits = same[: len(same) - REPEATS + 2].copy()
        for i in range(1, REPEATS - 1):
            hits &= same[i : i + len(hits)]
        if hits.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hits, [False]]).view(np.int8)))
            found.append(np.stack([edges[::2] * period, (edges[1::2] - 1) * period, np.full(len(edges) // 2, period)]))
    return tuple(np.concatenate(found, axis=1))


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, a list of word numbers from 0: rows of start,
    length and period, by start, then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    found = [np.empty((0, 3), np.int64) for _ in texts]

    def joined(chosen: list[int]) -> tuple[np.ndarray, np.ndarray]:
        parts = [y for i, x in enumerate(chosen) for y in (texts[x], [-1 - i])]
        return np.concatenate(parts).astype(np.int64), np.array([len(texts[x]) for x in chosen], np.int64)

    if not order:
        return found
    words, lengths = joined(order)
    at, last, _ = grid_points(words, lengths)
    # Extensions are needed only in texts that have such a point; a row of them
    # may go on in the next text.
    inside = np.zeros(len(order) + 1, np.int64)
    np.add.at(inside, np.searchsorted(np.cumsum(lengths + 1), at, "right"), 1)
    np.add.at(inside, np.searchsorted(np.cumsum(lengths + 1), last, "right") + 1, -1)
    holders = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(holders):
        return found
    order = [order[i] for i in holders]
    words, lengths = joined(order)
    at, last, period = grid_points(words, lengths)
    forward, backward = CommonExtensions(words), CommonExtensions(words[::-1])
    stretches = []
    while len(at):
        start = at - backward(len(words) - at, len(words) - at - period)
        end = at + period + forward(at, at + period)
        stretches.append(np.stack([start, end - start, period], axis=1)[end - start >= np.maximum(MIN_WORDS, REPEATS * period)])
        # Go on at the first grid point at which the period no longer holds.
        at = np.maximum(at + period, -(-(end - period) // period) * period)
        left = at <= last
        at, last, period = at[left], last[left], period[left]
    # A multiple of the smallest period has the same start and length.
    runs = np.unique(np.concatenate(stretches), axis=0)
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    cuts = np.searchsorted(runs[:, 0], begins)
    for i, text in enumerate(order):
        found[text] = runs[cuts[i] : cuts[i + 1]] - [begins[i], 0, 0]
    return found


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, one space between them, with the first period of each run only."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start and length in words, and period) and
    ``collapsed``: the text's words without the repetitions.

    Words are the longest stretches without ASCII white space.  A null or empty
    text has no runs and an empty ``collapsed``.  Every row is treated by
    itself, so repeated rows and null ids are kept as they are."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
            texts = [(x or b"").split() for x in batch["text"].cast(pa.binary()).to_pylist()]
            found = find_runs([np.fromiter(map(numbers.__getitem__, x), np.int64, len(x)) for x in texts])
            stops = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            columns = np.concatenate(found).T
            runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns], ["start", "length", "period"])
            kept = pa.array([collapsed(x, y) for x, y in zip(texts, found, strict=True)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(stops), runs), kept], ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(collapse, schema)
