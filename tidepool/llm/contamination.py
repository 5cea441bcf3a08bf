"""Find benchmark passages in documents, also edited ones.

Shared random walks (see ``walks``) embed windows of text so that few edits
change few steps.  A window starts at every word, and at every character of
scripts without spaces.  Repeated sampling of steps gives keys; a window that
has a key of an item is a candidate, and the edit distance between the item and
the text around it decides.

An item has as many windows as words, and one that no edit has changed much is
enough to find it.  Windows are therefore short; of items of 100 to 300
characters, all are found with a tenth of their characters replaced, deleted or
inserted at random, and nine in ten or more with a fifth.  Items too short for
several windows count as quoted only word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import mixed, slices
from tidepool.llm.walks import symbols, walk

# Multiplier of the hash over a key's steps.
BASE = np.uint64(0x9E3779B97F4A7C15)
# Share of an item's characters that may be edited.
MAX_EDITS = 0.2
# Characters in a window, steps that a key samples, and keys of a window.
WINDOW, KEY_STEPS, REPEATS = 22, 11, 12
# Two windows with a common key are compared further if this share of all their
# steps agrees.
AGREEING = 0.75
# Shorter items are searched for as they are.
SHORTEST = 2 * WINDOW
# Items are searched for in blocks of about this many characters.
BLOCK_CHARS = 4_000_000


_CHARS = [chr(i) for i in range(0xD800)]
_SPACE = int(symbols(" ")[0])
# Symbols of the first characters in lower case, every white space a space.
_FOLDED = symbols("".join(" " if c.isspace() or c == "\0" else c.lower()[0] for c in _CHARS))


def folded(text: str) -> np.ndarray:
    """Symbols of ``text``, one for each character, regardless of case and of
    the kind of white space."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if codes.size and codes.max() >= len(_FOLDED):
        found = symbols(text).copy()
        low = codes < len(_FOLDED)
        found[low] = _FOLDED[codes[low]]
        return found
    return _FOLDED[codes]


def _as_text(codes: np.ndarray) -> str:
    """Symbols as characters, for the search for short items."""
    return codes.tobytes().decode("latin-1")


class Joined:
    """Several texts one after the other, ``END`` behind each: their symbols,
    the places at which they start, and those at which windows start."""

    def __init__(self, texts: list[str]) -> None:
        self.flat = np.concatenate([np.empty(0, np.uint8), *(np.append(folded(x), np.uint8(0)) for x in texts)])
        self.first = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])]).astype(np.int64)
        gap = (self.flat == _SPACE) | (self.flat == 0)
        begins = np.concatenate([[True], gap[:-1]])[: len(gap)]
        codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        self.starts = np.flatnonzero(~gap & (begins | _unspaced(codes)))


def _unspaced(codes: np.ndarray) -> np.ndarray:
    """Characters of scripts that put no spaces between words: Thai, Lao,
    Tibetan, Burmese and Khmer, and Chinese and Japanese."""
    south = (codes >= 0x0E00) & (codes < 0x10A0) | (codes >= 0x1780) & (codes < 0x1800)
    return south | (codes >= 0x2E80) & (codes < 0xA000) | (codes >= 0x20000) & (codes < 0x32000)


def _keys(notes: np.ndarray) -> Iterator[np.ndarray]:
    """For each repetition, a key of every walk from sampled steps."""
    for repeat in range(REPEATS):
        order = np.argsort(mixed(np.arange(len(notes)) + (repeat + 1) * 1_000_003))[:KEY_STEPS]
        key = np.full(notes.shape[1], repeat, np.uint64)
        for step in order:
            key *= BASE
            key += notes[step]
        yield mixed(key)


def edits_within(item: np.ndarray, text: np.ndarray, most: int | None = None) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``text``, and where
    that part ends.  The count stops early, above ``most``, if it gets there."""
    at = np.arange(len(text) + 1, dtype=np.int32)
    row = np.zeros(len(text) + 1, np.int32)
    for i, symbol in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        np.minimum(row[:-1] + (text != symbol), row[1:] + 1, out=new[1:])
        row = np.minimum.accumulate(new - at) + at
        if most is not None and i % 16 == 0 and row.min() > most:
            break
    return int(row.min()), int(row.argmin())


class Index:
    """Keys of all windows of the items in one block."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        held = [(key, text) for key, text in items if len(text) >= SHORTEST]
        self.items = [(key, folded(text)) for key, text in held]
        joined = Joined([text for _, text in held])
        owner = np.searchsorted(joined.first, joined.starts, "right") - 1
        # A window that runs over the item's end would see what follows it.
        room = joined.starts + WINDOW <= joined.first[owner + 1] - 1
        starts, owner = joined.starts[room], owner[room]
        self.notes = np.ascontiguousarray(walk(joined.flat, starts, 2 * WINDOW).T)
        keys = np.concatenate(list(_keys(self.notes.T)))
        order = np.argsort(keys, kind="stable")
        self.place = order % max(1, len(starts))
        self.keys = keys[order]
        self.owner = np.tile(owner, REPEATS)[order]
        self.offset = np.tile(starts - joined.first[owner], REPEATS)[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.keys >> np.uint64(42)).astype(np.int64)] = True

        self.short = ahocorasick.Automaton()
        for key, text in items:
            if text.strip() and len(text) < SHORTEST:
                name = _as_text(folded(text.strip()))
                self.short.add_word(name, (len(name), [*self.short.get(name, (0, []))[1], key]))
        self.short.make_automaton()

    def quoted_words(self, text: str) -> list[dict]:
        """The short items that ``text`` has as whole words."""
        found = {}
        for end, (length, keys) in self.short.iter(_as_text(folded(text))) if len(self.short) else ():
            start = end + 1 - length
            inside = text[start : start + 1].isalnum() and text[max(0, start - 1) : start].isalnum()
            if not inside and not (text[end].isalnum() and text[end + 1 : end + 2].isalnum()):
                for key in keys:
                    found.setdefault(key, {"item_id": key, "edits": 0, "ends_at": end + 1})
        return list(found.values())

    def search(self, texts: list[str]) -> list[list[dict]]:
        """The items found in each text."""
        joined = Joined(texts)
        flat, first, starts = joined.flat, joined.first, joined.starts
        notes = walk(flat, starts, 2 * WINDOW)
        candidates = set()
        for key in _keys(notes) if len(starts) and len(self.keys) else ():
            maybe = np.flatnonzero(self.seen[(key >> np.uint64(42)).astype(np.int64)])
            low = np.searchsorted(self.keys, key[maybe], "left")
            times = np.searchsorted(self.keys, key[maybe], "right") - low
            window = np.repeat(maybe, times)
            own = np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(window))
            near = (notes[:, window].T == self.notes[self.place[own]]).mean(axis=1) >= AGREEING
            window, own = window[near], own[near]
            candidates.update(zip((starts[window] - self.offset[own]).tolist(), self.owner[own].tolist(), strict=True))
        found = [self.quoted_words(x) for x in texts]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for begin, owner in sorted(candidates):
            item = self.items[owner][1]
            slack = int(MAX_EDITS * len(item))
            row = int(np.searchsorted(first, max(begin + slack, 0), "right")) - 1
            row = min(row, len(texts) - 1)
            known = best.get((row, owner))
            if known and known[0] == 0:
                continue
            low, high = max(begin - slack, int(first[row])), min(begin + len(item) + slack, int(first[row + 1]) - 1)
            exact = flat[max(begin, 0) : begin + len(item)]
            if len(exact) == len(item) and (exact == item).all():
                edits, end = 0, begin + len(item) - low
            else:
                edits, end = edits_within(item, flat[low:high], slack)
            if edits <= slack and (known is None or edits < known[0]):
                best[row, owner] = edits, low + end - int(first[row])
        for (row, owner), (edits, end) in sorted(best.items()):
            found[row].append({"item_id": self.items[owner][0], "edits": edits, "ends_at": end})
        return found


LEAK = "array<struct<item_id: long, edits: int, ends_at: long>>"


def leaks(text: Column, items: list[tuple[int | None, str]]) -> Column:
    """The items that ``text`` quotes, with the number of edited characters
    and where the passage ends.  A null text quotes nothing."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("ends_at", pa.int64())]))

    @F.arrow_udf(LEAK)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = Index(items)
        for texts in batches:
            rows = []
            for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
                rows += index.search([x or "" for x in part["text"].to_pylist()])
            yield pa.array(rows, kind)

    return found(text)


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """Items with text, in blocks that a task can index."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("trim(text) != ''").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with a column ``leaks`` (replaced if there is one), from
    one search for each block of benchmark items."""
    documents = documents.withColumn("leaks", F.array().cast(LEAK))
    for block in item_blocks(benchmark):
        documents = documents.withColumn("leaks", F.concat("leaks", leaks(F.col("text"), block)))
    return documents


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it quotes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = with_leaks(documents, benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
