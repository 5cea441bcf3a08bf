"""Remove passages of ``LENGTH`` bytes that occur more than once in a corpus.

Every window of ``LENGTH`` bytes is keyed by the lowest hash of the shorter
strings inside it, so equal windows have equal keys.  Windows with a key that
occurs once are done.  The text around the others is dealt into shards by key,
and a suffix array of each shard, built by induced sorting, puts equal windows
next to each other; common prefixes in text order tell which are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import mixed, read_documents, slices, stage
from tidepool.llm.tokens import INVERSE, Bytes, counted, powers

LENGTH = 200
# Bytes of the strings that give the keys, and how many of them a window has.
INNER = 64
SPAN = LENGTH - INNER + 1
# Slots of the filter of repeated keys, in blocks of one row each.
FILTER_BITS, BLOCK_BITS = 26, 16
# Windows are keyed for about this many bytes at a time.  There are eight-byte
# numbers for each, in many passes, which is much slower beyond a core's cache.
SLICE_BYTES = 1 << 16
# Bytes of text that a shard's suffix array should cover.
SHARD_BYTES = 2 << 20
NONE = np.uint64((1 << 64) - 1)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over ``values[i : i + width]`` for every ``i``; ``best`` is the
    minimum or the maximum.  Each step joins two spans of the last."""
    found, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        found[:-step] = best(found[:-step], found[step:])
        reach += step
    return found


def window_keys(data: Bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the inner strings by their start, and the key of the window
    that starts at each byte; ``NONE`` where the text ends before.  ``data`` has
    one byte between texts."""
    n = len(data.flat)
    ends = np.repeat(data.starts + data.lengths, data.lengths + 1)
    room = np.concatenate([[0], ends - np.arange(1, n)])
    hashes = data.prefix_hashes()
    spans = hashes[INNER:] - hashes[:-INNER]
    inner = np.full(n, NONE)
    inner[: len(spans)] = mixed(spans * powers(INVERSE, n + 1)[: len(spans)]) >> np.uint64(1)
    inner[room < INNER] = NONE
    keys = sliding(inner, SPAN, np.minimum)
    keys[room < LENGTH] = NONE
    return inner, keys


def repeated_keys(documents: DataFrame) -> DataFrame:
    """Rows ``block`` and ``bits`` of a filter that has every key which occurs
    at two places or more, and few others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            inner, keys = window_keys(Bytes(batch["text"], lower=False))
            # The places whose string is the lowest of some window.
            usable = np.where(keys == NONE, np.uint64(0), keys)
            highest = sliding(usable[::-1], SPAN, np.maximum)[::-1]
            found, n = counted(inner[(highest == inner) & (inner != NONE)])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    def packed(slots: pa.Table) -> pa.Table:
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[np.asarray(slots["slot"]) & ((1 << BLOCK_BITS) - 1)] = True
        return pa.table({"block": slots["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    keys = documents.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    slot = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    slots = keys.where("n > 1").select(slot.alias("slot"), F.shiftright(slot, BLOCK_BITS).alias("block")).distinct()
    return slots.groupBy("block").applyInArrow(packed, "block long, bits binary")


def induced(text: np.ndarray, s_type: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order.

    Suffixes in the bucket of one first byte are handled together: each wave
    places the suffixes that start one byte earlier, behind those that were
    placed before."""
    highest = int(text.max()) + 1

    def sweep(given: list[list[np.ndarray]], want_s: bool, after: list[list[np.ndarray]]) -> list[list[np.ndarray]]:
        placed: list[list[np.ndarray]] = [[] for _ in range(highest)]
        for symbol in range(highest - 1, -1, -1) if want_s else range(highest):
            waves = [np.concatenate(placed[symbol])] if placed[symbol] else []
            placed[symbol] = done = []
            rest = [np.concatenate(after[symbol])] if after[symbol] else []
            while waves or rest:
                own = bool(waves)
                wave = waves.pop(0) if own else rest.pop(0)
                if own:
                    done.append(wave)
                before = wave[wave > 0] - 1
                before = before[s_type[before] == want_s]
                first = text[before]
                if want_s:
                    fits = first <= symbol
                else:
                    fits = first >= symbol
                before, first = before[fits], first[fits]
                if not len(before):
                    continue
                order = np.argsort(first, kind="stable")
                before, first = before[order], first[order]
                cuts = np.flatnonzero(np.diff(first)) + 1
                for part, value in zip(np.split(before, cuts), first[np.concatenate([[0], cuts])].tolist(), strict=True):
                    (waves if value == symbol else placed[value]).append(part)
        return placed

    def buckets(suffixes: np.ndarray) -> list[list[np.ndarray]]:
        order = np.argsort(text[suffixes], kind="stable")
        cuts = np.searchsorted(text[suffixes][order], np.arange(1, highest))
        return [[x] for x in np.split(suffixes[order], cuts)]

    larger = sweep([], False, buckets(seeds))
    descending = [[x[::-1] for x in reversed(part)] for part in larger]
    smaller = sweep([], True, descending)
    both = [np.array([len(text) - 1])]  # the end, which nothing follows
    for low, high in zip(larger, smaller, strict=True):
        both += low + [x[::-1] for x in reversed(high)]
    return np.concatenate(both)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; suffixes that agree in ``LENGTH``
    bytes or more may stand in any order.  ``text`` ends with its only
    smallest symbol."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    # A suffix is smaller than the next if the next different symbol is larger.
    following = np.searchsorted(change, np.arange(n - 1))
    s_type = np.ones(n, bool)
    s_type[:-1] = text[change[following]] < text[change[following] + 1]
    leftmost = np.flatnonzero(s_type[1:] & ~s_type[:-1]) + 1
    order = induced(text, s_type, leftmost)
    # Names of the substrings between leftmost-smaller suffixes, in their order.
    number = np.full(n, -1)
    number[leftmost] = np.arange(len(leftmost))
    order = number[order]
    order = order[order >= 0]
    stop = np.append(leftmost[1:], n - 1) + 1
    size = (stop - leftmost)[order]
    same = size[1:] == size[:-1]
    step = 0
    a, b = leftmost[order[1:]], leftmost[order[:-1]]
    left = np.flatnonzero(same)
    while len(left):
        equal = text[a[left] + step] == text[b[left] + step]
        same[left[~equal]] = False
        step += 1
        left = left[equal & (size[1:][left] > step)]
    name = np.empty(len(leftmost), np.int64)
    name[order] = np.concatenate([[0], np.cumsum(~same)])
    # The string of names is sorted in turn, by pairs of names, then of pairs.
    reach = 1
    while reach < LENGTH and name.max(initial=0) + 1 < len(name):
        pair = name * (len(name) + 1)
        pair[:-reach] += name[reach:] + 1
        _, name = np.unique(pair, return_inverse=True)
        reach *= 2
    return induced(text, s_type, leftmost[np.argsort(name, kind="stable")])


def repeated_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of ``starts`` begin a window that another of them begins too."""
    order = suffix_array(text)
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = order[wanted[order]]
    # The suffix before each in the array, by place in the text.
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    here = starts[before[starts] >= 0]
    there = before[here]
    # Eight bytes from every place on, as one number.
    plain = (text - 2).astype(np.uint8)
    eight = np.ndarray(len(plain) - 7, "<u8", plain, strides=(1,)) if len(plain) > 7 else plain
    for step in range(0, LENGTH, 8):
        equal = eight[here + step] == eight[there + step]
        here, there = here[equal], there[equal]
    found = np.zeros(len(text), bool)
    found[here] = found[there] = True
    return found[starts]


def repeated_windows(documents: DataFrame) -> DataFrame:
    """(``text_id``, ``first``, ``last``): runs of starts of repeated windows."""
    spark = documents.sparkSession
    table = np.zeros((1 << FILTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in stage(repeated_keys(documents), "repeated-keys").toLocalIterator():
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(table.ravel())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = shared.value, set()
        for batch in slices(batches, SLICE_BYTES):
            ids = batch["text_id"].to_pylist()
            batch = batch.take(pa.array([i for i, x in enumerate(ids) if x not in seen and not seen.add(x)], pa.int64()))
            data = Bytes(batch["text"], lower=False)
            keys = window_keys(data)[1]
            slot = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            hit = (keys != NONE) & ((bits[slot >> 3] >> (7 - (slot & 7)) & 1) == 1)
            run = np.flatnonzero(hit & ((np.concatenate([[NONE], keys[:-1]]) != keys) | ~np.concatenate([[False], hit[:-1]])))
            stop = np.flatnonzero(hit & ((np.concatenate([keys[1:], [NONE]]) != keys) | ~np.concatenate([hit[1:], [False]]))) + LENGTH
            owner = np.searchsorted(data.starts, run, "right") - 1
            whole = data.flat.tobytes()
            columns = [
                pa.array(keys[run].view(np.int64)),
                batch["text_id"].take(pa.array(owner)),
                pa.array(run - data.starts[owner]),
                pa.array([whole[i:j] for i, j in zip(run.tolist(), stop.tolist(), strict=True)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "text_id", "start", "part"])

    def search(shard: pa.Table) -> pa.Table:
        # Near copies share most parts.  The array has each part once.
        number: dict[bytes, int] = {}
        which = np.array([number.setdefault(x, len(number)) for x in shard["part"].to_pylist()])
        sizes = np.array([len(x) for x in number])
        text = np.frombuffer(b"\0".join(number) + b"\0\0", np.uint8).astype(np.int16) + 2
        first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        text[first + sizes] = 1
        text[-1] = 0
        windows = sizes - LENGTH + 1
        before = np.cumsum(windows) - windows
        inside = np.arange(windows.sum()) - np.repeat(before, windows)
        hit = repeated_starts(text, np.repeat(first, windows) + inside)
        hit |= np.repeat(np.bincount(which) > 1, windows)
        # From the windows of the distinct parts to those of all rows.
        windows = windows[which]
        owner = np.repeat(np.arange(len(which)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        hit = hit[before[which][owner] + offset]
        owner, at = owner[hit], (np.asarray(shard["start"])[owner] + offset)[hit]
        new = np.ones(len(at), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1)
        last = np.append(new[1:], True)[: len(at)]
        return pa.table({"text_id": np.asarray(shard["text_id"])[owner[new]], "first": at[new], "last": at[last]})

    parts = stage(documents.select("text_id", "text").mapInArrow(cut, "key long, text_id long, start long, part binary"), "passages")
    size = parts.agg(F.sum(F.length("part"))).first()[0] or 0
    shards = max(1, size // SHARD_BYTES)
    dealt = parts.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(search, "text_id long, first long, last long")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``kept`` (the bytes that stay, which may start or
    end within a character) and ``removed`` (runs of removed bytes, as
    ``start`` and exclusive ``stop``).

    A byte goes if any window over it occurs elsewhere, in the same text too.
    A null text is empty."""
    documents = documents.select("doc_id", "text").withColumn("text_id", F.xxhash64("text"))
    windows = repeated_windows(documents)
    runs = windows.groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    copies = documents.groupBy("text_id").agg(F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("size"))
    # A text that occurs twice goes whole, so its windows need no comparison.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("size") - LENGTH).cast("long").alias("last")))
    copied = (F.col("copies") > 1) & (F.col("size") >= LENGTH)
    spans = copies.join(runs, "text_id", "left").select("text_id", F.when(copied, whole).otherwise(F.col("runs")).alias("runs")).where("runs is not null")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, gone = [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True):
                data, own, at, pieces = (text or "").encode(), [], 0, []
                for run in runs or []:
                    start, stop = run["first"], run["last"] + LENGTH
                    if own and start <= own[-1]["stop"]:
                        own[-1]["stop"] = max(own[-1]["stop"], stop)
                    else:
                        own.append({"start": start, "stop": stop})
                for run in own:
                    pieces.append(data[at : run["start"]])
                    at = run["stop"]
                kept.append(b"".join([*pieces, data[at:]]))
                gone.append(own)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            columns = [batch["doc_id"], batch["text"], pa.array(kept, pa.binary()), pa.array(gone, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "kept", "removed"])

    joined = documents.join(stage(spans, "repeated-passages"), "text_id", "left").select(F.col("doc_id").cast("long"), "text", "runs")
    return joined.mapInArrow(removed, "doc_id long, text string, kept binary, removed array<struct<start: long, stop: long>>")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and digest of every document without its repeated passages."""
    found = without_repeats(read_documents(spark, tables_dir))
    size = F.octet_length("text").cast("long")
    return found.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
