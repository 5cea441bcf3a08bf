"""Document fingerprints that reflect edit distance.

A shared random walk (see ``walks``) embeds every ``BLOCK`` characters of a
text.  It starts at a place near by that the text itself picks, so after an
insertion or deletion most later walks still start at the same characters.
The fingerprint keeps the notes of ``SAMPLES`` steps.  The steps are those with the smallest shared random
priority within the text's length, so texts of different lengths sample the
same steps wherever both have them.  The share of equal samples estimates how
much of the longer text is alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import input_splits, mixed, read_documents, slices, stage
from tidepool.llm.walks import symbols, walk

BLOCK = 2048
# A walk starts at most this far from its block's first character, so that the
# ranges of neighbouring blocks meet.
REACH = BLOCK // 2
SAMPLES = 256
# Bands for the candidate search: each hashes BAND_SAMPLES of the samples.
BANDS, BAND_SAMPLES = 24, 8


def _priority(steps: np.ndarray, salt: int = 0) -> np.ndarray:
    return mixed(steps.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))


@lru_cache(maxsize=64)
def _low_steps(doublings: int) -> np.ndarray:
    """A superset of the sampled steps of every length up to
    ``SAMPLES << doublings``: steps that were among the lowest so far."""
    if doublings == 0:
        return np.arange(SAMPLES)
    before = _low_steps(doublings - 1)
    bar = np.partition(_priority(before), SAMPLES - 1)[SAMPLES - 1]
    new = np.arange(SAMPLES << doublings - 1, SAMPLES << doublings)
    return np.concatenate([before, new[_priority(new) < bar]])


@lru_cache(maxsize=4096)
def sampled_steps(n_chars: int) -> np.ndarray:
    """The steps that the fingerprint of a text of ``n_chars`` keeps, ascending."""
    length = 2 * n_chars
    if length <= SAMPLES:
        return np.arange(length)
    low = _low_steps((length - 1).bit_length() - (SAMPLES - 1).bit_length())
    low = low[low < length]
    return np.sort(low[np.argpartition(_priority(low), SAMPLES - 1)[:SAMPLES]])


def _block_starts(
    flat: np.ndarray, first: np.ndarray, text_of: np.ndarray, number: np.ndarray, latest: np.ndarray
) -> np.ndarray:
    """Where the walk of each block starts: the place within ``REACH``, and not
    after ``latest``, with the lowest hash of the eight characters before it.
    The first walk of a text starts where the text does, at ``first``."""
    starts = first[text_of]
    later = np.flatnonzero(number)
    if not len(later):
        return starts
    before = np.zeros(len(flat), np.uint64)
    for i in range(8):
        before[8:] |= flat[i : len(flat) - 8 + i].astype(np.uint64) << np.uint64(8 * i)
    # The lowest bits tell the place in the range, which the minimum alone would not.
    places = np.uint64(BLOCK - 1)
    place = np.arange(len(flat)) - np.repeat(first, np.diff(np.append(first, len(flat)))) + REACH
    rank = mixed(before) & ~places | place.astype(np.uint64) & places
    middle = starts[later] + number[later] * BLOCK
    low, high = middle - REACH, np.minimum(middle + REACH, latest[later] + 1)
    lowest = np.minimum.reduceat(rank, np.stack([low, high], axis=1).ravel())[::2]
    starts[later] = low + (lowest & places).astype(np.int64)
    return starts


def fingerprints(texts: list[str]) -> list[str]:
    """Fingerprint of each text: its length in eight hexadecimal digits, then
    one digit for each sampled step.  An empty text has eight zeros."""
    if not texts:
        return []
    lengths = np.array([len(x) for x in texts])
    flat = symbols("\0".join(texts) + "\0")
    first = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    flat = flat.copy()
    flat[first + lengths] = 0
    blocks = -(-lengths // BLOCK)
    row0 = np.concatenate([[0], np.cumsum(blocks)])
    text_of = np.repeat(np.arange(len(texts)), blocks)
    number = np.arange(row0[-1]) - row0[text_of]
    steps = 2 * np.minimum(BLOCK, lengths[text_of] - number * BLOCK)
    order = np.argsort(-steps, kind="stable")
    column = np.empty_like(order)
    column[order] = np.arange(len(order))
    starts = _block_starts(flat, first, text_of, number, (first + lengths)[text_of] - steps // 2)
    notes = walk(flat, starts[order], steps[order])
    out = []
    for n, row in zip(lengths.tolist(), row0.tolist(), strict=False):
        at = sampled_steps(n)
        seen = notes[at % (2 * BLOCK), column[row + at // (2 * BLOCK)]] & 15 if n else at
        out.append(f"{n:08x}" + _HEX[seen].tobytes().decode())
    return out


_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def likeness(one: str, other: str) -> float:
    """Share of the longer text's samples that the other text has too, 0 to 1.
    Two empty texts are alike."""
    n, m = int(one[:8], 16), int(other[:8], 16)
    if n < m:
        return likeness(other, one)
    if n == 0:
        return 1.0
    steps, others = sampled_steps(n), sampled_steps(m)
    shared = steps < 2 * m
    a = np.frombuffer(one[8:].encode(), np.uint8)[shared]
    b = np.frombuffer(other[8:].encode(), np.uint8)[np.searchsorted(others, steps[shared])]
    return float((a == b).sum() / len(steps))


def fingerprint(text: Column) -> Column:
    """Fingerprint column; null texts count as empty."""

    @F.arrow_udf("string")
    def printed(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            found += fingerprints([x or "" for x in part["text"].to_pylist()])
        return pa.array(found, pa.string())

    return printed(text)


def band_keys(one: str) -> list[int]:
    """A key for each band: equal if the band's sampled notes are equal."""
    steps = sampled_steps(int(one[:8], 16)).astype(np.uint64)
    notes = np.frombuffer(one[8:].encode(), np.uint8).astype(np.uint64)
    keys = []
    for band in range(BANDS if len(steps) else 0):
        order = _priority(steps, band + 1)
        own = np.argsort(order)[:BAND_SAMPLES]
        keys.append(int(np.bitwise_xor.reduce(mixed(order[own] ^ mixed(notes[own] + np.uint64(band)))).view(np.int64)))
    return keys


def near_copies(documents: DataFrame, min_likeness: float = 0.75) -> DataFrame:
    """(``doc_id``, ``copy_of``, ``likeness``): documents that share a band
    with a document of lower id, checked on whole fingerprints.

    Each band compares its documents with the lowest id.  Those that are no
    copies of it are compared with the lowest id among themselves, and so on
    until none are left, so a group of copies gives a link for each copy and
    band, not one for each pair.  Rows without a ``doc_id`` and empty texts
    have no links."""

    @F.arrow_udf("array<long>")
    def keys(prints: pa.Array) -> pa.Array:
        return pa.array([band_keys(x) for x in prints.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf("double")
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(map(likeness, one.to_pylist(), other.to_pylist()), pa.float64())

    printed = stage(
        documents.where("doc_id is not null").select("doc_id", fingerprint(F.col("text")).alias("print")),
        "fingerprints",
    )
    others = printed.select(F.col("doc_id").alias("copy_of"), F.col("print").alias("other"))
    left = stage(printed.select("doc_id", F.posexplode(keys(F.col("print"))).alias("band", "key")), "bands")
    found = []
    while not found or not left.isEmpty():
        leaders = left.groupBy("band", "key").agg(F.min("doc_id").alias("copy_of"), F.max("doc_id").alias("last"))
        members = left.join(leaders.where("copy_of < last"), ["band", "key"]).where("doc_id > copy_of")
        links = (
            members.select("doc_id", "copy_of")
            .distinct()
            .join(printed, "doc_id")
            .join(others, "copy_of")
            .select("doc_id", "copy_of", alike(F.col("print"), F.col("other")).alias("likeness"))
            .where(F.col("likeness") >= min_likeness)
        )
        found.append(stage(links, "near-copies"))
        unlike = members.join(found[-1], ["doc_id", "copy_of"], "left_anti")
        left = stage(unlike.select("doc_id", "band", "key"), "bands")
    return reduce(DataFrame.unionByName, found).distinct()


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compared(keys: list, texts: list[str], following: list[str]) -> dict[str, list]:
    """Columns of ``RESULT`` for texts and the text that follows each."""
    edited = [x[: len(x) - len(x) // 2] + y[: len(x) // 2] for x, y in zip(texts, following, strict=True)]
    n = len(texts)
    # Consecutive rows share texts, so each distinct one is embedded once.
    distinct = list(dict.fromkeys([*texts, *following, *edited]))
    known = dict(zip(distinct, fingerprints(distinct), strict=True))
    own, other, changed = ([known[x] for x in part] for part in (texts, following, edited))
    return {
        "doc_id": keys,
        "n_chars": [len(x) for x in texts],
        "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
        "fingerprint": own,
        "edited_fingerprint": changed,
        "near_edited": [likeness(own[i], changed[i]) for i in range(n)],
        "near_next": [likeness(own[i], other[i]) for i in range(n)],
    }


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and the text whose second half is replaced by
    the beginning of the next document's, and compare.

    Documents follow each other by ``doc_id`` (nulls first, then by text), the
    first after the last.  The rows are sorted by range and each task compares
    the rows it holds; it passes on its first and last row, from which the
    comparisons across ranges are made."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(x, pa.string()) for x in ("edited_sha256", "fingerprint", "edited_fingerprint")]]
        + [("near_edited", pa.float64()), ("near_next", pa.float64()), ("edge", pa.string()), ("part", pa.int64()), ("text", pa.string())]
    )

    def edge(name: str, key: int | None, text: str) -> pa.RecordBatch:
        row = {"doc_id": key, "edge": name, "part": TaskContext.get().partitionId(), "text": text}
        return pa.RecordBatch.from_pylist([row], schema)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list[str]] = ([], [])
        for batch in slices(batches):
            keys, texts = batch["doc_id"].to_pylist(), [x or "" for x in batch["text"].to_pylist()]
            if not held[0]:
                yield edge("first", keys[0], texts[0])
            keys, texts = held[0] + keys, held[1] + texts
            if len(keys) > 1:
                found = _compared(keys[:-1], texts[:-1], texts[1:])
                empty = [None] * len(keys[:-1])
                yield pa.RecordBatch.from_pydict(found | {"edge": empty, "part": empty, "text": empty}, schema)
            held = keys[-1:], texts[-1:]
        if held[0]:
            yield edge("last", held[0][0], held[1][0])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [batch[x].to_pylist() for x in ("doc_id", "text", "following")]
            yield pa.RecordBatch.from_pydict(_compared(*columns), pa.schema(list(schema)[:7]))

    ordered = (
        documents.select("doc_id", "text")
        .repartitionByRange(input_splits(documents), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    found = stage(ordered.mapInArrow(within, f"{RESULT}, edge string, part long, text string"), "compared")
    # One number for each range that has rows.
    parts = sorted(r.part for r in found.where("edge = 'first'").select("part").collect())
    spark = documents.sparkSession
    order = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1], strict=True)), "part long, next long")
    firsts = found.where("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("following"))
    lasts = found.where("edge = 'last'").select("part", "doc_id", "text")
    joined = lasts.join(order, "part").join(firsts, "next").select("doc_id", "text", "following")
    results = found.where("edge is null").select(*[x.split()[0] for x in RESULT.split(", ")])
    return results.unionByName(joined.mapInArrow(across, RESULT))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited text and with
    the next document."""
    return compare_with_next(read_documents(spark, tables_dir))
