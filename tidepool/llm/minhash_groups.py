"""Group documents whose sets of three-word shingles are nearly the same.

One permutation of all shingles is cut into ``BINS`` bins, and a set keeps its
least shingle in each.  An empty bin takes over the value of another one, found
by a sequence of bins that is the same for all sets, so that two sets still
agree in a bin as often as they share shingles.  Bins in bands of ``ROWS`` give
buckets.  A bucket's candidates form a star: each member meets the centre only,
so pairs grow with the members.  Centres are the texts with the largest buckets
in all, which makes the original of many edited copies the centre.  All pairs
are confirmed on the full sets.  Buckets that are still in several groups get
further stars, until one round of them links nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import mixed, read_documents, slices, stage
from tidepool.llm.shingle_join import components, shingle_sets

WORDS = 3
# Sets link if intersection / union is at least SHARE / 100.
SHARE = 85
# At that similarity two sets share no band with a probability of 1e-6.
BANDS, ROWS = 24, 5
BINS = BANDS * ROWS
# 32 MB at most for the filter that picks the texts to compare.
FILTER_BITS = 1 << 28


def signatures(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of ``BINS`` values for each set of shingle hashes, which are
    ascending within a set.  An empty set has zeros."""
    sizes = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(ends)), sizes)
    place = owner * BINS + ((codes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    found = np.zeros(len(ends) * BINS, np.uint64)
    filled = np.zeros(len(ends) * BINS, bool)
    found[place[first]], filled[place[first]] = codes[first], True
    empty = np.flatnonzero(~filled & np.repeat(sizes > 0, BINS))
    attempt = 0
    while len(empty):
        attempt += 1
        step = mixed(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)
        source = empty // BINS * BINS + step.astype(np.int64)[empty % BINS]
        hit = filled[source]
        found[empty[hit]] = found[source[hit]]
        empty = empty[~hit]
    return found.reshape(-1, BINS)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row of ``signatures``."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(values), BANDS)).copy()
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(31) + values[:, i::ROWS])
    return keys.view(np.int64)


def described(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (digest of the text), ``n`` (size of the set) and
    ``keys`` (of its bands)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            codes, ends = shingle_sets(batch["text"], WORDS)
            keys = band_keys(signatures(codes, ends))
            keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64()))
            sizes = pa.array(np.diff(ends, prepend=0))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["node"], sizes, keys], ["doc_id", "node", "n", "keys"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", text_digest().alias("node"))
    return stage(rows.mapInArrow(describe, "doc_id long, node binary, n long, keys array<long>"), "band-keys")


def text_digest() -> F.Column:
    """128 bits that stand for a text."""
    return F.unhex(F.md5("text"))


def shared_buckets(rows: DataFrame) -> DataFrame:
    """``key``, ``node``, ``n`` and ``weight`` of all members of buckets that
    hold several texts; ``weight`` adds the sizes of all buckets of a text."""
    texts = rows.where("n > 0").dropDuplicates(["node"])
    members = texts.select("node", "n", F.explode("keys").alias("key"))
    large = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stage(members.join(large, "key"), "buckets")
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    return members.join(weights, "node").select("key", "node", "n", "weight")


def probably_in(keys: DataFrame) -> Callable[[F.Column], F.Column]:
    """A test that holds for all values of the only column of ``keys``, and for
    few others: one bit is set for each key, of 16 or more a key as long as
    that fits into ``FILTER_BITS``; beyond that more of the others pass."""
    bits = min(FILTER_BITS, 64 << (keys.count() // 4).bit_length())
    slots = keys.select(F.pmod(F.xxhash64(*keys.columns), F.lit(bits)).alias("slot"))
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("set")).toArrow()
    held = np.zeros(bits // 64, np.int64)
    held[np.asarray(words["word"])] = np.asarray(words["set"])
    shared = keys.sparkSession.sparkContext.broadcast(held)

    @F.arrow_udf("boolean")
    def is_set(hashes: pa.Array) -> pa.Array:
        slot = np.asarray(hashes) % bits
        return pa.array((shared.value[slot // 64] >> (slot % 64) & 1).astype(bool))

    return lambda column: is_set(F.xxhash64(column))


def confirmed(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of texts whose full sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(one), 64):
            (a, a_ends), (b, b_ends) = (shingle_sets(x.slice(start, 64), WORDS) for x in (one, other))
            for x, y in zip(np.split(a, a_ends[:-1]), np.split(b, b_ends[:-1]), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * both >= SHARE * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    needed = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    # The filter keeps most other texts out of the shuffle.
    texts = documents.select(text_digest().alias("node"), "text").where(probably_in(needed)(F.col("node")))
    texts = stage(texts.join(needed, "node", "left_semi").dropDuplicates(["node"]), "compared-texts")
    one, other = (texts.select(F.col("node").alias(x), F.col("text").alias(y)) for x, y in (("a", "one"), ("b", "other")))
    # A centre may have very many members.  Joined last, its rows are large
    # enough for Spark to see the skew and to split them.
    return stage(pairs.join(other, "b").join(one, "a").where(similar("one", "other")).select("a", "b"), "links")


def star_links(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Groups (``set``, ``group``) of linked texts."""
    links = groups = None
    while True:
        open_ones = members
        if groups is not None:
            open_ones = members.join(groups.withColumnRenamed("set", "node"), "node", "left")
        label = F.col("node") if groups is None else F.coalesce("group", "node")
        open_ones = open_ones.withColumn("group", label)
        centre = F.max(F.struct("weight", "node", "n", "group")).alias("centre")
        stars = open_ones.groupBy("key").agg(centre, F.min("group").alias("low"), F.max("group").alias("high"))
        stars = stars.where("low < high").select("key", "centre")
        members = stage(open_ones.join(stars, "key").where("node != centre.node"), "stars")
        sizes_allow = 100 * F.least("n", "centre.n") >= SHARE * F.greatest("n", "centre.n")
        pairs = members.where(sizes_allow & (F.col("group") != F.col("centre.group")))
        pairs = stage(pairs.select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct(), "star-pairs")
        new = confirmed(documents, pairs)
        if links is not None and new.isEmpty():
            return groups
        links = new if links is None else links.union(new)
        groups = components(links)
        members = members.select("key", "node", "n", "weight")


def near_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the lowest ``doc_id`` that
    links reach, itself included) and ``kept``: whether it is that one.

    Rows without words are linked with nothing.  A row without a ``doc_id``
    takes part; its component is null only if no linked row has an id, and it is
    kept only then.  Rows that repeat an id share its component."""
    rows = described(documents)
    groups = star_links(documents, shared_buckets(rows)).withColumnRenamed("set", "node")
    joined = rows.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    lowest = joined.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    component = F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    found = joined.join(lowest, "group", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    return found.withColumn("kept", F.expr("doc_id <=> component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of every document."""
    return near_groups(read_documents(spark, tables_dir))
