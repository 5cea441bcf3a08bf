"""Group documents whose sets of five-word shingles are nearly the same.

Two documents link if the Jaccard similarity of their sets is at least 3/4.
Linked sets share many of the first three tenths of either, in any order that
both use; taking the rarest first brings only likely pairs together.  Each such
shingle makes a block of the sets that have it.  Sets that share too few are
left out, so unrelated texts that have a phrase in common cost little.  In a
block every set is compared with one leader.  Where that leaves a block in
several groups, an R-tree over count vectors finds the other pairs: shingles
are hashed into groups, a set's counts are a point, and the summed minima of two
points, or of two nodes' corners, bound the overlap from above.  Larger sets
have more groups, so that the bound stays tight for them.  All surviving pairs
are checked on the full sets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import as_one_table, mixed, read_documents, slices, stage
from tidepool.llm.tokens import Bytes, counted

WORDS = 5
# A set has a group for every two shingles, rounded up to a power of two, and
# at least this many.
GROUPS, FAN_OUT = 128, 8
# Texts are cut into shingles by about this many bytes at a time.
SLICE_BYTES = 1 << 19
# A task compares sets with this many counts in all.
TILE_COUNTS = 1 << 22
# Shingles are counted in this many slots.  Those in slots with the given share
# of all count as frequent and are ordered last; there are at most 2 / share such
# slots.  The order decides the speed, not the result.
SLOT_BITS = 22
SLOTS = 1 << SLOT_BITS
FREQUENT_SHARE = 4e-6
# Rarer ones do not count as frequent in small tables either.
FEWEST = 16


def shingle_sets(texts: pa.Array, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all shingles of ``width`` words, sorted within each
    text, and the end of each text's part.  A text of fewer words has one
    shingle of all its words; one without words has none."""
    words, owner = Bytes(texts).words()
    n = len(texts)
    lengths = np.bincount(owner, minlength=n)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    counts = np.where(lengths >= width, lengths - width + 1, lengths > 0)
    doc = np.repeat(np.arange(n), counts)
    at = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    code = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    ends = (first + lengths)[doc]
    for i in range(width):
        word = np.where(at + i < ends, padded[at + i], np.uint64(i + 1))
        code = mixed(code * np.uint64(31) + word)
    order = np.lexsort((code, doc))
    code, doc = code[order], doc[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])
    return code[new], np.cumsum(np.bincount(doc[new], minlength=n))


def set_ids(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(codes ^ np.uint64(0xABCDEF)), dtype=np.uint64)])
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return mixed(sums[ends] - sums[begins] + (ends - begins).astype(np.uint64)).view(np.int64)


def frequent_slots(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent slots and their counts, of ``SLOTS`` into which shingles are
    counted.  A slot with some share of all has that share in a task at least,
    so tasks report only such ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(SLOTS, np.uint32)
        for batch in slices(batches, SLICE_BYTES):
            np.add.at(n, slots_of(shingle_sets(batch["text"])[0]), np.uint32(1))
        total = int(n.sum(dtype=np.int64))
        held = np.flatnonzero(n >= max(FEWEST, FREQUENT_SHARE * total))
        columns = [np.append(held, -1), np.append(n[held].astype(np.int64), total)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["slot", "n"])

    found = documents.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slots, n = np.asarray(found["slot"]), np.asarray(found["n"])
    kept = (slots >= 0) & (n >= max(FEWEST, FREQUENT_SHARE * int(n[slots < 0].sum())))
    order = np.argsort(slots[kept])
    return slots[kept][order], n[kept][order]


def slots_of(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def described(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``hash`` (of the text), ``set`` (id), ``n`` (size), ``counts`` (count vector) and
    ``keys``: the rarest three tenths of the set, null where the same task has
    had the set before."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_slots(documents))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, n_common = frequent.value
        seen: set[int] = set()
        for batch in slices(batches, SLICE_BYTES):
            codes, ends = shingle_sets(batch["text"])
            sizes = np.diff(ends, prepend=0)
            doc = np.repeat(np.arange(len(ends)), sizes)
            rarity = np.zeros(len(codes), np.int64)
            if len(common):
                slots = slots_of(codes)
                at = np.minimum(np.searchsorted(common, slots), len(common) - 1)
                rarity = np.where(common[at] == slots, n_common[at], 0)
            order = np.lexsort((codes, rarity, doc))
            place = np.arange(len(codes)) - np.repeat(ends - sizes, sizes)
            ids = set_ids(codes, ends)
            new = np.array([x not in seen and not seen.add(x) for x in ids.tolist()], bool)
            kept = (place <= (3 * sizes // 10)[doc]) & new[doc]
            stops = np.concatenate([[0], np.cumsum(np.bincount(doc[kept], minlength=len(ends)))]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(stops), pa.array(codes[order][kept].view(np.int64)))
            packed = pa.array([packed_counts(x) for x in np.split(codes, ends[:-1])][: len(ends)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["hash"], pa.array(ids), pa.array(sizes.astype(np.int64)), packed, keys],
                ["doc_id", "hash", "set", "n", "counts", "keys"],
            )

    schema = "doc_id long, hash long, set long, n long, counts binary, keys array<long>"
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("hash"))
    return stage(texts.mapInArrow(describe, schema), "shingle-sets")


def n_groups(size: int) -> int:
    """Number of groups of a set of ``size`` shingles."""
    return max(GROUPS, 1 << max(0, (size - 1) // 2).bit_length())


def packed_counts(codes: np.ndarray) -> bytes:
    """How many shingles of a set fall into each of its groups: a byte for each
    count where all fit, else four."""
    groups = n_groups(len(codes))
    counts = np.bincount((codes % np.uint64(groups)).astype(np.int64), minlength=groups)
    return counts.astype(np.uint8 if counts.max() < 256 else np.int32).tobytes()


def corner(packed: bytes, size: int, groups: int) -> np.ndarray:
    """Counts of a set of ``size`` shingles in ``groups`` groups, which are at
    most its own: a group's shingles stay together when groups are halved."""
    own = n_groups(size)
    counts = np.frombuffer(packed, np.uint8 if len(packed) == own else np.int32)
    return counts.reshape(-1, min(groups, own)).sum(axis=0, dtype=np.int32)


def full_sets(documents: DataFrame, hashes: DataFrame) -> DataFrame:
    """(``set``, ``codes``) of at least the sets whose texts have one of the
    ``hashes``: the shingles.  A filter leaves out most other texts."""
    # Of 64 slots or more for each text one is taken, up to 32 MB.
    bits = min(28, max(16, (64 * hashes.count()).bit_length()))
    slots = hashes.select(F.shiftrightunsigned("hash", 64 - bits).alias("slot")).distinct().toArrow()
    wanted = np.zeros(1 << bits, bool)
    wanted[np.asarray(slots["slot"])] = True
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = (np.asarray(batch["hash"]).view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
            hit = (shared.value[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)
            for part in slices([batch.filter(pa.array(hit))], SLICE_BYTES):
                codes, ends = shingle_sets(part["text"])
                packed = pa.array([x.tobytes() for x in np.split(codes, ends[:-1])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(codes, ends)), packed], ["set", "codes"])

    texts = documents.select("text", F.xxhash64("text").alias("hash"))
    return texts.mapInArrow(chosen, "set long, codes binary").dropDuplicates(["set"])


def likely(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs that the bound from their count vectors allows."""

    @F.arrow_udf("boolean")
    def allowed(one: pa.Array, other: pa.Array, n_one: pa.Array, n_other: pa.Array) -> pa.Array:
        found = []
        for x, y, n, m in zip(*(z.to_pylist() for z in (one, other, n_one, n_other)), strict=True):
            groups = n_groups(min(n, m))
            minima = np.minimum(corner(x, n, groups), corner(y, m, groups))
            found.append(7 * int(minima.sum()) >= 3 * (n + m))
        return pa.array(found, pa.bool_())

    first, second = (points.select(F.col("set").alias(x), F.col("n").alias(f"n_{x}"), F.col("counts").alias(f"counts_{x}")) for x in "ab")
    both = pairs.join(first, "a").join(second, "b").where("7 * least(n_a, n_b) >= 3 * (n_a + n_b)")
    return stage(both.where(allowed("counts_a", "counts_b", "n_a", "n_b")).select("a", "b"), "likely-pairs")


def linked(documents: DataFrame, pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose similarity is at least 3/4."""

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(one, other, strict=True):
            a, b = (np.frombuffer(z.as_py(), np.uint64) for z in (x, y))
            found.append(7 * len(np.intersect1d(a, b, assume_unique=True)) >= 3 * (len(a) + len(b)))
        return pa.array(found, pa.bool_())

    needed = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    sets = stage(full_sets(documents, points.join(needed, "set").select("hash")), "compared-sets")
    one, other = (sets.select(F.col("set").alias(x), F.col("codes").alias(y)) for x, y in (("a", "one"), ("b", "other")))
    return stage(pairs.join(one, "a").join(other, "b").where(similar("one", "other")).select("a", "b"), "linked-sets")


def bound_allows(corners: np.ndarray, sizes: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the summed minima of each pair of points allow a similarity of 3/4."""
    step = max(1, (1 << 22) // corners.shape[1])
    parts = [slice(i, i + step) for i in range(0, max(1, len(one)), step)]
    minima = [np.minimum(corners[one[x]], corners[other[x]]).sum(axis=1, dtype=np.int64) for x in parts]
    return 7 * np.concatenate(minima) >= 3 * (sizes[one] + sizes[other])


def overlapping(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points whose summed minima allow a similarity of 3/4, by a
    join of an R-tree with itself.  Nodes hold ``FAN_OUT`` neighbours in the
    order of size and counts, and know the largest of each count."""
    order = np.lexsort((*points.T[:4], sizes))
    levels = [(points[order], sizes[order])]
    while len(levels[-1][1]) > FAN_OUT:
        corner, size = levels[-1]
        cuts = np.arange(0, len(size), FAN_OUT)
        levels.append((np.maximum.reduceat(corner, cuts), np.minimum.reduceat(size, cuts)))
    one, other = np.triu_indices(len(levels[-1][1]))
    for depth in range(len(levels) - 1, -1, -1):
        corner, size = levels[depth]
        kept = bound_allows(corner, size, one, other)
        one, other = one[kept], other[kept]
        if depth:
            child = np.arange(FAN_OUT)
            below = len(levels[depth - 1][1])
            a = np.repeat(one[:, None] * FAN_OUT + child, FAN_OUT, axis=1).ravel()
            b = np.tile(other[:, None] * FAN_OUT + child, (1, FAN_OUT)).ravel()
            real = (a <= b) & (b < below) & (a < below)
            one, other = a[real], b[real]
    apart = one < other
    return order[one[apart]], order[other[apart]]


def components(links: DataFrame) -> DataFrame:
    """(``set``, ``group``): the lowest id that links reach from each set.
    Labels spread along links and then along themselves, so long chains
    shorten by half in each round, until both ends of every link agree."""
    edges = links.select("a", "b").union(links.select("b", "a"))
    labels = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("group")).withColumnRenamed("a", "set")
    while True:
        near = edges.join(labels.withColumnRenamed("set", "b"), "b").groupBy("a").agg(F.min("group").alias("near"))
        spread = labels.join(near.withColumnRenamed("a", "set"), "set").select("set", F.least("group", "near").alias("new"))
        jump = labels.select(F.col("set").alias("new"), F.col("group").alias("further"))
        labels = stage(spread.join(jump, "new").select("set", F.least("new", "further").alias("group")), "labels")
        ends = [labels.select(F.col("set").alias(x), F.col("group").alias(f"group_{x}")) for x in "ab"]
        if links.join(ends[0], "a").join(ends[1], "b").where("group_a != group_b").isEmpty():
            return labels


def merged_blocks(blocks: DataFrame, groups: DataFrame, points: DataFrame) -> DataFrame:
    """``block``, ``band``, ``set`` and ``group``: any two sets of similar size
    that share enough keys to link, but no group, are together in a block.

    Sets of similar size are those of one power of two and the smallest of the
    next.  Similar texts share many shingles, whose blocks hold nearly the same
    sets; those with the same lowest set become one.  A set that shares at most
    1/40 as many keys with other groups as it has shingles can link with none of
    them and is left out; see ``pairs_with_leaders``."""
    labelled = blocks.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set")).join(points.select("set", "n"), "set")
    band = F.ceil(F.log2("n")).cast("int")
    # Of linked sets, the larger one has at most 4/3 of the other's shingles.
    bands = F.when(0.75 * F.col("n") <= F.pow(F.lit(2.0), band - 1), F.array(band, band - 1)).otherwise(F.array(band))
    labelled = labelled.select("key", "set", "n", "group", F.explode(bands).alias("band"))
    split = labelled.groupBy("key", "band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min("set").alias("lowest"))
    members = labelled.join(split.where("low < high"), ["key", "band"])
    members = members.groupBy("lowest", "band", "set", "group", "n").agg(F.count("*").alias("shared"))
    members = members.withColumn("shared", F.sum("shared").over(Window.partitionBy("set", "band"))).where("40 * shared > n")
    return stage(members.select(F.xxhash64("lowest", "band").alias("block"), "band", "set", "group"), "merged-blocks")


def pairs_between_groups(blocks: DataFrame, groups: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of sets that share a block but no group and that the
    bound allows to link, each once: the first block with both sets gives it.

    The sets of a large block are dealt into tiles, and each pair of tiles is a
    task of its own."""
    merged = merged_blocks(blocks, groups, points)
    counts = F.count("*") * F.greatest(F.pow(F.lit(2.0), F.max("band") - 1), F.lit(GROUPS))
    tiles = merged.groupBy("block").agg(F.ceil(counts / TILE_COUNTS).cast("int").alias("tiles"), F.min("group").alias("low"), F.max("group").alias("high"))
    merged = merged.join(tiles.where("low < high").select("block", "tiles"), "block")
    own = merged.groupBy("set").agg(F.collect_set("block").alias("own"))
    members = merged.join(own, "set").withColumn("tile", F.pmod("set", F.col("tiles")).cast("int"))
    members = members.withColumn("before", F.filter("own", lambda x: x < F.col("block")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).join(points.drop("hash"), "set")
    members = members.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})

    def search(ids: np.ndarray, group: np.ndarray, n: np.ndarray, tile: np.ndarray, before: list[list[int]], packed: list[bytes], band: int, one_tile: bool) -> np.ndarray:
        one, other = overlapping(np.array([corner(x, m, GROUPS) for x, m in zip(packed, n.tolist(), strict=True)]), n)
        apart = (group[one] != group[other]) & (one_tile | (tile[one] != tile[other]))
        one, other = one[apart], other[apart]
        groups = n_groups(1 << band)
        if groups > GROUPS and len(one):
            # The tree holds coarse counts; its pairs are bounded again by all of them.
            fine = np.array([corner(x, m, groups).astype(np.uint16) for x, m in zip(packed, n.tolist(), strict=True)])
            kept = bound_allows(fine, n, one, other)
            one, other = one[kept], other[kept]
        earlier = [frozenset(x) for x in before]
        first = np.array([earlier[i].isdisjoint(earlier[j]) for i, j in zip(one.tolist(), other.tolist(), strict=True)], bool)
        one, other = one[first], other[first]
        return np.sort([ids[one], ids[other]], axis=0)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks come one after the other; the last of a batch may go on in the next.
        held = None
        for batch in itertools.chain(batches, [None]):
            last = batch is None
            if not last:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held is None:
                return
            block, low, high, band, tile, ids, group, n = (np.asarray(held[x]) for x in held.column_names[:-2])
            new = np.flatnonzero((np.diff(block) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
            cuts = [0, *new.tolist(), *([held.num_rows] if last else [])]
            before, packed = (held[x].slice(0, cuts[-1]).to_pylist() for x in ("before", "counts"))
            found = [
                search(ids[x], group[x], n[x], tile[x], before[x], packed[x], int(band[x.start]), low[x.start] == high[x.start])
                for x in map(slice, cuts[:-1], cuts[1:])
            ]
            a, b = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            held = held.slice(cuts[-1])

    order = ["block", "low", "high"]
    members = members.select(*order, "band", "tile", "set", "group", "n", "before", "counts").repartition(*order).sortWithinPartitions(*order)
    return members.mapInArrow(search_blocks, "a long, b long")


def shared_blocks(rows: DataFrame) -> DataFrame:
    """``key``, ``set`` and ``n`` for every shingle that several sets have among
    their rarest, but for the ``leader`` of that block, of ``n_leader`` shingles;
    ``size`` counts the leader too.  The leader is the set whose blocks are
    largest in all: of copies that were edited here and there, the original,
    which is similar to all of them while they may not be to each other.

    Sets of n and m shingles, m the larger, overlap in 3 (n + m) / 7 if they
    link.  Each has over 3/10 of its shingles among its rarest, so that they share
    more than 3 (n + m) / 7 - 7 m / 10 of these: over a twentieth of either set."""
    by_key, by_set = Window.partitionBy("key"), Window.partitionBy("set")
    members = rows.select("set", "n", F.explode("keys").alias("key"))
    members = members.withColumns({"size": F.count("*").over(by_key), "low": F.min("set").over(by_key), "high": F.max("set").over(by_key)})
    members = members.where("low < high").select("key", "set", "n", "size").distinct()
    members = members.withColumns({"weight": F.sum("size").over(by_set), "shared": F.count("*").over(by_set)}).where("20 * shared > n")
    members = members.withColumns({"leader": F.max(F.struct("weight", "set", "n")).over(by_key), "size": F.count("*").over(by_key)})
    members = members.select("key", "set", "n", F.col("leader.set").alias("leader"), F.col("leader.n").alias("n_leader"), "size")
    return stage(members.where("set != leader"), "shingle-blocks")


def pairs_with_leaders(blocks: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of a set and a leader that may link.

    Of the keys that linked sets have to share, over half are in blocks that one
    of the two leads, or over half are in blocks with another leader.  The first
    kind of pair is returned; the second is left to ``pairs_between_groups``."""
    pairs = blocks.groupBy("leader", "n_leader", "set", "n").agg(F.count("*").alias("shared"))
    larger = F.greatest("n", "n_leader")
    sizes_allow = 7 * F.least("n", "n_leader") >= 3 * (F.col("n") + F.col("n_leader"))
    enough = 140 * F.col("shared") > 30 * (F.col("n") + F.col("n_leader")) - 49 * larger
    return stage(pairs.where(sizes_allow & enough).select(F.least("leader", "set").alias("a"), F.greatest("leader", "set").alias("b")), "pairs")


@as_one_table("similar-documents")
def near_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the lowest ``doc_id``
    that links reach, itself included.

    Rows without words are linked with nothing.  A row without a ``doc_id``
    takes part, and has a null component only if no linked row has an id."""
    rows = described(documents)
    blocks = shared_blocks(rows.where("n > 0 and keys is not null"))
    with_leader = pairs_with_leaders(blocks)
    points = stage(rows.where("keys is not null").select("set", "hash", "n", "counts").dropDuplicates(["set"]), "count-vectors")
    links = linked(documents, likely(with_leader, points), points)
    groups = components(links)

    # The leaders have met all others of their blocks.
    more = pairs_between_groups(blocks.where("size > 2").select("key", "set"), groups, points)
    more = stage(more.join(with_leader, ["a", "b"], "left_anti"), "pairs")
    if not more.isEmpty():
        groups = components(links.union(linked(documents, more, points)))

    joined = rows.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    lowest = joined.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return joined.join(lowest, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of similar texts; rows without
    words all stay.  Rows are told apart by ``doc_id`` and ``text``, so ids may
    repeat; of rows with the same id and text, one stays."""
    key = F.xxhash64("doc_id", "text")
    groups = near_groups(documents.select(key.alias("doc_id"), "text")).where("n_shingles > 0")
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_document")).distinct()
    repeated = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_document")).count().where("count > 1")
    kept = documents.withColumn("_document", key).join(others, "_document", "left_anti")
    single = kept.join(repeated, "_document", "left_anti")
    first = kept.join(repeated, "_document", "left_semi").dropDuplicates(["_document"])
    return single.unionByName(first).select(*documents.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of every document."""
    return near_groups(read_documents(spark, tables_dir))
