"""Score texts with a context tree that is learned from the corpus.

Context-tree weighting predicts each byte as eight binary choices.  For every
context of up to ``DEPTH`` bytes a Krichevsky-Trofimov estimate is kept for
each choice, and all depths are mixed by how well they would have coded the
training texts.  The sum of the predictions' logarithms is the text's code
length.  A plain word-frequency score of the same corpus stands beside it.

The tree has a node for every context of the training texts.  Those of common
contexts are learned in one place, and the subtrees of the others in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import read_documents, slices, stage
from tidepool.llm.tokens import BASE, Bytes, counted

DEPTH = 5
# Contexts with this share of all bytes are learned together, at most 1 / share
# of each depth.  A rarer one is learned with those below it in a task.  The
# share changes no score.
NODE_SHARE = 1e-4
# Words with this share of all tokens, and bytes after contexts with this share
# of all bytes, are looked up in memory, at most 1 / share of them; the others
# are joined.
COMMON_SHARE = 2e-6
COMMON_BYTE_SHARE = 5e-8
SMOOTHING = 0.1


def contexts(data: Bytes) -> tuple[np.ndarray, np.ndarray]:
    """For every byte, and the end of every text as a zero byte: a code that
    holds it in the lowest eight bits and the bytes before it above, nearest
    first; and the number of its text."""
    owner = np.repeat(np.arange(len(data.lengths)), data.lengths + 1)
    ends = np.cumsum(data.lengths + 1)
    at = np.arange(len(owner)) + np.repeat(data.starts - np.concatenate([[0], ends[:-1]]), data.lengths + 1)
    flat = data.flat.astype(np.uint64)
    code = flat.copy()
    for back in range(1, DEPTH + 1):
        code[back:] |= flat[:-back] << np.uint64(8 * back)
    return code[at], owner


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0, by Stirling's series after a shift."""
    shift = np.ones_like(x)
    for i in range(8):
        shift *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def choices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones seen at each of the 255 binary choices of a byte, from
    the counts of 256 bytes.  Choice 1 is the highest bit; choice ``i`` is
    followed by ``2 i`` after a zero and ``2 i + 1`` after a one."""
    heap = np.zeros((len(counts), 512))
    heap[:, 256:] = counts
    for i in range(255, 0, -1):
        heap[:, i] = heap[:, 2 * i] + heap[:, 2 * i + 1]
    return heap[:, 0:512:2][:, :256], heap[:, 1:512:2][:, :256]


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of the choices seen."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def cut(context: np.ndarray, depth: int) -> np.ndarray:
    """The nearest ``depth`` bytes of each context."""
    return context & np.uint64((1 << 8 * depth) - 1)


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in ascending ``keys``, and which are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Places:
    """``look_up`` for many values: a table by hash finds most of them in one
    step, since of the keys that meet in a slot it holds the most frequent."""

    def __init__(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.keys = keys
        self.shift = np.uint64(64 - (2 * len(keys) + 1).bit_length())
        self.places = np.zeros(1 << (64 - int(self.shift)), np.int64)
        order = np.argsort(n)
        self.places[self._slots(keys[order])] = order

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(BASE) >> self.shift).astype(np.int64)

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return look_up(self.keys, wanted)
        at = self.places[self._slots(wanted)]
        hit = self.keys[at] == wanted
        left = np.flatnonzero(~hit)
        at[left], hit[left] = look_up(self.keys, wanted[left])
        return at, hit


def missing_depth(nodes: list[np.ndarray], context: np.ndarray) -> np.ndarray:
    """The least depth at which a context has no node, or the number of depths."""
    depths = np.full(len(context), len(nodes))
    for depth in range(len(nodes) - 1, -1, -1):
        depths[~look_up(nodes[depth], cut(context, depth))[1]] = depth
    return depths


@dataclass
class Tree:
    """``contexts[d]``: codes of the nodes of depth ``d``, ascending;
    ``scores[d]``: log10 of the probability of each next byte there.  If a
    subtree below a node predicts a one with probability p, the whole tree does
    with ``above[d] + passed[d] * p``, for each choice."""

    contexts: list[np.ndarray]
    scores: list[np.ndarray]
    above: list[np.ndarray]
    passed: list[np.ndarray]

    @classmethod
    def learn(cls, levels: list[tuple[np.ndarray, np.ndarray]], others: list[np.ndarray] | None = None) -> Tree:
        """From the nodes of each depth and the counts of bytes after them.
        ``others[d]`` is ln of the probability of each choice in the subtrees
        below a node that ``levels`` leaves out."""
        weighted = None
        shares, estimates = [None] * len(levels), [None] * len(levels)
        for depth in range(len(levels) - 1, -1, -1):
            nodes, counts = levels[depth]
            zeros, ones = choices(counts)
            own = block_probability(zeros, ones)
            estimates[depth] = ((ones + 0.5) / (zeros + ones + 1)).astype(np.float32)
            if depth == len(levels) - 1:
                weighted, shares[depth] = own, np.ones(own.shape, np.float32)
                continue
            deeper = others[depth].copy() if others else np.zeros(own.shape)
            np.add.at(deeper, np.searchsorted(nodes, cut(levels[depth + 1][0], depth)), weighted)
            weighted = np.logaddexp(own, deeper) - np.log(2)
            shares[depth] = np.exp(own - np.log(2) - weighted).astype(np.float32)
        scores, bases, rests = [], [], []
        for depth, (nodes, _) in enumerate(levels):
            base, passed = np.zeros((len(nodes), 256), np.float32), np.ones((len(nodes), 256), np.float32)
            for above in range(depth, -1, -1):
                at = np.searchsorted(levels[above][0], cut(nodes, above))
                base = shares[above][at] * estimates[above][at] + (1 - shares[above][at]) * base
                passed *= 1 - shares[above][at]
            bases.append(base)
            rests.append(passed)
            # Nothing is known of a context that was never seen.
            one = base + passed / 2
            total = np.zeros((len(nodes), 256), np.float32)
            byte = np.arange(256)
            for bit in range(8):
                choice, taken = (256 + byte) >> (8 - bit), (byte >> (7 - bit)) & 1
                total += np.log10(np.where(taken, one[:, choice], 1 - one[:, choice]))
            scores.append(total)
        return cls([nodes for nodes, _ in levels], scores, bases, rests)

    def score(self, code: np.ndarray) -> np.ndarray:
        """log10 of the probability of each coded byte after its context."""
        found = np.empty(len(code), np.float32)
        left, context = np.arange(len(code)), code >> np.uint64(8)
        for depth in range(len(self.contexts) - 1, -1, -1):
            at, hit = look_up(self.contexts[depth], cut(context[left], depth))
            found[left[hit]] = self.scores[depth][at[hit], (code[left[hit]] & np.uint64(255)).astype(np.int64)]
            left = left[~hit]
        found[left] = -8 * np.log10(2)
        return found

    def score_below(self, code: np.ndarray, depths: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """The same for contexts without a node from ``depths`` on, where
        subtrees predict a one with the probabilities ``ones``."""
        choice, taken = path(code)
        found = np.empty(len(code))
        for depth in np.unique(depths).tolist():
            of = np.flatnonzero(depths == depth)
            node = np.searchsorted(self.contexts[depth - 1], cut(code[of] >> np.uint64(8), depth - 1))[:, None]
            one = self.above[depth - 1][node, choice[of]] + self.passed[depth - 1][node, choice[of]] * ones[of]
            found[of] = np.log10(np.where(taken[of], one, 1 - one)).sum(axis=1)
        return found


def path(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight choices that lead to each coded byte, and what is chosen."""
    byte = (code & np.uint64(255)).astype(np.int64)[:, None]
    return (256 + byte) >> np.arange(8, 0, -1), byte >> np.arange(7, -1, -1) & 1


def learn_subtrees(code: np.ndarray, n: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
    """Learn whole subtrees, whose highest nodes have the depths ``roots``,
    from each code and its count.

    Returns the probability of a one at the eight choices of each code, and
    for each depth of highest nodes: the depth, their contexts with a choice in
    the lowest eight bits, and ln of the choice's probability."""
    choice, taken = path(code)
    one, tops = np.zeros(choice.shape), []
    below, weighted = np.empty(0, np.uint64), np.empty(0)
    for depth in range(DEPTH, 0, -1):
        inside = np.flatnonzero(roots <= depth)
        if not len(inside):
            break
        places = cut(code[inside] >> np.uint64(8), depth)[:, None] << np.uint64(8) | choice[inside].astype(np.uint64)
        places, first, at = np.unique(places.ravel(), return_index=True, return_inverse=True)
        seen = np.repeat(n[inside], 8)
        ones = np.bincount(at, seen * taken[inside].ravel(), len(places))
        zeros = np.bincount(at, seen, len(places)) - ones
        own = block_probability(zeros, ones)
        share = np.ones(len(places))
        if depth < DEPTH:
            parent = cut(below >> np.uint64(8), depth) << np.uint64(8) | below & np.uint64(255)
            deeper = np.bincount(np.searchsorted(places, parent), weighted, len(places))
            mean = np.logaddexp(own, deeper) - np.log(2)
            share, own = np.exp(own - np.log(2) - mean), mean
        estimate = (ones + 0.5) / (zeros + ones + 1)
        share, estimate = share[at].reshape(-1, 8), estimate[at].reshape(-1, 8)
        one[inside] = share * estimate + (1 - share) * one[inside]
        top = roots[inside][first // 8] == depth
        tops.append((depth, places[top], own[top]))
        below, weighted = places[~top], own[~top]
    return one, tops


def corpus_counts(documents: DataFrame) -> DataFrame:
    """(``kind``, ``key``, ``n``, ``trained``): how often each word
    (kind 0, by hash) and each context with its next byte (kind 1) occur in all
    texts and in those not ``held_out``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {0: [], 1: []}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            return counted(*(np.concatenate(x) for x in zip(*held[kind], strict=True)))

        for batch in slices(batches):
            data = Bytes(batch["text"], gap=DEPTH)
            trains = ~np.array(batch["held_out"].to_pylist(), bool)
            words, owner = data.words()
            held[0].append((words, np.stack([np.ones(len(words), np.int64), trains[owner]], axis=1)))
            code, owner = contexts(data)
            for learned in (True, False):
                keys, n = counted(code[trains[owner] == learned])
                held[1].append((keys, np.stack([n, n * learned], axis=1)))
            for kind in (0, 1):
                if len(held[kind]) > 16:
                    held[kind] = [merged(kind)]
        for kind in (0, 1):
            if held[kind]:
                keys, n = merged(kind)
                for i in range(0, len(keys), 100_000):
                    part = [x[i : i + 100_000].view(np.int64) for x in (keys, n[:, 0].copy(), n[:, 1].copy())]
                    columns = [pa.array(np.full(len(part[0]), kind, np.int32)), *map(pa.array, part)]
                    yield pa.RecordBatch.from_arrays(columns, ["kind", "key", "n", "trained"])

    rows = documents.select("text", "held_out").mapInArrow(count, "kind int, key long, n long, trained long")
    return stage(rows.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")), "corpus-counts")


def learn_tree(counts: DataFrame) -> DataFrame:
    """(``key``, ``n``, ``value``): log10 of the probability of each byte after
    its context, for all that occur in ``counts``, and how often they do."""
    spark = counts.sparkSession
    grams = counts.where("kind = 1").select("key", "n", "trained")
    total = grams.agg(F.sum("trained")).first()[0] or 0
    levels = []
    for depth in range(DEPTH + 1):
        level = grams.groupBy(F.col("key").bitwiseAND((1 << 8 * (depth + 1)) - 1).alias("key")).agg(F.sum("trained").alias("n"))
        node = F.shiftright("key", 8)
        least = max(1.0, NODE_SHARE * total) if depth else 0.0
        common = level.groupBy(node.alias("node")).agg(F.sum("n").alias("size")).where(F.col("size") >= least)
        rows = level.withColumn("node", node).join(common.select("node"), "node").select("node", F.col("key").bitwiseAND(255).alias("next"), "n")
        found = rows.toArrow()
        nodes, at = np.unique(np.asarray(found["node"]).astype(np.uint64), return_inverse=True)
        table = np.zeros((len(nodes), 256))
        table[at, np.asarray(found["next"]).astype(np.int64)] = np.asarray(found["n"])
        levels.append((nodes, table))

    rare = rare_subtrees(grams, [nodes for nodes, _ in levels])
    others = [np.zeros(table.shape) for _, table in levels]
    weights = rare.where("key is null").groupBy("depth", "place").agg(F.sum("weight").alias("weight")).toArrow()
    depths, places = np.asarray(weights["depth"]), np.asarray(weights["place"]).astype(np.uint64)
    for depth in range(DEPTH):
        of = depths == depth + 1
        at = np.searchsorted(levels[depth][0], places[of] >> np.uint64(8))
        others[depth][at, (places[of] & np.uint64(255)).astype(np.int64)] = np.asarray(weights["weight"])[of]
    tree = spark.sparkContext.broadcast(Tree.learn(levels, others))

    def score_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = np.asarray(batch["key"]).view(np.uint64)
            common = look_up(tree.value.contexts[DEPTH], code >> np.uint64(8))[1]
            batch = batch.filter(pa.array(common))
            value = tree.value.score(code[common]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch["key"], batch["n"], pa.array(value)], ["key", "n", "value"])

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones = np.asarray(batch["ones"].flatten()).reshape(-1, 8)
            value = tree.value.score_below(np.asarray(batch["key"]).view(np.uint64), np.asarray(batch["depth"]), ones)
            yield pa.RecordBatch.from_arrays([batch["key"], batch["n"], pa.array(value)], ["key", "n", "value"])

    kinds = "key long, n long, value double"
    below = rare.where("key is not null").select("depth", "key", "n", "ones")
    return stage(grams.select("key", "n").mapInArrow(score_common, kinds).union(below.mapInArrow(score_rare, kinds)), "byte-scores")


def rare_subtrees(grams: DataFrame, nodes: list[np.ndarray]) -> DataFrame:
    """Learn the subtrees of all contexts that are not in ``nodes``.

    Rows with a ``key`` have the ``depth`` of its subtree's highest node and the
    probabilities of a one, ``ones``, at its eight choices.  The others have ln
    of the probability, ``weight``, of a choice in highest nodes of that depth;
    ``place`` is the context above these with the choice in the lowest bits."""
    common = grams.sparkSession.sparkContext.broadcast(nodes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context = np.asarray(batch["key"]).view(np.uint64) >> np.uint64(8)
            depths = missing_depth(common.value, context)
            root = context & ((np.uint64(1) << (8 * depths).astype(np.uint64)) - np.uint64(1))
            columns = [pa.array(depths.astype(np.int32)), pa.array(root.view(np.int64)), *batch.columns]
            yield pa.RecordBatch.from_arrays(columns, ["depth", "root", *batch.schema.names]).filter(pa.array(depths <= DEPTH))

    names = ["depth", "key", "n", "ones", "place", "weight"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.int64(), pa.float64()]

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        size = len(columns["depth"])
        return pa.RecordBatch.from_arrays([columns.get(x, pa.nulls(size, t)) for x, t in zip(names, types, strict=True)], names)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for depths, code, n, trained in whole_subtrees(batches):
            code = code.view(np.uint64)
            ones, tops = learn_subtrees(code, trained, depths)
            for i in range(0, len(code), 10_000):
                part = slice(i, i + 10_000)
                ends = pa.array(np.arange(0, 8 * len(code[part]) + 1, 8, dtype=np.int32))
                listed = pa.ListArray.from_arrays(ends, pa.array(ones[part].ravel()))
                yield rows(depth=pa.array(depths[part]), key=pa.array(code[part].view(np.int64)), n=pa.array(n[part]), ones=listed)
            for depth, places, weight in tops:
                above = cut(places >> np.uint64(8), depth - 1) << np.uint64(8) | places & np.uint64(255)
                above, weight = counted(above, weight)
                yield rows(depth=pa.array(np.full(len(above), depth, np.int32)), place=pa.array(above.view(np.int64)), weight=pa.array(weight))

    assigned = grams.mapInArrow(assign, "depth int, root long, key long, n long, trained long")
    dealt = assigned.repartition("depth", "root").sortWithinPartitions("depth", "root")
    kinds = "depth int, key long, n long, ones array<double>, place long, weight double"
    return stage(dealt.mapInArrow(learn, kinds), "rare-contexts")


def whole_subtrees(batches: Iterator[pa.RecordBatch], size: int = 50_000) -> Iterator[list[np.ndarray]]:
    """``depth``, ``key``, ``n`` and ``trained`` of about ``size`` rows at a
    time, or of one larger subtree.  Rows come ordered by subtree."""
    held: list[pa.RecordBatch] = []

    def columns() -> list[np.ndarray]:
        table = pa.Table.from_batches(held)
        return [table[x].to_numpy() for x in ("depth", "key", "n", "trained")]

    for batch in batches:
        if not batch.num_rows:
            continue
        depth, root = np.asarray(batch["depth"]), np.asarray(batch["root"])
        starts = np.flatnonzero((depth[1:] != depth[:-1]) | (root[1:] != root[:-1])) + 1
        if held and (held[-1]["depth"][-1].as_py(), held[-1]["root"][-1].as_py()) != (depth[0], root[0]):
            starts = np.concatenate([[0], starts])
        if len(starts) and sum(x.num_rows for x in held) + starts[-1] >= size:
            held.append(batch.slice(0, starts[-1]))
            yield columns()
            held = [batch.slice(starts[-1])]
        else:
            held.append(batch)
    if held:
        yield columns()


def by_key(rows: DataFrame) -> list[np.ndarray]:
    """All columns in memory, ordered by the first one as unsigned numbers."""
    first, *others = (x.to_numpy() for x in rows.toArrow().columns)
    order = np.argsort(first.view(np.uint64))
    return [first.view(np.uint64)[order], *(x[order] for x in others)]


def score(documents: DataFrame) -> DataFrame:
    """Score every ``text``, learning from the rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequency) and ``score``
    (log10 probability of the text's bytes and end by the context tree).
    Letters A to Z count as lower case.  A null text is empty."""
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = corpus_counts(documents)
    codes = learn_tree(counts)
    words = counts.where("kind = 0")
    every, trained, distinct = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)
    ).first()
    ends = documents.where("not held_out").count()
    train_tokens, vocabulary = trained + ends, distinct + (ends > 0)
    size = codes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least, least_byte = max(1.0, COMMON_SHARE * every), max(1.0, COMMON_BYTE_SHARE * size)
    known = spark.sparkContext.broadcast(
        (*by_key(words.where(F.col("n") >= least).select("key", "trained")), *by_key(codes.where(F.col("n") >= least_byte).select("key", "n", "value")))
    )
    columns = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "kind", "key"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int32(), pa.int64()]
    schema = pa.schema(list(zip(columns, types, strict=True)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen, byte_keys, often, values = known.value
        places = Places(byte_keys, often)
        row = TaskContext.get().partitionId() << 36
        for batch in slices(batches):
            n = batch.num_rows
            data = Bytes(batch["text"], gap=DEPTH)
            hashes, owner = data.words()
            at, hit = look_up(keys, hashes)
            count = seen[at[hit]]
            base = np.bincount(owner[hit], np.log10(count + SMOOTHING), n) + np.log10(ends + SMOOTHING)
            familiar = np.bincount(owner[hit], count > 0, n).astype(np.int64) + (ends > 0)
            code, text_of = contexts(data)
            at, common = places.look_up(code)
            own = [row + np.arange(n), batch["doc_id"], batch["held_out"], np.bincount(owner, minlength=n) + 1, familiar, base]
            own += [np.bincount(text_of[common], values[at[common]], n), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) if isinstance(x, np.ndarray) else x for x, t in zip(own, types, strict=True)], schema=schema)
            for kind, of, rare in ((0, owner[~hit], hashes[~hit]), (1, text_of[~common], code[~common])):
                empty = [pa.nulls(len(rare), t) for t in types[1:-2]]
                kinds = pa.array(np.full(len(rare), kind, np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(row + of), *empty, kinds, pa.array(rare.view(np.int64))], schema=schema)
            row += n

    kinds = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, kind int, key long"
    found = stage(documents.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(scored, kinds), "scored")
    rare_words = words.where(F.col("n") < least).select("kind", "key", (F.col("trained") > 0).alias("known"), F.log10(F.col("trained") + SMOOTHING).alias("value"))
    rare_codes = codes.where(F.col("n") < least_byte).select(F.lit(1).alias("kind"), "key", F.lit(False).alias("known"), "value")
    rare = (
        found.where("key is not null")
        .select("row", "kind", "key")
        .join(rare_words.union(rare_codes), ["kind", "key"])
        .groupBy("row")
        .agg(
            F.count_if("known").alias("more"),
            F.sum(F.when(F.col("kind") == 0, F.col("value"))).alias("added"),
            F.sum(F.when(F.col("kind") == 1, F.col("value"))).alias("coded"),
        )
    )
    size = float(np.log10(train_tokens + SMOOTHING * (vocabulary + 1)))
    return (
        found.where("key is null")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("added", F.lit(0.0)) - F.col("n_tokens") * size).alias("base_score"),
            (F.col("score") + F.coalesce("coded", F.lit(0.0))).alias("score"),
        )
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one in ten, by the CRC-32 of its id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score(read_documents(spark, tables_dir).withColumn("held_out", held_out))
