"""Rank documents for search items by the words they share, rare ones first.

Terms are maximal stretches of ASCII letters, digits and characters beyond
ASCII, A-Z in lower case.  A document's score sums, over the item's terms, a
weight for the term's rarity times a share that grows with its occurrences and
shrinks with the document's length; all in whole numbers.

Every task ranks its own documents, some at a time, one term after the other.
The rarest come first and open an accumulator for each document that holds
them.  Once all terms left together cannot lift a new document to the score of
the last one in the ranking, no accumulator is opened any more, and the open
ones take up the remaining terms exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import read_documents, shared_folder, slices

BEST = 50
# Items are searched in blocks of about this many bytes, so that what a task
# holds of them does not grow with their number.
BLOCK_BYTES = 4 << 20
TERM_BYTES = bytes(
    x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x >= 128 else 32 for x in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in their order, with repeats."""
    return (text or b"").translate(TERM_BYTES).split()


class Occurrences:
    """How often each of some documents holds the terms of a vocabulary."""

    def __init__(self, texts: pa.Array, numbers: dict[bytes, int]) -> None:
        known, lengths = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            terms = terms_of(text)
            lengths.append(len(terms))
            known.append(np.fromiter((numbers.get(x, -1) for x in terms), np.int64, len(terms)))
        self.lengths = np.array(lengths, np.int64)
        code = np.concatenate([np.empty(0, np.int64), *known]) * len(lengths) + np.repeat(np.arange(len(lengths)), self.lengths)
        code, self.times = np.unique(code[code >= 0], return_counts=True)
        self.term, self.document = np.divmod(code, max(1, len(lengths)))
        self.starts = np.searchsorted(self.term, np.arange(len(numbers) + 1))


def term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """Documents holding each term of the vocabulary, documents with any term,
    and the length of all documents in terms."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(shared.value) + 2, np.int64)
        for batch in slices(batches):
            found = Occurrences(batch["text"], shared.value)
            n[:-2] += np.diff(found.starts)
            n[-2:] += (found.lengths > 0).sum(), found.lengths.sum()
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(n[held])], ["term", "n"])

    sums = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(numbers) + 2, np.int64)
    n[np.asarray(sums["term"])] = np.asarray(sums["n"])
    shared.destroy()
    return n[:-2], int(n[-2]), int(n[-1])


def best_scores(terms: np.ndarray, found: Occurrences, shares: np.ndarray, ceilings: np.ndarray, floor: int, k: int) -> np.ndarray:
    """Scores of the documents for an item; those that cannot be among the
    ``k`` best, or cannot reach ``floor``, may have less than their score.

    ``terms`` come rarest first; ``ceilings`` are their largest shares."""
    scores = np.zeros(len(found.lengths), np.int64)
    left = np.cumsum(ceilings[terms][::-1])[::-1]
    open_ones = None
    for term, bound in zip(terms.tolist(), left.tolist(), strict=True):
        postings = slice(found.starts[term], found.starts[term + 1])
        holders, share = found.document[postings], shares[postings]
        if open_ones is None:
            last = int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
            # A document that only equals the last one can still come before it.
            if bound < max(last, floor):
                open_ones = np.flatnonzero(scores)
        if open_ones is None:
            scores[holders] += share
        elif len(holders):
            at = np.minimum(np.searchsorted(holders, open_ones), len(holders) - 1)
            hit = holders[at] == open_ones
            scores[open_ones[hit]] += share[at[hit]]
    return scores


def search_block(documents: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """``item`` (key), ``doc_id``, ``score``: each task's ``k`` best documents
    for every item."""
    held = [sorted(set(terms_of(x))) for x in items["text"].cast(pa.binary()).to_pylist()]
    numbers = {x: i for i, x in enumerate(sorted({y for x in held for y in x}))}
    holding, n_documents, n_terms = term_counts(documents, numbers)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(x) + 1))) for x in holding], np.int64)
    wanted = [np.array([numbers[y] for y in x], np.int64) for x in held]
    wanted = [x[np.lexsort((x, holding[x]))] for x in wanted]
    shared = documents.sparkSession.sparkContext.broadcast((numbers, weights, wanted, np.asarray(items["item"])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weights, wanted, keys = shared.value
        ids = [np.empty(0, np.int64) for _ in wanted]
        best = [np.empty(0, np.int64) for _ in wanted]
        for batch in slices(batches, 4 << 20):
            found = Occurrences(batch["text"], numbers)
            # Rows without an id are the last among equal scores.
            own = np.asarray(batch["doc_id"].fill_null(np.iinfo(np.int64).max))
            length = 50 + 50 * found.lengths * n_documents // max(1, n_terms)
            shares = weights[found.term] * (1_000_000_000 * found.times // (1000 * found.times + 20 * length[found.document]))
            ceilings = np.zeros(len(numbers), np.int64)
            np.maximum.at(ceilings, found.term, shares)
            for i, terms in enumerate(wanted):
                floor = int(best[i][-1]) if len(best[i]) == k else 0
                scores = best_scores(terms, found, shares, ceilings, floor, k)
                new = np.flatnonzero(scores >= max(1, floor))
                if len(new):
                    all_ids, all_scores = np.concatenate([ids[i], own[new]]), np.concatenate([best[i], scores[new]])
                    order = np.lexsort((all_ids, -all_scores))[:k]
                    ids[i], best[i] = all_ids[order], all_scores[order]
        if wanted:
            doc_ids = np.concatenate(ids)
            columns = [
                pa.array(np.repeat(keys, [len(x) for x in ids])),
                pa.array(doc_ids, mask=doc_ids == np.iinfo(np.int64).max),
                pa.array(np.concatenate(best)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(search, "item long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k``
    highest scores above 0 for each item, equal ones by ascending ``doc_id``.

    A null text has no terms and is never found; a row without an id comes last
    among equal scores.  Rows of ``items`` with the same id and text are one
    item; rows with the same id and different texts are ranked apart."""
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    items = items.select("item_id", text.alias("text"), F.xxhash64("item_id", text).alias("item")).dropDuplicates(["item"])
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    folder = shared_folder(spark, "ranked-search")
    for block in range(blocks):
        chosen = items.where(F.pmod("item", F.lit(blocks)) == block).select("item", "text").toArrow()
        search_block(documents, chosen, k).write.parquet(f"{folder}/block-{block}")
    found = spark.read.parquet(*[f"{folder}/block-{x}" for x in range(blocks)])
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def document_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every item of ``benchmark``."""
    return search(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
