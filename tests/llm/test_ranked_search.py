from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from helpers import ODD, write_documents

from tidepool.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lowered_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or "")]


def every_score(rows, items, k):
    """Score each document for each item, and sort."""
    counts = [(key, Counter(lowered_terms(text))) for key, text, *_ in rows]
    n_documents = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    holding = Counter(x for _, c in counts for x in c)
    found = []
    for item_id, text in items:
        scores = []
        for key, c in counts:
            length = 50 + 50 * c.total() * n_documents // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[x] + 1))) * (1_000_000_000 * c[x] // (1000 * c[x] + 20 * length))
                for x in set(lowered_terms(text)) & set(c)
            )
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        found += [(item_id, i + 1, key, -score) for i, (score, _, _, key) in enumerate(sorted(scores)[:k])]
    return found


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_ranking_equals_every_score(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    draw = random.Random(4)

    def word():
        """Numbers are skewed, so that items mix rare and very common words."""
        return f"W{int(300 * draw.random() ** 4)}"

    rows = list(ODD) + [(100 + i, " ".join(word() for _ in range(draw.randrange(60))), None, None, None) for i in range(400)]
    rows += [(1000 - i, "twin Ärger w1, w2", None, None, None) for i in range(30)]
    items = [(i, " ".join(word() for _ in range(25))) for i in range(40)]
    items += [(90, None), (91, ""), (92, "twin"), (93, "absent-from everything?"), (94, "äRGER ärger Ärger"), (95, "THE mat; key")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    tables = write_documents(spark, tmp_path, rows, extra="score")
    for k in (3, 50):
        found = ranked_search.search(
            ranked_search.read_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"), k
        )
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, every_score(rows, items, k)))


def test_empty_tables(spark, tmp_path):
    write_documents(spark, tmp_path / "a", [])
    spark.createDataFrame([(1, "word")], "item_id long, text string").write.parquet(f"{tmp_path}/a/benchmark.parquet")
    write_documents(spark, tmp_path / "b", ODD)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/b/benchmark.parquet")
    for folder in ("a", "b"):
        found = ranked_search.document_ranking(spark, f"{tmp_path}/{folder}")
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
