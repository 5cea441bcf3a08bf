from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from helpers import ODD, write_documents

from tidepool.llm import context_tree


def test_base_score_equals_a_plain_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(context_tree, "COMMON_SHARE", 0.01)
    rows = ODD + [(100 + i, f"Some Text number{i} some\x0btext É {i % 3}", None, None, None) for i in range(40)]
    found = context_tree.document_scores(spark, write_documents(spark, tmp_path / "a", rows, extra="held_out")).collect()
    tokens = [(r[0], [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r[1] or "")), None]) for r in rows]
    held = [key is not None and zlib.crc32(str(key).encode()) % 10 == 0 for key, _ in tokens]
    counts = Counter(x for (_, words), out in zip(tokens, held, strict=True) if not out for x in words)
    n = sum(counts.values())
    size = math.log10(n + 0.1 * (len(counts) + 1))
    expected = [
        (str(key), out, len(words), sum(counts[x] > 0 for x in words), n, round(sum(math.log10(counts[x] + 0.1) - size for x in words), 4))
        for (key, words), out in zip(tokens, held, strict=True)
    ]
    assert sorted((str(r[0]), *r[1:5], round(r[5], 4)) for r in found) == sorted(expected)
    assert all(r.score < 0 for r in found)
    assert context_tree.document_scores(spark, write_documents(spark, tmp_path / "b", [])).count() == 0


def brute_force(levels, context: int, byte: int) -> float:
    """The mixture for one byte, choice by choice, from sequential counts."""

    def kt(zeros: float, ones: float) -> float:
        p = 1.0
        for i in range(int(zeros)):
            p *= (i + 0.5) / (i + 1)
        for i in range(int(ones)):
            p *= (i + 0.5) / (zeros + i + 1)
        return p

    def seen(counts, choice: int, bit: int) -> tuple[float, float]:
        width = 8 - bit
        low = (choice << width) - 256
        half = 1 << (width - 1)
        return counts[low : low + half].sum(), counts[low + half : low + 2 * half].sum()

    def weighted(depth: int, node: int, choice: int, bit: int) -> float:
        nodes, table = levels[depth]
        counts = table[list(nodes).index(node)]
        own = kt(*seen(counts, choice, bit))
        if depth == len(levels) - 1:
            return own
        deeper, rest = 1.0, counts.copy()
        for below, more in zip(*levels[depth + 1], strict=True):
            if int(below) & ((1 << 8 * depth) - 1) == node:
                deeper *= weighted(depth + 1, int(below), choice, bit)
                rest = rest - more
        return 0.5 * own + 0.5 * deeper * kt(*seen(rest, choice, bit))

    total, choice = 1.0, 1
    for bit in range(8):
        taken = byte >> (7 - bit) & 1
        before = weighted(0, 0, choice, bit)
        step = ((choice << (8 - bit)) - 256) + (taken << (7 - bit))
        added = []
        for depth, (nodes, table) in enumerate(levels):
            table = table.copy()
            for i, node in enumerate(nodes):
                table[i, step] += int(node) == context & ((1 << 8 * depth) - 1)
            added.append((nodes, table))
        levels, kept = added, levels
        total *= weighted(0, 0, choice, bit) / before
        levels = kept
        choice = 2 * choice + taken
    return math.log10(total)


def test_tree_predicts_as_sequential_weighting():
    text = b"abracadabra abraham"
    tables = [Counter() for _ in range(3)]
    for i, byte in enumerate(text):
        for depth in range(3):
            tables[depth][sum(text[i - k - 1] << 8 * k for k in range(depth) if i - k - 1 >= 0), byte] += 1
    levels = []
    for table in tables:
        nodes = sorted({node for node, _ in table})
        counts = np.zeros((len(nodes), 256))
        for (node, byte), n in table.items():
            counts[nodes.index(node), byte] += n
        levels.append((np.array(nodes, np.uint64), counts))
    tree = context_tree.Tree.learn(levels)
    for before, byte in [(b"br", "a"), (b"ra", "c"), (b"ab", "z"), (b"qa", "b")]:
        context = before[1] | before[0] << 8
        got = tree.score(np.array([context << 8 | ord(byte)], np.uint64))[0]
        if context in levels[2][0]:
            assert got == pytest.approx(brute_force(levels, context, ord(byte)), abs=1e-4)
    for depth in range(3):
        assert np.allclose((10.0 ** tree.scores[depth]).sum(axis=1), 1, atol=1e-4)


def test_rare_contexts_count_as_common_ones_do(spark, tmp_path, monkeypatch):
    texts = [" ".join(f"{w}{i * k % 17}" for k, w in enumerate("the tree of rare words and Bytes é".split())) for i in range(60)]
    folder = write_documents(spark, tmp_path / "a", [(i, text, None, None, None) for i, text in enumerate(texts)])

    def scores() -> dict[int, float]:
        return {r.doc_id: r.score for r in context_tree.document_scores(spark, folder).collect()}

    monkeypatch.setattr(context_tree, "NODE_SHARE", 0.0)
    expected = scores()
    # Most contexts get no node in memory, and most bytes are joined.
    monkeypatch.setattr(context_tree, "NODE_SHARE", 0.02)
    assert scores() == pytest.approx(expected, rel=1e-5)
    monkeypatch.setattr(context_tree, "COMMON_BYTE_SHARE", 0.01, raising=False)
    assert scores() == pytest.approx(expected, rel=1e-5)
