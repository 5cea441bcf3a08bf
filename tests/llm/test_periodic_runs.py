from __future__ import annotations

import numpy as np
from helpers import ODD, write_documents

from tidepool.llm import periodic_runs
from tidepool.llm.common import read_documents


def runs_by_trial(words):
    """Every start and length for each period, smallest period first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repetitions(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_every_difference_is_covered():
    assert {(a - b) % periodic_runs.CYCLE for a in periodic_runs.COVER for b in periodic_runs.COVER} == set(range(periodic_runs.CYCLE))


def test_extensions_equal_word_by_word_comparison():
    draw = np.random.default_rng(2)
    words = np.tile(draw.integers(0, 3, 70), 5)
    words[[100, 200]] = 7, 8
    extensions = periodic_runs.CommonExtensions(words)
    one, other = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    one, other = one[one != other], other[one != other]
    found = extensions(one, other)
    for a, b, length in zip(one.tolist(), other.tolist(), found.tolist(), strict=True):
        left = len(words) - max(a, b)
        assert (words[a : a + length] == words[b : b + length]).all()
        assert length == left or words[a + length] != words[b + length]


def test_runs_equal_trial_of_every_period():
    draw = np.random.default_rng(1)
    for _ in range(300):
        texts = []
        for n in draw.integers(0, 90, draw.integers(0, 6)):
            words = draw.integers(0, draw.integers(1, 4), n)
            if n and draw.random() < 0.5:
                at, period = draw.integers(0, n), draw.integers(1, n + 1)
                words[at:] = words[at + np.arange(n - at) % min(period, n - at)]
            texts.append(words)
        for words, runs in zip(texts, periodic_runs.find_runs(texts), strict=True):
            assert [tuple(x) for x in runs.tolist()] == runs_by_trial(words.tolist())


def test_rows_of_a_table(spark, tmp_path):
    rows = [*ODD, (20, "go " + "a b\tb " * 5 + "end", None, None, None), (21, "no " * 6, None, None, None)]
    tables = write_documents(spark, tmp_path / "a", rows, extra="runs")
    found = periodic_runs.collapse_runs(read_documents(spark, tables)).collect()
    expected = []
    for key, text, *_ in rows:
        words = [x.decode() for x in (text or "").encode().split()]
        runs = runs_by_trial(words) if len(words) < 1000 else [(0, 32_000, 4)]
        expected.append((str(key), runs, without_repetitions(words, runs)))
    assert sorted((str(x.doc_id), [tuple(y) for y in x.runs], x.collapsed) for x in found) == sorted(expected)
    empty = write_documents(spark, tmp_path / "b", [])
    assert periodic_runs.collapse_runs(read_documents(spark, empty)).count() == 0
