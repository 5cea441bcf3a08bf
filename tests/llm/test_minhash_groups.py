from __future__ import annotations

import random
import re

import numpy as np
from helpers import ODD, write_documents

from tidepool.llm import minhash_groups
from tidepool.llm.common import mixed


def groups_of_all_pairs(rows):
    """Compare all pairs of sets, and merge the groups of those that link."""
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if x == group[i] else x for x in group]
    found = []
    for i, (key, *_) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        lowest = min(ids, default=None)
        found.append((str(key), len(sets[i]), str(lowest), key == lowest))
    return sorted(found)


def edited(words, draw, n):
    words = list(words)
    for at in draw.sample(range(len(words)), n):
        words[at] = f"n{draw.randrange(10**6)}"
    return words


def test_groups_equal_those_of_all_pairs(spark, tmp_path):
    draw = random.Random(8)
    texts = []
    for _ in range(6):
        # Copies of one original that are too far from each other to link.
        original = [f"w{draw.randrange(500)}" for _ in range(150)]
        texts += [original, *(edited(original, draw, 3) for _ in range(15))]
        # A chain: each copy starts from the one before.
        for _ in range(8):
            original = edited(original, draw, 2)
            texts.append(original)
        short = [f"s{draw.randrange(500)}" for _ in range(12)]
        texts += [short, [*short, "more"], short[:2], short[:3]]
    draw.shuffle(texts)
    rows = [*ODD, *((100 + i, " ".join(x), None, None, None) for i, x in enumerate(texts))]
    found = minhash_groups.document_groups(spark, write_documents(spark, tmp_path / "a", rows, extra="node")).collect()
    assert sorted((str(x[0]), x[1], str(x[2]), x[3]) for x in found) == groups_of_all_pairs(rows)
    assert minhash_groups.document_groups(spark, write_documents(spark, tmp_path / "b", [])).count() == 0


def test_bins_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(3)
    for size in (6, 40, 600):
        agreed = []
        for _ in range(60):
            codes = mixed(draw.integers(0, 2**62, size + size // 3).astype(np.uint64))
            one, other = np.sort(codes[:size]), np.sort(codes[size // 3 :])
            values = minhash_groups.signatures(np.concatenate([one, other]), np.array([size, 2 * size]))
            agreed.append((values[0] == values[1]).mean())
        shared = size - size // 3
        assert abs(np.mean(agreed) - shared / (2 * size - shared)) < 0.06
