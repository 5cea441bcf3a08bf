from __future__ import annotations

import random
import re

import numpy as np
from helpers import ODD, write_documents

from tidepool.llm import shingle_join


def brute_force(rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if x == group[i] else x for x in group]
    found = []
    for i, (key, *_) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        found.append((str(key), len(sets[i]), str(min(ids, default=None))))
    return sorted(found)


def test_groups_equal_brute_force(spark, tmp_path):
    draw = random.Random(3)
    rows, key = list(ODD), 1000
    for family in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([4, 12, 60, 90]))]
        for _ in range(14):
            # Each copy starts from the one before, so the family is a chain.
            at = draw.randrange(len(base))
            base = [*base[:at], f"n{draw.randrange(99)}", *base[at + 1 :]]
            rows.append((key, " ".join(base), None, None, None))
            key += 1
        passage = " ".join(f"shared{i}" for i in range(20))
        rows += [(key + i, f"{passage} own{key + i} and{family} more{i}", None, None, None) for i in range(3)]
        key += 3
    found = shingle_join.document_groups(spark, write_documents(spark, tmp_path / "a", rows, extra="set")).collect()
    assert sorted((str(r[0]), r[1], str(r[2])) for r in found) == brute_force(rows)
    assert shingle_join.document_groups(spark, write_documents(spark, tmp_path / "b", [])).count() == 0


def test_texts_near_the_limit_equal_brute_force(spark, tmp_path):
    draw, rows = random.Random(11), []
    for family in range(25):
        base = [f"f{family}w{i}" for i in range(draw.choice([10, 40, 84, 200]))]
        copies = [base]
        for _ in range(5):
            # Shorter by up to a third, or with a few words replaced.
            cut = base[draw.randrange(len(base) // 6 + 1) : len(base) - draw.randrange(len(base) // 6 + 1)]
            changed = {draw.randrange(len(base)) for _ in range(1 + len(base) // 60)}
            copies += [cut, [f"x{draw.randrange(10**6)}" if i in changed else x for i, x in enumerate(base)]]
        # A phrase that all families share links none of them.
        rows += [(len(rows) + i, " ".join([*x, "a phrase that many texts have"]), None, None, None) for i, x in enumerate(copies)]
    found = shingle_join.document_groups(spark, write_documents(spark, tmp_path / "a", rows)).collect()
    assert sorted((str(r[0]), r[1], str(r[2])) for r in found) == brute_force(rows)
    assert len({r[2] for r in found}) > 25


def test_sets_that_share_too_few_shingles_are_in_no_block(spark):
    own = [(i, 100, [1000 * i + j for j in range(28)] + [1, 2, 3]) for i in range(1, 9)]
    copies = [(i, 100, [50_000 + j for j in range(30)] + [1]) for i in range(20, 23)]
    blocks = shingle_join.shared_blocks(spark.createDataFrame(own + copies, "set long, n long, keys array<long>")).collect()
    assert {x["set"] for x in blocks} | {x["leader"] for x in blocks} == {20, 21, 22}
    assert len(blocks) == 2 * 31


def test_tree_join_loses_no_pair():
    draw = np.random.default_rng(5)
    base = draw.integers(0, 6, (40, shingle_join.GROUPS))
    points = np.concatenate([base, np.maximum(0, base + draw.integers(-1, 2, base.shape)), base]).astype(np.int32)
    sizes = points.sum(axis=1)
    one, other = shingle_join.overlapping(points, sizes)
    expected = {
        (i, j)
        for i in range(len(points))
        for j in range(i + 1, len(points))
        if 7 * np.minimum(points[i], points[j]).sum() >= 3 * (sizes[i] + sizes[j])
    }
    assert {tuple(sorted(x)) for x in zip(one.tolist(), other.tolist(), strict=True)} == expected
    assert len(one) == len(expected)


def test_near_copies_share_few_blocks_and_give_each_pair_once(spark):
    draw = np.random.default_rng(7)
    shingles = draw.integers(0, 2**62, 100).astype(np.uint64)
    # Copies of one text, each without a few of its shingles.
    codes = [np.sort(shingles[draw.random(100) < 0.9]) for _ in range(40)]
    ids = draw.integers(0, 2**62, 40).tolist()
    rows = [(i, 0, len(x), bytearray(shingle_join.packed_counts(x))) for i, x in zip(ids, codes, strict=True)]
    points = spark.createDataFrame(rows, "set long, hash long, n long, counts binary")
    keys = [(int(k), i) for i, x in zip(ids, codes, strict=True) for k in x[np.isin(x, shingles[:25])]]
    blocks = spark.createDataFrame(keys, "key long, set long")
    groups = spark.createDataFrame([], "set long, group long")
    assert shingle_join.merged_blocks(blocks, groups, points).count() < len(keys) / 2
    found = [tuple(x) for x in shingle_join.pairs_between_groups(blocks, groups, points).collect()]
    assert len(found) == len(set(found))
    similar = {
        (min(ids[i], ids[j]), max(ids[i], ids[j]))
        for i in range(40)
        for j in range(i)
        if 4 * len(np.intersect1d(codes[i], codes[j])) >= 3 * len(np.union1d(codes[i], codes[j]))
    }
    assert similar and similar <= set(found)


def test_stars_are_grouped_in_one_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(shingle_join, "stage", lambda rows, name: written.append(name) or rows.localCheckpoint())
    links = [(10, 11), (12, 10), (10, 3), (20, 21)]
    groups = shingle_join.components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(x) for x in groups.collect()} == {(10, 3), (11, 3), (12, 3), (3, 3), (20, 20), (21, 20)}
    assert len(written) == 1
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert {tuple(x) for x in shingle_join.components(chain).collect()} == {(i, 0) for i in range(41)}
