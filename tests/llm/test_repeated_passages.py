from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from helpers import ODD, write_documents

from tidepool.llm import repeated_passages
from tidepool.llm.tokens import Bytes


def brute_force(rows):
    texts = [(key, (text or "").encode()) for key, text, *_ in rows]
    seen = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    found = []
    for key, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, out in zip(t, gone, strict=False) if not out)
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-1]])[: len(t)]).sum()) if len(t) else 0
        found.append((str(key), len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found)


def test_best_of_sliding_spans():
    values = np.random.default_rng(4).integers(0, 99, 50).astype(np.uint64)
    for width in (1, 2, 3, 8, 13, 49, 50, 137):
        for best in (np.minimum, np.maximum):
            found = repeated_passages.sliding(values, width, best)
            assert found.tolist() == [best.reduce(values[i : i + width]) for i in range(50)]


def test_windows_are_keyed_by_their_own_bytes():
    draw = random.Random(6)
    long = "".join(draw.choice("abcé ") for _ in range(900))
    texts = [None, "", "short", long[:199], long, long[300:700], "", "a" * 260]
    data = Bytes(pa.array(texts), lower=False)
    keys = repeated_passages.window_keys(data)[1]
    windows = {}
    for text, start in zip(texts, data.starts.tolist(), strict=True):
        size = len((text or "").encode())
        assert (keys[start + max(0, size - 199) : start + size] == repeated_passages.NONE).all()
        for i in range(start, start + size - 199):
            assert keys[i] != repeated_passages.NONE
            assert windows.setdefault(data.flat[i : i + 200].tobytes(), keys[i]) == keys[i]
    assert len({*windows.values()}) > 5


def test_suffix_array_is_sorted():
    draw = random.Random(1)
    for letters in ("ab", "abcd", "a"):
        for n in (1, 2, 7, 60, 190):
            text = np.array([ord(draw.choice(letters)) for _ in range(n)] + [0], np.int16)
            found = repeated_passages.suffix_array(text).tolist()
            assert found == sorted(range(n + 1), key=lambda i: text[i:].tolist())


def test_removed_bytes_equal_brute_force(spark, tmp_path):
    draw = random.Random(2)
    prose = lambda n: " ".join(f"w{draw.randrange(5000)}é"[: draw.randrange(3, 8)] for _ in range(n))
    shared, line = prose(80), prose(30)
    rows = [(k, t and t[:3000], *rest) for k, t, *rest in ODD]
    rows += [(100 + i, f"{prose(60)} {shared[i * 5 :]} {line[:150]} {prose(40)}", None, None, None) for i in range(12)]
    rows += [(200, "xy" * 101, None, None, None), (201, "q" * 200, None, None, None), (202, "z" * 201, None, None, None)]
    rows += [(300 + i, prose(200) if i else shared, None, None, None) for i in range(4)]
    found = repeated_passages.document_repeats(spark, write_documents(spark, tmp_path / "a", rows, extra="kept")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == brute_force(rows)
    assert repeated_passages.document_repeats(spark, write_documents(spark, tmp_path / "b", [])).count() == 0
