from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from helpers import ODD, write_documents

from tidepool.llm import contamination, fingerprints

# Words made up for the tests.
WORDS = "river stone amber quiet market engine violet seven garden winter copper letter".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(100)) for _ in range(n))


def test_likeness_follows_the_shared_part():
    one, other = prose(1, 900), prose(2, 900)
    half = one[: len(one) // 2] + other[len(one) // 2 :]
    edited = one[:50] + "!" + one[51:3000] + one[3010:]
    prints = fingerprints.fingerprints([one, other, half, edited, one])
    near = [fingerprints.likeness(prints[0], x) for x in prints]
    assert near[0] == near[4] == 1 and prints[0] == prints[4]
    assert near[1] < 0.25 < 0.45 < near[2] < 0.7 < near[3]


def test_a_line_added_at_the_start_keeps_a_long_text_alike():
    for seed in range(6):
        text = prose(seed, 12_000)
        line = prose(seed + 50, 12) + "\n"
        one, longer, other = fingerprints.fingerprints([text, line + text, prose(seed + 90, 12_000)])
        assert fingerprints.likeness(one, longer) > 0.7 > 0.25 > fingerprints.likeness(one, other)
        assert fingerprints.fingerprints(["", line, line + text])[2] == longer


def test_long_texts_sample_their_whole_length():
    text = prose(3, 30_000)
    steps = fingerprints.sampled_steps(len(text))
    assert len(steps) == fingerprints.SAMPLES and steps[-1] > 1.9 * len(text)
    low = np.argsort(fingerprints._priority(np.arange(2 * len(text))))[: fingerprints.SAMPLES]
    assert steps.tolist() == sorted(low.tolist())


def test_each_document_is_compared_with_the_next(spark, tmp_path):
    found = fingerprints.document_fingerprints(spark, write_documents(spark, tmp_path / "a", extra="part")).collect()
    rows = sorted(((r[0], r[1] or "") for r in ODD), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = []
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        n = len(text) // 2
        expected.append((key, len(text), hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest()))
    assert sorted(map(str, (tuple(r)[:3] for r in found))) == sorted(map(str, expected))
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert fingerprints.document_fingerprints(spark, write_documents(spark, tmp_path / "b", [])).count() == 0


def test_near_copies_link_to_the_lowest_id(spark):
    base = prose(5, 300)
    rows = [(i, base if i < 3 else base.replace("amber", "ember", 2) if i < 5 else prose(i + 50, 300)) for i in range(9)]
    found = fingerprints.near_copies(spark.createDataFrame([*rows, (None, base), (10, None)], "doc_id long, text string"))
    assert {(r.doc_id, r.copy_of) for r in found.collect()} == {(1, 0), (2, 0), (3, 0), (4, 0)}


def test_copies_link_though_unlike_texts_share_all_their_bands(spark):
    base, other = prose(5, 300), prose(6, 300)
    rows = [(i, base[: 300 * i] + other[300 * i : 300 * i + 90] + base[300 * i + 90 :]) for i in range(7)]
    prints = fingerprints.fingerprints([base, *(text for _, text in rows)])
    keys = [fingerprints.band_keys(x) for x in prints]
    assert all(key in lower for key, *lower in zip(*keys, strict=True))
    assert all(fingerprints.likeness(prints[0], x) < 0.995 for x in prints[1:])
    table = spark.createDataFrame([*rows, (50, base), (51, base)], "doc_id long, text string")
    assert [(r.doc_id, r.copy_of) for r in fingerprints.near_copies(table, 0.995).collect()] == [(51, 50)]


def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        row = _next_row(row, i, a, other)
    return row[-1]


def _next_row(row: list[int], i: int, a: str, other: str) -> list[int]:
    new = [i]
    for j, b in enumerate(other, 1):
        new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
    return new


def test_edits_within_equals_brute_force():
    draw = random.Random(7)
    for _ in range(40):
        item = "".join(draw.choice("abc") for _ in range(draw.randrange(1, 9)))
        text = "".join(draw.choice("abc") for _ in range(draw.randrange(0, 12)))
        spans = [text[i:j] for i in range(len(text) + 1) for j in range(i, len(text) + 1)]
        as_codes = [np.frombuffer(x.encode(), np.uint8) for x in (item, text)]
        assert contamination.edits_within(*as_codes)[0] == min(edit_distance(item, x) for x in spans)


def test_quoted_items_are_found_and_clean_texts_left(spark):
    items = [(i, prose(100 + i, 25)) for i in range(30)]
    rows, expected = [(1000, None), (1001, ""), (None, items[3][1])], {(None, 3)}
    for i, item in items:
        words = item.split()
        words[i % 20] = "changed"
        del words[(i + 9) % 20]
        rows.append((i, f"{prose(i, 40)} {' '.join(words)} {prose(i + 50, 30)}"))
        rows.append((i + 200, prose(i + 500, 90)))
        expected.add((i, i))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, " ")], "item_id long, text string")
    found = contamination.with_leaks(documents, benchmark).selectExpr("doc_id", "inline(leaks)").collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert contamination.with_leaks(documents, benchmark.limit(0)).selectExpr("inline(leaks)").count() == 0


def test_short_items_are_found_word_for_word():
    long = prose(5, 30)
    items = [(1, "a short item here"), (2, "what is seven times eight"), (3, "yes"), (4, "Yes"), (5, long)]
    texts = ["he asked: What is seven\ntimes eight? And so on", "a short item", "nothing, yesterday", f"Yes! {long}"]
    found = contamination.Index(items).search(texts)
    assert [sorted(x["item_id"] for x in row) for row in found] == [[2], [], [], [3, 4, 5]]
    # The short items change nothing about the long one.
    alone = contamination.Index(items[4:]).search(texts)
    assert alone[3] == [x for x in found[3] if x["item_id"] == 5]
    assert contamination.Index(items[:4]).search([]) == []


def test_items_are_found_inside_text_without_spaces():
    draw = random.Random(2)
    text = "".join(chr(draw.randrange(0x4E00, 0x8000)) for _ in range(400))
    found = contamination.Index([(1, text[150:230])]).search([text, text[::-1]])
    assert [[(x["item_id"], x["edits"], x["ends_at"]) for x in row] for row in found] == [[(1, 0, 230)], []]


@pytest.mark.parametrize("kind", ["replaced", "deleted", "inserted"])
def test_edited_items_are_found(kind):
    draw = random.Random(7)
    items = [(i, prose(300 + i, 22)) for i in range(60)]
    index = contamination.Index(items)
    for share, recall in ((0.05, 1), (0.1, 0.98), (0.15, 0.95), (0.19, 0.85)):
        texts = []
        for i, item in items:
            letters = list(item)
            for at in sorted(draw.sample(range(len(item)), int(share * len(item))), reverse=True):
                letters[at : at + (kind != "inserted")] = "" if kind == "deleted" else draw.choice("abcdefghij klmnop")
            texts.append(f"{prose(i, 30)} {''.join(letters)} {prose(i + 70, 30)}")
        hits = [any(x["item_id"] == i for x in row) for (i, _), row in zip(items, index.search(texts), strict=True)]
        assert sum(hits) >= recall * len(items)


def test_search_over_tables_equals_a_search_of_all_places(spark, tmp_path):
    items = [(1, prose(801, 9)), (2, prose(802, 14)), (3, "the mat")]
    quote = items[1][1].replace("a", "e", 3)
    rows = [*ODD[:6], (50, f"{prose(1, 20)} {items[0][1]} {prose(2, 9)}", *[None] * 3), (51, quote, *[None] * 3), (51, quote, *[None] * 3)]
    tables = write_documents(spark, tmp_path, rows)
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    expected = []
    for key, text, *_ in rows:
        for item, wanted in items:
            one, other = (np.frombuffer(x.lower().encode("utf-32-le"), "<u4") for x in (wanted, text or ""))
            edits = contamination.edits_within(one, other)[0]
            if edits <= (contamination.MAX_EDITS * len(wanted) if len(wanted) >= contamination.SHORTEST else 0):
                expected.append((key, item, edits))
    found = contamination.contaminated_documents(spark, tables).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == sorted(expected) and len(expected) == 4
    empty = write_documents(spark, tmp_path / "empty", [])
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert contamination.contaminated_documents(spark, empty).count() == 0
