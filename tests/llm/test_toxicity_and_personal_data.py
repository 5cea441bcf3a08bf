from __future__ import annotations

import hashlib
import re
import zlib

from helpers import ODD, write_documents

from tidepool.llm import personal_data, toxicity

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, found: str) -> bool:
    digits = [int(x) for x in found if x.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * x, 10)) if i % 2 else x for i, x in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text: str) -> list[str]:
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in BASE.items()
        for m in re.finditer(pattern, text)
        if passes(kind, m[0])
    ]


# Addresses and numbers made up for the test.
PRIVATE = [
    "é\U0001f600 a.b@mail.example.com_c@x.example.org a@b a@b..c x@y@z.example.com",
    "1.2.3.4.5.6.7.8 999.1.1.1 00010.1.1.1 1.2.3 12345678901234567890123.1.1.1",
    "4539 1488 0343 6467, 4539-1488-0343-6467 4539148803436468 45391488034364671234 1 2 3 4539  148803436467",
    "+1 (555) 010-9999. +44 20 7946 0958 +12 +1 (555)) +123456789012345678",
    "5" * 30_000 + " " + "a" * 30_000 + "@ " + "7 " * 20_000,
]


def test_base_spans_equal_a_plain_search(spark, tmp_path):
    rows = ODD + [(100 + i, text, None, None, None) for i, text in enumerate(PRIVATE)]
    found = personal_data.document_personal_data(spark, write_documents(spark, tmp_path / "a", rows, extra="base")).collect()
    wanted = sorted((str(r[0]), ",".join(expected(r[1] or ""))) for r in rows)
    assert sorted((str(r.doc_id), r.spans) for r in found) == wanted
    assert all(r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest() for r in found)
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in found) == sum(len(expected(r[1] or "")) for r in rows)
    assert personal_data.document_personal_data(spark, write_documents(spark, tmp_path / "b", [])).count() == 0


def test_context_reveals_numbers_that_no_pattern_fits(spark):
    rows = [(i, f"Please call tel: +1 (555) 010-{1000 + i} or write to order {2000000 + i}") for i in range(12)]
    rows += [(50, "tel: 555-010-7777 today"), (51, "order 555-010-7777"), (52, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find(table, "doc_id").collect()}
    assert [(x.kind, x.start, x.stop) for x in found[50].all_spans] == [("phone", 5, 17)]
    assert not found[50].base and not found[51].all_spans and not found[52].all_spans
    texts = {r.doc_id: r.text for r in personal_data.mask(table).collect()}
    assert texts[50] == "tel: <phone> today" and texts[51] == rows[-2][1] and texts[52] is None
    assert texts[3] == "Please call tel: <phone> or write to order 2000003"


def test_context_reveals_numbers_with_spaces(spark):
    # Numbers made up for the test.
    rows = [(i, f"Please call tel: +1 (555) 010-{1000 + i} or write to order {2000000 + i}") for i in range(40)]
    rows += [
        (50, "tel: (743) 555-3824, today"),
        (51, "tel: 743 555 3824"),
        (52, "tel: 743 555 3824 3rd floor"),
        (53, "tel: 5550107777 190.137.223.204"),
        (54, "order (743) 555-3824 or 12 34"),
        (55, "tel: 12 34 5678abc"),
    ]
    texts = {r.doc_id: r.text for r in personal_data.mask(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[50] == "tel: <phone>, today" and texts[51] == "tel: <phone>" and texts[52] == "tel: <phone> 3rd floor"
    assert texts[53] == "tel: <phone> <ip>" and texts[54] == rows[44][1] and texts[55] == rows[45][1]


# Words made up for the test; "grumbold" and "snarf" stand for insults.
CLEAN = "the market opens early and people walk along the quiet river to buy bread".split()


def test_toxic_texts_score_higher_on_held_out_rows(spark, tmp_path):
    rows, labels = [], []
    for i in range(900):
        words = [CLEAN[(i * k) % len(CLEAN)] for k in range(1, 40)]
        if i % 5 == 0:
            words[i % 30] = ("grumbold", "snarf")[i % 2]
            words[(i + 3) % 30] = "you"
        rows.append((i, " ".join(words), None, None, None))
        labels.append((i, 1, int(i % 5 == 0)))
    folder = write_documents(spark, tmp_path, rows + [(None, None, None, None, None), (5000, "", None, None, 0)])
    spark.createDataFrame([*labels, (None, 1, 1), (7, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = toxicity.document_toxicity(spark, folder).collect()
    assert len(found) == 902 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out]
    assert {r.doc_id for r in held} == {i for i in [*range(900), 5000] if zlib.crc32(str(i).encode()) % 4 == 2}
    assert all(r.predicted == int(r.doc_id % 5 == 0 and r.doc_id < 900) for r in held)


def test_capitals_count_in_texts_of_any_length():
    for times in (1, 200, 2000):
        text = "GO Away Élan ÉTÉ \U0001f600 " * times
        assert toxicity.features(text, {})[6] == sum(map(str.isupper, text)) / len(text) > 0


def test_labels_of_one_class_give_their_share(spark):
    texts = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert [r.toxicity for r in toxicity.fit(texts, known).score(texts).collect()] == [0.0, 0.0]
