from __future__ import annotations

import heapq
import itertools

import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F
from tidepool.operators import receipts as rc
from tidepool.plans import receipts as P

CASES = {
    "load_receipt_lines": (P.load_receipt_lines, P.LOAD_RECEIPT_LINES_SQL),
    "strip_retailer_noise": (P.strip_retailer_noise, P.STRIP_RETAILER_NOISE_SQL),
    "receipt_frequency_tables": (P.receipt_frequency_tables, P.RECEIPT_FREQUENCY_TABLES_SQL),
    "receipt_keywords_by_class": (P.receipt_keywords_by_class, P.RECEIPT_KEYWORDS_BY_CLASS_SQL),
    "receipt_edit_similarity": (P.receipt_edit_similarity, P.RECEIPT_EDIT_SIMILARITY_SQL),
    "receipt_chunk_mining": (P.receipt_chunk_mining, P.RECEIPT_CHUNK_MINING_SQL),
    "receipt_rule_predict": (P.receipt_rule_predict, P.RECEIPT_RULE_PREDICT_SQL),
    "receipt_rule_confusion": (P.receipt_rule_confusion, P.RECEIPT_RULE_CONFUSION_SQL),
    "receipt_head_tail": (P.receipt_head_tail, P.RECEIPT_HEAD_TAIL_SQL),
    "receipt_category_index": (P.receipt_category_index, P.RECEIPT_CATEGORY_INDEX_SQL),
    "receipt_category_encode": (P.receipt_category_encode, P.RECEIPT_CATEGORY_ENCODE_SQL),
    "receipt_encode_columns": (P.receipt_encode_columns, P.RECEIPT_ENCODE_COLUMNS_SQL),
    "encoder_store_roundtrip": (P.encoder_store_roundtrip, P.ENCODER_STORE_ROUNDTRIP_SQL),
    "receipt_symbol_counts": (P.receipt_symbol_counts, P.RECEIPT_SYMBOL_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables = str(data_root / scale)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_strip_noise_takes_first_ranked_pattern_each_pass(spark):
    df = spark.createDataFrame([("aabcb milk",), ("abc",), ("",), ("milk ab",)], "t string")
    got = [r[0] for r in df.select(rc.strip_noise(F.col("t"), ["abc", "ab"])).collect()]
    assert got == ["milk", "", "", "milk"]


def test_frequency_pieces_keep_short_tail(spark):
    df = spark.createDataFrame([("abcdef gh", "r", None)], "product_text string, retailer string, category string")
    got = {(r["facet"], r["value"]): r["n"] for r in rc.frequency_tables(df, top_n=50).collect()}
    assert got[("piece", "abcde")] == 1 and got[("piece", "fgh")] == 1
    assert got[("char", " ")] == 1 and ("category", None) not in got


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _round3(x: float) -> float:
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def _huffman(counts):
    heap = [((n, s), [s]) for s, n in counts.items()]
    heapq.heapify(heap)
    codes = {s: "" for s in counts}
    while len(heap) > 1:
        (n0, s0), m0 = heapq.heappop(heap)
        (n1, s1), m1 = heapq.heappop(heap)
        for s in m0:
            codes[s] = "0" + codes[s]
        for s in m1:
            codes[s] = "1" + codes[s]
        heapq.heappush(heap, ((n0 + n1, min(s0, s1)), m0 + m1))
    return codes


def test_width_and_features_on_receipts(spark, data_root):
    tables = str(data_root / "odd")
    width = P.receipt_encoded_width(spark, tables).collect()[0]["width"]
    codes = P._codes(spark, tables)
    texts = [r[0] for r in P.load_receipt_lines(spark, tables).select("product_text").collect()]
    assert width == max(sum(len(codes[c]) for c in t) for t in texts)
    feats = P.receipt_prefix_features(spark, tables)
    assert feats.count() == len(texts)
    assert feats.where(F.size("features") != width).count() == 0


def test_prefix_roundtrip_is_lossless(spark, data_root):
    out = P.receipt_prefix_roundtrip(spark, str(data_root / "odd"))
    assert out.count() == P.load_receipt_lines(spark, str(data_root / "odd")).count()
    assert out.where(~F.col("decoded").eqNullSafe(F.col("product_text"))).count() == 0


def test_oversample_laws(spark, data_root):
    tables = str(data_root / "sf0.01")
    out = P.receipt_oversample(spark, tables, min_size=300, seed=3)
    base = P.load_receipt_lines(spark, tables).where(F.col("category").isNotNull())
    sizes = {r["category"]: r["count"] for r in base.groupBy("category").count().collect()}
    got = {r["category"]: r["count"] for r in out.groupBy("category").count().collect()}
    assert got == {k: max(v, 300) for k, v in sizes.items()}
    cols = ["id", "product_text", "retailer", "category"]
    drawn = out.where("is_synthetic").select(*cols)
    assert drawn.join(base.select(*cols).distinct(), cols, "left_anti").count() == 0
    again = P.receipt_oversample(spark, tables, min_size=300, seed=3)
    assert sorted(out.collect()) == sorted(again.collect())


def test_synthetic_padding_fills_classes(spark, data_root):
    tables = str(data_root / "sf0.01")
    out = P.receipt_synthetic_padding(spark, tables, min_size=200)
    got = {r["category"]: r["count"] for r in out.groupBy("category").count().collect()}
    assert min(got.values()) >= 200
    synth = out.where("is_synthetic")
    assert synth.where(F.length("product_text") == 0).count() == 0


def test_split_laws(spark, data_root):
    tables = str(data_root / "sf0.1")
    out = P.receipt_train_test_split(spark, tables)
    total = out.count()
    assert total == P.load_receipt_lines(spark, tables).where(F.col("category").isNotNull()).count()
    test_share = out.where(F.col("part") == "test").count() / total
    assert abs(test_share - 0.2) <= 0.01
    assert out.groupBy("id").agg(F.countDistinct("part").alias("k")).where("k > 1").count() == 0


def test_confusion_example(spark):
    # Made-up lines matching the worked example of the rule metric.
    rows = [(1, "tax 1", "tax"), (2, "total", "tax"), (3, "taxi", "x"), (4, "milk", "x"),
            (5, "eggs", "x"), (6, "tea", "x"), (7, "tax", None)]
    df = spark.createDataFrame(rows, "id long, product_text string, category string").withColumn(
        "clean_text", F.col("product_text")
    )
    r = rc.confusion_table(df, ["tax"], "tax").collect()[0]
    assert (r["tp"], r["fn"], r["fp"], r["tn"], r["fp_rate"]) == (1, 1, 1, 3, 0.25)


def _fit_by_hand(rows, target="tax", n=5, size=3, band=(0.0, 0.1)):
    """Plain-Python rule search over (clean_text, product_text, label)."""
    labelled = [r for r in rows if r[2] is not None]
    rules, passes, rate = [], 0, None
    while passes < 30:
        passes += 1
        counts = {}
        for t, _, lab in rows:
            if lab == target:
                s = t.replace(" ", "")
                for i in range(0, len(s) - size + 1, size):
                    counts[s[i:i + size]] = counts.get(s[i:i + size], 0) + 1
        mined = [c for c, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:n]]
        rules = (rules + [c for c in mined if c not in rules])[:n]

        def hit(t, raw):
            return any(r in t.replace(" ", "") for r in rules) or (raw.isdigit() and raw.isascii() and bool(rules))

        fp_rows = [t for t, raw, lab in labelled if hit(t, raw) and lab != target]
        tn = sum(1 for t, raw, lab in labelled if not hit(t, raw) and lab != target)
        rate = len(fp_rows) / (len(fp_rows) + tn) if fp_rows or tn else None
        if rate is None or band[0] <= rate <= band[1]:
            break
        nxt = size + 1 if rate > band[1] else size - 1
        if nxt < 1 or nxt > 30:
            break
        if rate > band[1]:
            rules = [r for r in rules if not any(r in t.replace(" ", "") for t in fp_rows)]
        size = nxt
    return rules, size, passes


def test_rule_fit_equals_plain_python(spark, data_root):
    tables = str(data_root / "odd")
    lines = P.cleaned_lines(spark, tables).select("clean_text", "product_text", "category").collect()
    rules, size, passes = _fit_by_hand([tuple(r) for r in lines])
    got = P.receipt_rule_fit(spark, tables).orderBy("position").collect()
    assert [r["rule"] for r in got] == rules
    assert all(r["size"] == size and r["passes"] == passes for r in got)


def test_classify_job_writes_and_replaces(spark, data_root):
    tables = str(data_root / "sf0.001")
    n = P.load_receipt_lines(spark, tables).count()
    assert P.receipt_classify_job(spark, tables).count() == n
    second = P.receipt_classify_job(spark, tables)
    assert second.count() == n
    assert second.where(F.col("predicted").isNotNull() & (F.col("predicted") != "tax")).count() == 0


def test_store_rejects_unknown_name(spark, tmp_path):
    from tidepool.sources import stores

    with pytest.raises(stores.UnknownName):
        stores.load_mapping(spark, str(tmp_path), "never_saved")


def test_synthetic_texts_follow_their_class(spark, data_root):
    tables = str(data_root / "odd")
    out = P.receipt_synthetic_padding(spark, tables, min_size=300, seed=11)
    real = P.load_receipt_lines(spark, tables).where(F.col("category").isNotNull())
    stats = {r["category"]: (r["n"], r["len"]) for r in real.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.floor(F.avg(F.length("product_text"))).alias("len")).collect()}
    chars = {}
    for r in real.select("category", "product_text").collect():
        chars.setdefault(r["category"], set()).update(r["product_text"])
    synth = out.where("is_synthetic").select("category", "product_text").collect()
    per_class = {}
    for r in synth:
        per_class[r["category"]] = per_class.get(r["category"], 0) + 1
        assert len(r["product_text"]) == stats[r["category"]][1]
        assert set(r["product_text"]) <= chars[r["category"]]
    assert per_class == {c: 300 - n for c, (n, length) in stats.items() if n < 300 and length > 0}


def test_classes_of_very_short_texts_are_padded(spark):
    # Made-up classes: no characters at all, half a character a text, and two.
    rows = [(1, "", "r", "none"), (2, "x", "r", "few"), (3, "", "r", "few"), (4, "ab", "r", "two")]
    df = spark.createDataFrame(rows, "id long, product_text string, retailer string, category string")
    made = rc.synthesize_text(df, min_size=5).where("is_synthetic").collect()
    texts = {c: [r["product_text"] for r in made if r["category"] == c] for c in ("none", "few", "two")}
    assert texts["none"] == [""] * 4 and texts["few"] == [""] * 3
    assert len(texts["two"]) == 4 and all(len(t) == 2 and set(t) <= set("ab") for t in texts["two"])
