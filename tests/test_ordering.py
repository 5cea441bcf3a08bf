from __future__ import annotations

from decimal import Decimal

from _helpers import unmerged_partitions
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators.ordering import asc, dense_codes, desc, ordered_positions


def _rows(spark):
    # Made-up rows: key 7 holds a third of them, with repeated values.
    rows = []
    for i in range(3000):
        key = 7 if i % 3 == 0 else i % 101
        rows.append((i, key, Decimal(i % 17) / 4, f"v{i % 13}"))
    return spark.createDataFrame(rows, "id long, key long, amount decimal(20,2), label string")


def test_bucketed_positions_equal_one_window(spark):
    df = _rows(spark)
    w = Window.orderBy(F.desc("key"), F.asc("id"))
    want = {
        r["id"]: (r["p"], r["c"])
        for r in df.select(
            "id", F.row_number().over(w).alias("p"),
            F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("c"),
        ).collect()
    }
    with unmerged_partitions(spark):
        got = ordered_positions(df, [desc("key"), asc("id")], value_col="amount").collect()
    assert {r["id"]: (r["pos"], r["cum"]) for r in got} == want


def test_ties_on_the_whole_key_still_number_every_row(spark):
    df = _rows(spark)
    with unmerged_partitions(spark):
        got = ordered_positions(df, [asc("key")]).select("key", "pos").collect()
    positions = sorted(r["pos"] for r in got)
    assert positions == list(range(1, 3001))
    by_key = {}
    for r in got:
        by_key.setdefault(r["key"], []).append(r["pos"])
    spans = sorted((min(v), max(v), len(v)) for v in by_key.values())
    assert all(hi - lo + 1 == n for lo, hi, n in spans)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_dense_codes_follow_value_order(spark):
    df = _rows(spark)
    with unmerged_partitions(spark):
        got = {r["label"]: r["code"] for r in dense_codes(df, "label").collect()}
    assert got == {v: i for i, v in enumerate(sorted(got))}


def test_unique_keys_skip_the_tie_break(spark):
    df = _rows(spark)
    w = Window.orderBy(F.asc("id"))
    want = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    with unmerged_partitions(spark):
        got = ordered_positions(df, [asc("id")], unique=True).collect()
    assert {r["id"]: r["pos"] for r in got} == want
