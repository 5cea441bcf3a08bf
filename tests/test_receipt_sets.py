from __future__ import annotations

from collections import Counter

import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F
from tidepool.operators import inventory as inv
from tidepool.operators import receipts as rc
from tidepool.plans import inventory, receipts
from tidepool.plans import receipt_sets as P
from tidepool.session import output_dir
from tidepool.sources.files import split_record

CASES = {
    "receipt_export_load": (P.receipt_export_load, P.RECEIPT_EXPORT_LOAD_SQL),
    "receipt_class_chunks": (P.receipt_class_chunks, P.RECEIPT_CLASS_CHUNKS_SQL),
    "receipt_facet_by_month": (P.receipt_facet_by_month, P.RECEIPT_FACET_BY_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables = str(data_root / scale)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_record_fields_follow_the_quotes(spark):
    # Made-up lines with quoted commas, doubled quotes and broken quoting.
    lines = {
        '7,"Milk, 2"" CAP ",ValuWay': ["7", 'Milk, 2" CAP ', "ValuWay"],
        "": [""],
        ",,,": ["", "", "", ""],
        ",,,,": None,
        '1,a"b",c': ["1", 'a"b"', "c"],
        '1,"open': None,
        '1,"shut" ,x': None,
        '1,"",""""': ["1", "", '"'],
        '"a\nb",2': ["a\nb", "2"],
    }
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r[0]: r[1] for r in df.select("line", split_record(F.col("line"), 4)).collect()} == lines


def test_bad_export_lines_are_quarantined(spark, sf_mid):
    kept = P.receipt_export_load(spark, sf_mid).count()
    bad = spark.read.parquet(output_dir(spark, "receipt_quarantine"))
    total = spark.read.parquet(f"{sf_mid}/receipt_exports.parquet").where("line_no != 0 and line != ''").count()
    assert bad.count() > 0 and kept + bad.count() == total


def test_split_is_exact_and_divides_copies(spark):
    rows = [(1, "a")] * 700 + [(i, None) for i in range(303)]
    df = spark.createDataFrame(rows, "id long, t string")
    parts = Counter(map(tuple, rc.exact_split(df, 0.8, 3).collect()))
    assert sum(n for row, n in parts.items() if row[2] == "train") == 802
    assert sum(parts.values()) == 1003 and 490 < parts[1, "a", "train"] < 630
    again = rc.exact_split(df.orderBy(F.desc("id")).repartition(3), 0.8, 3)
    assert Counter(map(tuple, again.collect())) == parts


def test_training_set_keeps_rows_and_fills_classes(spark, sf_mid):
    got = P.receipt_training_set(spark, sf_mid, min_size=500)
    lines = receipts.cleaned_lines(spark, sf_mid).where("category is not null").select("id", "clean_text", "category")
    real = got.where("not is_synthetic").select(*lines.columns)
    assert real.exceptAll(lines).isEmpty() and lines.exceptAll(real).isEmpty()
    assert got.where("is_synthetic").select(*lines.columns).join(lines, lines.columns, "left_anti").isEmpty()
    sizes = {r[0]: r[1] for r in lines.groupBy("category").count().collect()}
    shares = got.groupBy("category").agg(F.count("*").alias("n"), F.avg((F.col("part") == "train").cast("int")).alias("share"))
    for row in shares.collect():
        assert row.n == max(500, sizes[row.category]) and abs(row.share - 0.8) < 0.1
    assert got.where("part = 'train'").count() == got.count() * 4 // 5


def test_unknown_facet_fails(spark, sf_small):
    with pytest.raises(ValueError, match="colour"):
        P.receipt_facet_by_month(spark, sf_small, "colour")


def test_one_hot_summary_counts_every_column(spark):
    df = spark.createDataFrame([(1, "A", 2), (2, "a", 1), (3, None, None), (4, "nan", 2)], "id long, s string, vendor long")
    levels = inv.category_levels(df, ["s"], 10) | {"vendor": [1, 2]}
    got = [tuple(r) for r in inv.one_hot_summary(df, levels, {"s": True, "vendor": False}).collect()]
    assert got == [
        ("id", "id", "kept", "", 4), ("s_A", "s", "level", "A", 1), ("s_a", "s", "level", "a", 1),
        ("s_nan", "s", "level", "nan", 1), ("s_nan", "s", "missing", "", 1),
        ("vendor_1", "vendor", "level", "1", 1), ("vendor_2", "vendor", "level", "2", 2),
    ]


def test_indicators_of_a_column_cover_all_stones(spark, sf_mid):
    found = inventory.stone_one_hot_columns(spark, sf_mid)
    stones = inventory.clean_stone_inventory(spark, sf_mid).count()
    sums = found.where("kind != 'kept' and source != 'vendor'").groupBy("source").agg(F.sum("n"))
    assert {r[1] for r in sums.collect()} == {stones}
