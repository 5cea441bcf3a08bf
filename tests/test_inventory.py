from __future__ import annotations

import math

import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from tidepool.operators import inventory as inv
from tidepool.plans import inventory as P

CASES = {
    "clean_stone_inventory": (P.clean_stone_inventory, P.CLEAN_STONE_INVENTORY_SQL),
    "stone_dimensions": (P.stone_dimensions, P.STONE_DIMENSIONS_SQL),
    "stone_grade_normalization": (P.stone_grade_normalization, P.STONE_GRADE_NORMALIZATION_SQL),
    "stone_excluded_levels": (P.stone_excluded_levels, P.STONE_EXCLUDED_LEVELS_SQL),
    "stone_profit": (P.stone_profit, P.STONE_PROFIT_SQL),
    "vendor_means": (P.vendor_means, P.VENDOR_MEANS_SQL),
    "vendor_grade_shares": (P.vendor_grade_shares, P.VENDOR_GRADE_SHARES_SQL),
    "vendor_profit_bins": (P.vendor_profit_bins, P.VENDOR_PROFIT_BINS_SQL),
    "vendor_segment_profile": (P.vendor_segment_profile, P.VENDOR_SEGMENT_PROFILE_SQL),
    "stone_price_describe": (P.stone_price_describe, P.STONE_PRICE_DESCRIBE_SQL),
    "markup_density": (P.markup_density, P.MARKUP_DENSITY_SQL),
    "markup_histogram": (P.markup_histogram, P.MARKUP_HISTOGRAM_SQL),
    "carat_retail_density": (P.carat_retail_density, P.CARAT_RETAIL_DENSITY_SQL),
    "stone_ordinal_grades": (P.stone_ordinal_grades, P.STONE_ORDINAL_GRADES_SQL),
    "stone_feature_table": (P.stone_feature_table, P.STONE_FEATURE_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables = str(data_root / scale)
    assert_matches_sql(job(spark, tables), sql, tables)


def test_dimension_hand_cases(spark):
    rows = [(1, "6x4x3", 50.0), (2, "6*4*3", 50.0), (3, "6-4-3", 50.0), (4, None, -1.0),
            (5, "6 x 4", 50.0), (6, "6X4X3", None)]
    df = spark.createDataFrame(rows, "id long, measurements string, table_percent double")
    got = {r["id"]: r for r in inv.derive_proportions(inv.split_dimensions(df)).collect()}
    for i in (1, 2):
        assert got[i]["depth_pct"] == pytest.approx(0.6)
        assert got[i]["table_pct"] == 0.5 and got[i]["table_width"] == 2.0
    for i in (3, 4, 5, 6):
        assert got[i]["l_mm"] is None and got[i]["h_mm"] is None
    assert got[4]["table_pct"] is None


def test_grade_hand_cases(spark):
    rows = [(1, " G", "None", " ", "Very good", "Execllent", "Marquis"),
            (2, "Fancy Light Yellow", "VS1", "Excellent", "", "Very good", " ROUND ")]
    df = spark.createDataFrame(rows, "id long, color string, clarity string, cut string, polish string, "
                                     "symmetry string, shape string")
    got = {r["id"]: r for r in inv.normalize_grades(df).collect()}
    assert got[1]["color"] == "G" and got[1]["clarity"] is None and got[1]["cut"] is None
    assert got[1]["polish"] == "Very Good" and got[1]["symmetry"] == "Excellent"
    assert got[1]["shape"] == "marquise"
    assert got[2]["color"] == "F" and got[2]["polish"] is None and got[2]["symmetry"] == "Very Good"
    assert got[2]["shape"] == "round"


def test_quantiles_approx_within_rank_bound(spark, data_root):
    tables = str(data_root / "sf0.01")
    approx = P.stone_price_quantiles_approx(spark, tables).collect()
    prices = {}
    for r in P._stones(spark, tables).select("vendor", "price").collect():
        if r["price"] is not None:
            prices.setdefault(r["vendor"], []).append(r["price"])
    for r in approx:
        xs = sorted(prices[r["vendor"]])
        n = len(xs)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(xs) if v == r["value"]]
        assert any(abs(k - target) <= 0.001 * n + 1 for k in ranks)


def test_histogram_counts_all_rows(spark, data_root):
    tables = str(data_root / "sf0.01")
    hist = P.markup_histogram(spark, tables).collect()
    n = P._markup(spark, tables).count()
    assert sum(r["n"] for r in hist) == n
    assert [r["bin"] for r in hist] == list(range(1, len(hist) + 1)) or sorted(r["bin"] for r in hist) == list(
        range(1, len(hist) + 1)
    )


def test_split_is_repeatable_and_near_fraction(spark, data_root):
    tables = str(data_root / "sf0.1")
    a = P.stone_train_test_split(spark, tables)
    b = P.stone_train_test_split(spark, tables).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r["part"]: r["count"] for r in a.groupBy("part").count().collect()}
    share = counts["test"] / sum(counts.values())
    assert abs(share - 0.1) <= 0.01


def test_one_hot_replaces_columns(spark, data_root):
    df = P.stone_one_hot(spark, str(data_root / "sf0.001"))
    cols = set(df.columns)
    assert "shape" not in cols and "vendor" not in cols and "vendor_1" in cols
    assert "color_nan" in cols and "vendor_nan" not in cols
    row_sums = df.select(sum(F.col(c) for c in df.columns if c.startswith("shape_")).alias("s"))
    assert {r["s"] for r in row_sums.collect()} == {1}


def test_measurements_that_are_not_decimal_numbers_give_nulls(spark):
    from tidepool.operators.inventory import split_dimensions

    rows = [("6dx4fx3",), ("NaNx4x3",), ("6.5x4x.3",)]
    found = split_dimensions(spark.createDataFrame(rows, "measurements string")).collect()
    assert [(r.l_mm, r.w_mm, r.h_mm) for r in found] == [(None,) * 3, (None,) * 3, (6.5, 4.0, 0.3)]


def test_one_hot_keeps_levels_that_differ_in_case_only(spark):
    rows = [(1, "GLX"), (2, "glx"), (3, "nan"), (4, None), (5, "glx_2"), (6, "GLX")]
    df = spark.createDataFrame(rows, "id long, cert string")
    levels = inv.category_levels(df, ["cert"], 10)
    got = inv.one_hot(df, levels, {})
    assert got.columns == ["id", "cert_GLX", "cert_glx_3", "cert_glx_2", "cert_nan", "cert_nan_2"]
    assert [sum(r[c] for r in got.collect()) for c in got.columns[1:]] == [2, 1, 1, 1, 1]
    summary = inv.one_hot_summary(df, levels, {}).collect()
    assert [(r["name"], r["kind"], r["n"]) for r in summary][1:] == [
        ("cert_GLX", "level", 2), ("cert_glx", "level", 1), ("cert_glx_2", "level", 1), ("cert_nan", "level", 1),
        ("cert_nan", "missing", 1),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_hot_has_a_row_for_each_clean_stone(spark, data_root, tmp_path, scale):
    tables = str(data_root / scale)
    got = P.stone_one_hot(spark, tables)
    got.write.parquet(str(tmp_path / "encoded"))
    assert spark.read.parquet(str(tmp_path / "encoded")).count() == P.clean_stone_inventory(spark, tables).count()
