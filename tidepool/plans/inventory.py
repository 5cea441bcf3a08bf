"""Stone inventory jobs: cleaning, profiles and model inputs.

Each job takes ``(spark, tables_dir)``.  The ``*_SQL`` constants state the
same results in plain SQL over the tables; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import stable_unit
from tidepool.operators import inventory as inv
from tidepool.operators import profiling as prof
from tidepool.session import output_dir
from tidepool.sources.tables import read_table


def _stones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stones")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.clean_inventory(_stones(spark, tables_dir))


def clean_stone_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole cleaning job; writes the cleaned inventory (replacing any
    earlier output) and returns the written table."""
    path = output_dir(spark, "clean_stone_inventory")
    _clean(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


STRIP = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

# The raw inventory with normalised grades, parsed measurements and
# proportions, before exclusion.
NORMALIZED_CTE = r"""
norm0 AS (
  SELECT id, carats, cert,
    CASE WHEN clarity = 'None' THEN NULL ELSE clarity END AS clarity,
    CASE WHEN length(regexp_replace(color, '^\s+|\s+$', '', 'g')) = 1
         THEN regexp_replace(color, '^\s+|\s+$', '', 'g') ELSE substr(color, 1, 1) END AS color,
    replace(CASE WHEN regexp_replace(cut, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE cut END,
            'Very good', 'Very Good') AS cut,
    replace(CASE WHEN regexp_replace(polish, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE polish END,
            'Very good', 'Very Good') AS polish,
    regions,
    CASE WHEN lower(regexp_replace(shape, '^\s+|\s+$', '', 'g')) = 'marquis' THEN 'marquise'
         ELSE lower(regexp_replace(shape, '^\s+|\s+$', '', 'g')) END AS shape,
    replace(replace(CASE WHEN regexp_replace(symmetry, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE symmetry END,
            'Very good', 'Very Good'), 'Execllent', 'Excellent') AS symmetry,
    vendor, price, retail, log_price, log_retail, table_percent,
    CASE WHEN contains(measurements, 'x') THEN string_split(measurements, 'x')
         ELSE string_split(measurements, '*') END AS parts
  FROM stones),
norm1 AS (
  SELECT *,
    CASE WHEN len(parts) = 3 AND TRY_CAST(trim(parts[1]) AS DOUBLE) IS NOT NULL
          AND TRY_CAST(trim(parts[2]) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(parts[3]) AS DOUBLE) IS NOT NULL
         THEN true ELSE false END AS ok
  FROM norm0),
norm AS (
  SELECT * EXCLUDE (parts, ok, table_percent),
    CASE WHEN ok THEN TRY_CAST(trim(parts[1]) AS DOUBLE) END AS l_mm,
    CASE WHEN ok THEN TRY_CAST(trim(parts[2]) AS DOUBLE) END AS w_mm,
    CASE WHEN ok THEN TRY_CAST(trim(parts[3]) AS DOUBLE) END AS h_mm,
    CASE WHEN table_percent IS NULL OR table_percent = -1 THEN NULL ELSE table_percent / 100 END AS table_pct
  FROM norm1),
clean AS (
  SELECT id, carats, cert, clarity, color, cut, polish, regions, shape, symmetry, vendor, price,
         retail, log_price, log_retail, l_mm, w_mm, h_mm,
         CASE WHEN (l_mm + w_mm) / 2 = 0 THEN NULL ELSE h_mm / ((l_mm + w_mm) / 2) END AS depth_pct,
         table_pct, table_pct * w_mm AS table_width, retail - price AS profit
  FROM norm
  WHERE NOT (coalesce(symmetry = 'Faint', false) OR coalesce(cut = 'Ideal', false)
             OR coalesce(clarity IN ('FL', 'I3'), false) OR coalesce(color IN ('U', 'W', 'T'), false)))
"""

CLEAN_STONE_INVENTORY_SQL = "WITH " + NORMALIZED_CTE + " SELECT * FROM clean"


def stone_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement text split into three lengths, with proportions."""
    df = inv.derive_proportions(inv.split_dimensions(_stones(spark, tables_dir)))
    return df.select("id", "l_mm", "w_mm", "h_mm", "depth_pct", "table_pct", "table_width")


STONE_DIMENSIONS_SQL = "WITH " + NORMALIZED_CTE + r"""
SELECT id, l_mm, w_mm, h_mm,
       CASE WHEN (l_mm + w_mm) / 2 = 0 THEN NULL ELSE h_mm / ((l_mm + w_mm) / 2) END AS depth_pct,
       table_pct, table_pct * w_mm AS table_width
FROM norm
"""


def stone_grade_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-typed grade columns normalised."""
    df = inv.normalize_grades(_stones(spark, tables_dir))
    return df.select("id", "shape", "color", "clarity", "cut", "polish", "symmetry")


STONE_GRADE_NORMALIZATION_SQL = "WITH " + NORMALIZED_CTE + r"""
SELECT id, shape, color, clarity, cut, polish, symmetry FROM norm
"""


def stone_excluded_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stones without the excluded grade levels (nulls kept)."""
    return inv.exclude_levels(_stones(spark, tables_dir))


STONE_EXCLUDED_LEVELS_SQL = r"""
SELECT * FROM stones
WHERE NOT (coalesce(symmetry = 'Faint', false) OR coalesce(cut = 'Ideal', false)
           OR coalesce(clarity IN ('FL', 'I3'), false) OR coalesce(color IN ('U', 'W', 'T'), false))
"""


def stone_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit and markup of every stone."""
    return inv.with_profit(_stones(spark, tables_dir)).select("id", "vendor", "profit", "markup")


STONE_PROFIT_SQL = r"""
SELECT id, vendor, retail - price AS profit,
       CASE WHEN price = 0 THEN NULL ELSE retail / price END AS markup
FROM stones
"""


def vendor_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cost, resale and profit, and count, per vendor (raw rows)."""
    return prof.group_means(
        _stones(spark, tables_dir),
        "vendor",
        {
            "mean_price": F.col("price"),
            "mean_retail": F.col("retail"),
            "mean_profit": F.col("retail") - F.col("price"),
        },
    )


VENDOR_MEANS_SQL = r"""
SELECT vendor, avg(price) AS mean_price, avg(retail) AS mean_retail,
       avg(retail - price) AS mean_profit, count(*) AS n
FROM stones GROUP BY vendor
"""


def vendor_grade_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each grade value within each vendor (cleaned rows)."""
    return prof.grade_shares(_clean(spark, tables_dir), "vendor")


GRADES_LONG = r"""
  SELECT vendor, 'shape' AS attribute, shape AS value FROM {src}
  UNION ALL SELECT vendor, 'color', CASE WHEN regexp_matches(color, '^[D-Z]$') THEN color END FROM {src}
  UNION ALL SELECT vendor, 'clarity', clarity FROM {src}
  UNION ALL SELECT vendor, 'cut', cut FROM {src}
  UNION ALL SELECT vendor, 'polish', polish FROM {src}
  UNION ALL SELECT vendor, 'symmetry', symmetry FROM {src}
"""

VENDOR_GRADE_SHARES_SQL = "WITH " + NORMALIZED_CTE + r"""
, g AS (""" + GRADES_LONG.format(src="clean") + r"""),
c AS (SELECT vendor, attribute, value, count(*) AS n FROM g WHERE value IS NOT NULL GROUP BY ALL)
SELECT vendor, attribute, value, n, n / sum(n) OVER (PARTITION BY vendor, attribute) AS share FROM c
"""


def vendor_profit_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width profit (8) and carat (10) bins per vendor, as shares."""
    return prof.equal_width_bins(_clean(spark, tables_dir), "vendor", {"profit": 8, "carats": 10})


BINS_BODY = r"""
long AS (
  SELECT vendor, 'profit' AS measure, profit AS x, 8 AS bins FROM {src} WHERE profit IS NOT NULL
  UNION ALL SELECT vendor, 'carats', carats, 10 FROM {src} WHERE carats IS NOT NULL),
st AS (SELECT vendor, measure, min(x) AS lo, max(x) AS hi, count(*) AS total FROM long GROUP BY ALL),
j AS (SELECT l.*, s.lo, s.total, (s.hi - s.lo) / l.bins AS width FROM long l JOIN st s USING (vendor, measure)),
b0 AS (SELECT *, CASE WHEN width = 0 THEN 1 ELSE greatest(CAST(ceil((x - lo) / width) AS INTEGER), 1) END AS b FROM j),
b1 AS (SELECT *, CASE WHEN width = 0 THEN 1
                      WHEN b > 1 AND x <= lo + (b - 1) * width THEN b - 1
                      WHEN x > lo + b * width THEN b + 1 ELSE b END AS b2 FROM b0),
b2 AS (SELECT *, least(greatest(b2, 1), bins) AS bin FROM b1),
binned AS (
  SELECT vendor, measure, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * width AS bin_lo,
         lo + bin * width AS bin_hi, count(*) AS n, count(*) / any_value(total) AS share
  FROM b2 GROUP BY vendor, measure, bin, lo, width)
"""

VENDOR_PROFIT_BINS_SQL = "WITH " + NORMALIZED_CTE + "," + BINS_BODY.format(src="clean") + r"""
SELECT * FROM binned
"""


def vendor_segment_profile(
    spark: SparkSession, tables_dir: str, threshold: float | None = 0.0
) -> DataFrame:
    """Grade shares and binned profit and carats per vendor, for stones
    with profit above ``threshold`` (all stones when None)."""
    clean = _clean(spark, tables_dir)
    if threshold is not None:
        clean = clean.where(F.col("profit") > threshold)
    return prof.segment_profile(clean, "vendor")


SEGMENT_BODY = r"""
seg_src AS (SELECT * FROM clean WHERE profit > 0),
g AS (""" + GRADES_LONG.format(src="seg_src") + r"""),
c AS (SELECT vendor, attribute, value, count(*) AS n FROM g WHERE value IS NOT NULL GROUP BY ALL),
""" + BINS_BODY.format(src="seg_src")

VENDOR_SEGMENT_PROFILE_SQL = "WITH " + NORMALIZED_CTE + "," + SEGMENT_BODY + r"""
SELECT vendor, attribute, value AS bucket, n,
       n / sum(n) OVER (PARTITION BY vendor, attribute) AS share FROM c
UNION ALL
SELECT vendor, measure, CAST(bin AS VARCHAR), n, share FROM binned
"""


def stone_price_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of price, retail
    and profit."""
    return prof.describe(
        _stones(spark, tables_dir),
        {"price": F.col("price"), "retail": F.col("retail"), "profit": F.col("retail") - F.col("price")},
    )


STONE_PRICE_DESCRIBE_SQL = r"""
WITH long AS (
  SELECT 'price' AS measure, price AS x FROM stones
  UNION ALL SELECT 'retail', retail FROM stones
  UNION ALL SELECT 'profit', retail - price FROM stones)
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM long WHERE x IS NOT NULL GROUP BY measure
"""

QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def stone_price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quantiles per vendor, bounded memory per group."""
    return prof.approx_quantiles(_stones(spark, tables_dir), "vendor", "price", QUANTILE_PROBS)


def _markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _stones(spark, tables_dir)
    return s.where((F.col("price") > 0) & F.col("retail").isNotNull()).select(
        (F.col("retail") / F.col("price")).alias("markup")
    )


def markup_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of resale-to-cost ratio with automatic bin width."""
    return prof.auto_histogram(_markup(spark, tables_dir), "markup")


def markup_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of resale-to-cost ratio on 200 points."""
    return prof.kernel_density(_markup(spark, tables_dir), "markup", 200)


MARKUP_DENSITY_SQL = r"""
WITH x AS (SELECT retail / price AS x FROM stones WHERE price > 0 AND retail IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM x),
g AS (SELECT i AS point, lo - 3 * h + i * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS gx, h, n
      FROM s, range(200) t(i))
SELECT CAST(point AS INTEGER) AS point, gx AS x,
       sum(exp(-0.5 * pow((gx - x.x) / h, 2))) / any_value(n) / (any_value(h) * sqrt(2 * pi())) AS density
FROM g, x GROUP BY point, gx
"""


def carat_retail_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean profit per distinct (carats, retail) point."""
    return prof.point_density(
        _stones(spark, tables_dir), "carats", "retail", F.col("retail") - F.col("price"), "mean_profit"
    )


CARAT_RETAIL_DENSITY_SQL = r"""
SELECT carats, retail, count(*) AS n, avg(retail - price) AS mean_profit
FROM stones WHERE carats IS NOT NULL AND retail IS NOT NULL GROUP BY 1, 2
"""


def stone_ordinal_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clarity, cut, polish and symmetry grades as ordinal numbers."""
    return inv.ordinal_grades(_clean(spark, tables_dir)).select(
        "id", "clarity_code", "cut_code", "polish_code", "symmetry_code"
    )


ORDINAL_CTE = r"""
ordinal AS (
  SELECT *,
    CASE clarity WHEN 'FL' THEN 6.0 WHEN 'IF' THEN 5.0 WHEN 'VVS1' THEN 4.5 WHEN 'VVS2' THEN 4.0
      WHEN 'VS1' THEN 3.5 WHEN 'VS2' THEN 3.0 WHEN 'SI1' THEN 2.5 WHEN 'SI2' THEN 2.0
      WHEN 'I1' THEN 1.5 WHEN 'I2' THEN 1.0 WHEN 'I3' THEN 0.5 ELSE 0.0 END::DOUBLE AS clarity_code,
    CASE cut WHEN 'Excellent' THEN 5.0 WHEN 'Very Good' THEN 4.0 WHEN 'Good' THEN 3.0
      WHEN 'Fair' THEN 2.0 WHEN 'Poor' THEN 1.0 ELSE 0.0 END::DOUBLE AS cut_code,
    CASE polish WHEN 'Excellent' THEN 5.0 WHEN 'Very Good' THEN 4.0 WHEN 'Good' THEN 3.0
      WHEN 'Fair' THEN 2.0 WHEN 'Poor' THEN 1.0 ELSE 0.0 END::DOUBLE AS polish_code,
    CASE symmetry WHEN 'Excellent' THEN 5.0 WHEN 'Very Good' THEN 4.0 WHEN 'Good' THEN 3.0
      WHEN 'Fair' THEN 2.0 WHEN 'Poor' THEN 1.0 ELSE 0.0 END::DOUBLE AS symmetry_code
  FROM clean)
"""

STONE_ORDINAL_GRADES_SQL = "WITH " + NORMALIZED_CTE + "," + ORDINAL_CTE + r"""
SELECT id, clarity_code, cut_code, polish_code, symmetry_code FROM ordinal
"""


def stone_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input in long form, complete rows only."""
    return inv.feature_table(_clean(spark, tables_dir))


FEATURES_CTE = r"""
complete AS (
  SELECT * FROM ordinal
  WHERE carats IS NOT NULL AND l_mm IS NOT NULL AND w_mm IS NOT NULL AND h_mm IS NOT NULL
    AND depth_pct IS NOT NULL AND table_pct IS NOT NULL AND table_width IS NOT NULL
    AND log_price IS NOT NULL AND log_retail IS NOT NULL),
features AS (
  SELECT id, 'carats' AS feature, carats AS value FROM complete
  UNION ALL SELECT id, 'l_mm', l_mm FROM complete
  UNION ALL SELECT id, 'w_mm', w_mm FROM complete
  UNION ALL SELECT id, 'h_mm', h_mm FROM complete
  UNION ALL SELECT id, 'depth_pct', depth_pct FROM complete
  UNION ALL SELECT id, 'table_pct', table_pct FROM complete
  UNION ALL SELECT id, 'table_width', table_width FROM complete
  UNION ALL SELECT id, 'clarity_code', clarity_code FROM complete
  UNION ALL SELECT id, 'cut_code', cut_code FROM complete
  UNION ALL SELECT id, 'polish_code', polish_code FROM complete
  UNION ALL SELECT id, 'symmetry_code', symmetry_code FROM complete
  UNION ALL SELECT id, 'regions=' || coalesce(regions, 'null'), 1.0 FROM complete
  UNION ALL SELECT id, 'shape=' || coalesce(shape, 'null'), 1.0 FROM complete
  UNION ALL SELECT id, 'cert=' || coalesce(cert, 'null'), 1.0 FROM complete
  UNION ALL SELECT id, 'color=' || coalesce(color, 'null'), 1.0 FROM complete
  UNION ALL SELECT id, 'vendor=' || CAST(vendor AS VARCHAR), 1.0 FROM complete)
"""

STONE_FEATURE_TABLE_SQL = "WITH " + NORMALIZED_CTE + "," + ORDINAL_CTE + "," + FEATURES_CTE + r"""
SELECT id, feature, value::DOUBLE AS value FROM features
"""

# Category columns replaced by indicators, and vendor's fixed levels.
ONE_HOT_COLUMNS = ["regions", "shape", "cert", "color"]
VENDOR_LEVELS = [1, 2, 3, 4]
MAX_LEVELS = 10_000


def _levels(clean: DataFrame) -> tuple[dict[str, list], dict[str, bool]]:
    """Levels of the replaced columns, and which get a missing-value indicator."""
    levels = inv.category_levels(clean, ONE_HOT_COLUMNS, MAX_LEVELS) | {"vendor": VENDOR_LEVELS}
    return levels, {c: c != "vendor" for c in levels}


def stone_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned stones with one indicator column per level of each category
    column plus a missing-value indicator; vendor has fixed levels 1-4."""
    clean = _clean(spark, tables_dir)
    return inv.one_hot(clean, *_levels(clean))


def stone_one_hot_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the one-hot encoded inventory: where each comes from and how
    many stones it marks."""
    clean = _clean(spark, tables_dir)
    return inv.one_hot_summary(clean, *_levels(clean))


def split_part(key: F.Column, seed: int, fraction: float) -> F.Column:
    """'train' or 'test', fixed by seed and key alone."""
    return F.when(stable_unit(seed, key) < fraction, "train").otherwise("test")


def stone_train_test_split(
    spark: SparkSession, tables_dir: str, seed: int = 1111, fraction: float = 0.9
) -> DataFrame:
    """Repeatable 90/10 split of the model rows, shared by both targets."""
    ids = inv.complete_rows(_clean(spark, tables_dir)).select("id")
    return ids.select("id", split_part(F.col("id"), seed, fraction).alias("part"))


MARKUP_HISTOGRAM_SQL = r"""
WITH x AS (SELECT retail / price AS x FROM stones WHERE price > 0 AND retail IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM x),
k0 AS (SELECT *, CAST(ceil(log2(n)) + 1 AS INTEGER) AS ks FROM s),
k1 AS (SELECT *, CASE WHEN iqr = 0 OR hi = lo THEN ks
                      ELSE greatest(1, least(ks, CAST(ceil((hi - lo) / (2 * iqr * pow(n, -1.0 / 3))) AS INTEGER))) END AS k
       FROM k0),
w AS (SELECT *, (hi - lo) / k AS width FROM k1),
b0 AS (SELECT x.x, w.lo, w.width, w.k, CAST(floor((x.x - w.lo) / w.width) AS INTEGER) + 1 AS b FROM x, w WHERE w.width > 0),
b1 AS (SELECT CASE WHEN x < lo + (b - 1) * width THEN b - 1 WHEN x >= lo + b * width THEN b + 1 ELSE b END AS b, k FROM b0),
counts AS (SELECT least(greatest(b, 1), k) AS bin, count(*) AS n FROM b1 GROUP BY 1),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM w, range(1, w.k + 1) t(i))
SELECT g.bin, w.lo + (g.bin - 1) * w.width AS bin_lo, w.lo + g.bin * w.width AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g CROSS JOIN w LEFT JOIN counts c ON c.bin = g.bin
"""
