"""Stone inventory: grade normalisation, measurement parsing, proportions,
exclusion of unwanted grade levels, profit, and grade encodings.

All row-wise: each function is a projection or filter that fuses into the
Parquet scan's whole-stage code (no shuffle, no Python), so it also works
on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import lower_strip, ustrip
from tidepool.operators.joins import collect_bounded

# Grade levels that are dropped from the inventory (column: levels).
EXCLUDED_LEVELS = {
    "symmetry": ["Faint"],
    "cut": ["Ideal"],
    "clarity": ["FL", "I3"],
    "color": ["U", "W", "T"],
}

# Ordinal scale of clarity grades, best first.
CLARITY_SCALE = {
    "FL": 6.0, "IF": 5.0, "VVS1": 4.5, "VVS2": 4.0, "VS1": 3.5, "VS2": 3.0,
    "SI1": 2.5, "SI2": 2.0, "I1": 1.5, "I2": 1.0, "I3": 0.5,
}

# Ordinal scale of cut, polish and symmetry grades.
FINISH_SCALE = {"Excellent": 5.0, "Very Good": 4.0, "Good": 3.0, "Fair": 2.0, "Poor": 1.0}

CLEAN_COLUMNS = [
    "id", "carats", "cert", "clarity", "color", "cut", "polish", "regions", "shape",
    "symmetry", "vendor", "price", "retail", "log_price", "log_retail", "l_mm", "w_mm",
    "h_mm", "depth_pct", "table_pct", "table_width", "profit",
]


def _null_if_blank(c: Column) -> Column:
    return F.when(ustrip(c) == "", F.lit(None).cast("string")).otherwise(c)


def normalized_grades(df: DataFrame) -> dict[str, Column]:
    """Cleaned expressions of the free-typed grade columns."""
    shape = lower_strip("shape")
    color = F.col("color")
    stripped_color = ustrip(color)
    finish = {
        name: F.replace(_null_if_blank(F.col(name)), F.lit("Very good"), F.lit("Very Good"))
        for name in ("cut", "polish", "symmetry")
    }
    finish["symmetry"] = F.replace(finish["symmetry"], F.lit("Execllent"), F.lit("Excellent"))
    return {
        "shape": F.when(shape == "marquis", "marquise").otherwise(shape),
        "color": F.when(F.length(stripped_color) == 1, stripped_color).otherwise(
            F.substring(color, 1, 1)
        ),
        "clarity": F.when(F.col("clarity") == "None", F.lit(None).cast("string")).otherwise(
            F.col("clarity")
        ),
        **finish,
    }


def normalize_grades(df: DataFrame) -> DataFrame:
    return df.withColumns(normalized_grades(df))


def split_dimensions(df: DataFrame, col: str = "measurements") -> DataFrame:
    """``l_mm``, ``w_mm``, ``h_mm`` from 'l x w x h' text.

    Split on a lower-case 'x' when present, else on '*'.  Anything but
    exactly three readable numbers gives three nulls."""
    text = F.col(col)
    parts = F.when(text.contains("x"), F.split(text, "x", -1)).otherwise(F.split(text, r"\*", -1))
    # A cast alone would also read "4d" or "NaN" as numbers.
    number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    nums = F.transform(parts, lambda p: F.when(ustrip(p).rlike(number), ustrip(p).try_cast("double")))
    ok = (F.size(parts) == 3) & F.forall(nums, lambda v: v.isNotNull())
    dims = {
        name: F.when(ok, F.get(nums, i))
        for i, name in enumerate(["l_mm", "w_mm", "h_mm"])
    }
    return df.withColumns(dims)


def derive_proportions(df: DataFrame, table_col: str = "table_percent") -> DataFrame:
    """``depth_pct`` = h / mean(l, w); ``table_pct`` = table / 100 (null for
    -1); ``table_width`` = table_pct * w."""
    l, w, h, t = F.col("l_mm"), F.col("w_mm"), F.col("h_mm"), F.col(table_col)
    table_pct = F.when(t.isNull() | (t == -1), F.lit(None).cast("double")).otherwise(t / 100)
    return df.withColumns(
        {
            "depth_pct": F.try_divide(h, (l + w) / 2),
            "table_pct": table_pct,
        }
    ).withColumn("table_width", F.col("table_pct") * w)


def has_excluded_level(levels: dict[str, list[str]] = EXCLUDED_LEVELS) -> Column:
    """Whether any grade is an excluded level; a null one is not."""
    cond = F.lit(False)
    for col, values in levels.items():
        cond = cond | F.coalesce(F.col(col).isin(values), F.lit(False))
    return cond


def exclude_levels(df: DataFrame, levels: dict[str, list[str]] = EXCLUDED_LEVELS) -> DataFrame:
    """Drop rows whose grade is an excluded level; nulls never exclude."""
    return df.where(~has_excluded_level(levels))


def with_profit(df: DataFrame, cost: str = "price", revenue: str = "retail") -> DataFrame:
    return df.withColumns(
        {
            "profit": F.col(revenue) - F.col(cost),
            "markup": F.when(F.col(cost) == 0, F.lit(None).cast("double")).otherwise(
                F.try_divide(F.col(revenue), F.col(cost))
            ),
        }
    )


def clean_grades_and_sizes(stones: DataFrame) -> DataFrame:
    """Normalise grades, split measurements and derive proportions."""
    return derive_proportions(split_dimensions(normalize_grades(stones)))


def clean_inventory(stones: DataFrame) -> DataFrame:
    """Normalise grades, split measurements, derive proportions and profit,
    then drop excluded levels."""
    df = clean_grades_and_sizes(stones).withColumn("profit", F.col("retail") - F.col("price"))
    return exclude_levels(df).select(*CLEAN_COLUMNS)


def _scale(col: str, scale: dict[str, float]) -> Column:
    pairs = [x for k, v in scale.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(col)), F.lit(0.0))


def ordinal_grades(clean: DataFrame) -> DataFrame:
    """Clarity, cut, polish and symmetry as ordinal numbers (0 when unknown)."""
    return clean.withColumns(
        {
            "clarity_code": _scale("clarity", CLARITY_SCALE),
            "cut_code": _scale("cut", FINISH_SCALE),
            "polish_code": _scale("polish", FINISH_SCALE),
            "symmetry_code": _scale("symmetry", FINISH_SCALE),
        }
    )


NUMERIC_FEATURES = [
    "carats", "l_mm", "w_mm", "h_mm", "depth_pct", "table_pct", "table_width",
    "clarity_code", "cut_code", "polish_code", "symmetry_code",
]
CATEGORICAL_FEATURES = ["regions", "shape", "cert", "color"]
MEASURES = ["carats", "l_mm", "w_mm", "h_mm", "depth_pct", "table_pct", "table_width"]
REQUIRED_FOR_MODEL = [*MEASURES, "log_price", "log_retail"]


def complete_rows(clean: DataFrame) -> DataFrame:
    """Rows usable for the price models (a missing category never drops)."""
    return clean.na.drop(subset=REQUIRED_FOR_MODEL)


def feature_table(clean: DataFrame) -> DataFrame:
    """Model input in long form ``(id, feature, value)``: numeric features
    with their value, one indicator per category value (``col=value``,
    ``col=null``) and ``vendor=N``; absent indicators are not listed."""
    rows = ordinal_grades(complete_rows(clean))
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES]
    for c in CATEGORICAL_FEATURES:
        name = F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit("null")))
        entries.append(F.struct(name.alias("feature"), F.lit(1.0).alias("value")))
    vendor = F.concat(F.lit("vendor="), F.col("vendor").cast("string"))
    entries.append(F.struct(vendor.alias("feature"), F.lit(1.0).alias("value")))
    return rows.select("id", F.inline(F.array(*entries)))


def category_levels(df: DataFrame, columns: list[str], limit: int) -> dict[str, list[str]]:
    """Distinct non-null values of each string column in order, from one pass;
    fails if there are more than ``limit`` in all."""
    tagged = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("level")) for c in columns])
    found = df.select(F.inline(tagged)).where("level is not null").distinct()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for row in sorted(collect_bounded(found, limit, "category levels")):
        levels[row.name].append(row.level)
    return levels


def one_hot_columns(
    df: DataFrame, levels: dict[str, list], null_indicator: dict[str, bool]
) -> list[tuple[str, str, str, object]]:
    """Columns of the one-hot encoded ``df`` in order: name, source column,
    kind ('kept', 'level' or 'missing') and level."""
    found = [(c, c, "kept", None) for c in df.columns if c not in levels]
    for col, values in levels.items():
        found += [(f"{col}_{v}", col, "level", v) for v in values]
        if null_indicator.get(col, True):
            found.append((f"{col}_nan", col, "missing", None))
    return found


def distinct_names(names: list[str]) -> list[str]:
    """The names, with a number added where an earlier one is equal but for
    case: a table cannot hold both."""
    taken, found = {name.lower() for name in names}, []
    seen: set[str] = set()
    for name in names:
        new, n = name, 1
        while new.lower() in seen or (n > 1 and new.lower() in taken):
            n += 1
            new = f"{name}_{n}"
        seen.add(new.lower())
        found.append(new)
    return found


def one_hot(df: DataFrame, levels: dict[str, list], null_indicator: dict[str, bool]) -> DataFrame:
    """Replace each column of ``levels`` by one 0/1 column per level
    (``col_level``) plus ``col_nan`` where ``null_indicator[col]``.  Of names
    that differ in case only, the later ones get a number (``col_level_2``)."""
    columns = one_hot_columns(df, levels, null_indicator)
    names = distinct_names([name for name, *_ in columns])
    return df.select(*[
        F.col(source) if kind == "kept" else F.col(source).eqNullSafe(F.lit(level)).cast("int").alias(name)
        for name, (_, source, kind, level) in zip(names, columns, strict=True)
    ])


def one_hot_summary(df: DataFrame, levels: dict[str, list], null_indicator: dict[str, bool]) -> DataFrame:
    """One row per column of the encoded table with ``n``: the rows where the
    indicator is 1, or where a kept column is not null."""
    columns = one_hot_columns(df, levels, null_indicator)
    # Levels may differ in case only, so columns are told apart by place.
    encoded = one_hot(df, levels, null_indicator).toDF(*[f"c{i}" for i in range(len(columns))])
    rows = [
        F.struct(
            F.lit(name).alias("name"), F.lit(source).alias("source"), F.lit(kind).alias("kind"),
            F.lit("" if level is None else str(level)).alias("level"),
            (F.count(f"c{i}") if kind == "kept" else F.count_if(F.col(f"c{i}") == 1)).alias("n"),
        )
        for i, (name, source, kind, level) in enumerate(columns)
    ]
    return encoded.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
