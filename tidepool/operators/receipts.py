"""Receipt lines: normalisation, retailer-noise removal, frequency tables,
class balancing, splits, and substring rules for one target class.

Row-wise steps are Column expressions (higher-order functions for the
ordered pattern removal); counts are aggregations with map-side partial
aggregation; top-n lists use a per-facet window limit, which Spark runs
as a partial top-k before the shuffle.  The rule learner is a short
driver loop over a checkpointed input: each pass is two aggregations and
only the n rules and a few counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import characters, lower_strip, stable_unit, ustrip
from tidepool.operators.joins import collect_bounded
from tidepool.operators.ordering import asc, ordered_positions
from tidepool.session import cut_lineage

TEXT_COLUMNS = ["product_text", "retailer", "category"]


def load_receipts(df: DataFrame) -> DataFrame:
    """Lower-case and strip the text fields; other columns unchanged."""
    return df.withColumns({c: lower_strip(c) for c in TEXT_COLUMNS})


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def strip_noise(text: Column, patterns: list[str]) -> Column:
    """Remove ordered noise patterns: take the first pattern (in list order)
    occurring anywhere in the text, remove all its occurrences, strip, and
    repeat until none occurs.

    Each pass removes at least one character, so ``length(text)`` passes
    are enough; a pass without a match costs one regex test."""
    patterns = [p for p in patterns if p]
    if not patterns:
        return text
    pats = F.array(*[F.lit(p) for p in patterns])
    any_pattern = "(?s)(?:" + "|".join(_regex_quote(p) for p in patterns) + ")"
    shortest = min(len(p) for p in patterns)

    def step(acc: Column, _: Column) -> Column:
        hit = F.get(F.filter(pats, lambda p: acc.contains(p)), 0)
        removed = ustrip(F.replace(acc, hit, F.lit("")))
        return F.when(acc.rlike(any_pattern), removed).otherwise(acc)

    passes = F.sequence(F.lit(0), F.floor(F.length(text) / shortest).cast("int"))
    return F.aggregate(passes, text, step)


def words_of(text: Column) -> Column:
    """Words split on single spaces, empty strings left out."""
    return F.filter(F.split(text, " ", -1), lambda w: w != "")


FACETS = ["piece", "word", "char", "retailer", "category"]


def facet_values(facet: str, text: str = "product_text") -> Column:
    """Array of a row's values of one facet: five-character pieces of the text
    without spaces, its words or characters, the retailer, or the category."""
    t = F.col(text)
    values = {
        "piece": F.regexp_extract_all(F.replace(t, F.lit(" "), F.lit("")), F.lit("(?s).{1,5}"), 0),
        "word": words_of(t),
        "char": characters(t),
        "retailer": F.array("retailer"),
        "category": F.array("category"),
    }
    if facet not in values:
        raise ValueError(f"unknown facet {facet!r}, not one of {FACETS}")
    return F.coalesce(values[facet], F.array().cast("array<string>"))


def frequency_tables(df: DataFrame, text: str = "product_text", top_n: int = 20) -> DataFrame:
    """Counts and shares of pieces, words, characters, retailers and
    categories; top ``top_n`` per facet (ties by value), ranked from 1.

    Shares are taken over all occurrences, before the cut."""

    def tag(facet: str) -> Column:
        return F.transform(facet_values(facet, text), lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value")))

    counts = (
        df.select(F.inline(F.concat(*map(tag, FACETS))))
        .where(F.col("value").isNotNull())
        .groupBy("facet", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("facet").agg(F.sum("n").alias("total"))
    w = Window.partitionBy("facet").orderBy(F.desc("n"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_n)
        .join(totals, "facet")
        .select("facet", "value", "n", F.round(F.col("n") / F.col("total"), 10).alias("share"), "rank")
    )


def facet_by_month(df: DataFrame, facet: str = "word", text: str = "product_text", at: str = "scanned_at") -> DataFrame:
    """Count and share of every value of one facet in each month, and whether
    the value occurs in no earlier month."""
    counts = (
        df.select(F.trunc(F.col(at).cast("date"), "month").alias("month"), F.explode(facet_values(facet, text)).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("month", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("month").agg(F.sum("n").alias("total"))
    # A value has one row for each month here, however frequent it is.
    first = F.min("month").over(Window.partitionBy("value"))
    return (
        counts.withColumn("is_new", F.col("month") == first)
        .join(totals, "month")
        .select("month", "value", "n", (F.col("n") / F.col("total")).alias("share"), "is_new")
    )


def keywords_by_class(df: DataFrame, text: str = "product_text", label: str = "category") -> DataFrame:
    """Count and within-class share of each word per class."""
    counts = (
        df.where(F.col(label).isNotNull())
        .select(label, F.explode(words_of(F.col(text))).alias("word"))
        .groupBy(label, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy(label).agg(F.sum("n").alias("_total"))
    return counts.join(totals, label).select(
        label, "word", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def split_parts(df: DataFrame, key: str, seed: int, fraction: float) -> DataFrame:
    """'train' or 'test' from a hash of seed and key: repeatable, the same
    for copies of a row, independent of partitioning."""
    return df.withColumn(
        "part", F.when(stable_unit(seed, F.col(key)) < fraction, "train").otherwise("test")
    )


# Copies of one row that a single task numbers.
COPY_BLOCK = 1 << 16


def exact_split(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Add ``part``: exactly ``floor(fraction * rows)`` rows are 'train', the
    others 'test'.

    The draw depends on the seed and the rows' values, not on their order.
    Copies of a row are counted first and then drawn one by one, so a row with
    very many copies spreads over tasks and over both parts."""
    columns = df.columns
    block = F.col("_block")
    rows = (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / COPY_BLOCK))))
        .repartition(*columns, "_block")
        .withColumn("_copy", F.explode(F.sequence(block * COPY_BLOCK, F.least("_copies", (block + 1) * COPY_BLOCK) - 1)))
        .withColumn("_draw", F.xxhash64(F.lit(seed), *columns, "_copy"))
    )
    drawn = ordered_positions(rows, [asc(c) for c in ["_draw", *columns, "_copy"]], pos_col="_place", unique=True)
    n_train = int(Decimal(str(fraction)) * drawn.count())
    return drawn.select(*columns, F.when(F.col("_place") <= n_train, "train").otherwise("test").alias("part"))


def oversample(
    df: DataFrame, label: str = "category", min_size: int = 1000, seed: int = 7,
    order: list[str] | None = None,
) -> DataFrame:
    """Fill every class below ``min_size`` rows up to it by drawing rows of
    that class with replacement; drawn rows carry ``is_synthetic``.

    Only rows of deficient classes (fewer than ``min_size`` each) are
    numbered and joined, so a huge class costs one count."""
    order = order or [c for c in df.columns if c != label]
    rows = df.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    small = counts.where(F.col("_c") < min_size)
    pool = rows.join(small, label, "left_semi").withColumn(
        "_i", F.row_number().over(Window.partitionBy(label).orderBy(*order)) - 1
    )
    draws = small.select(
        label, "_c", F.explode(F.sequence(F.lit(1), F.lit(min_size) - F.col("_c"))).alias("_j")
    ).where(F.col("_j") <= min_size - F.col("_c"))
    draws = draws.withColumn(
        "_i",
        F.floor(stable_unit(seed, F.concat_ws(":", F.col(label), F.col("_j").cast("string"))) * F.col("_c")).cast("int"),
    )
    drawn = draws.join(pool, [label, "_i"]).select(*df.columns).withColumn("is_synthetic", F.lit(True))
    return rows.withColumn("is_synthetic", F.lit(False)).unionByName(drawn)


def synthesize_text(
    df: DataFrame, text: str = "product_text", label: str = "category",
    min_size: int = 1000, seed: int = 7,
) -> DataFrame:
    """Pad classes below ``min_size`` with synthetic texts: each has the
    class's mean text length (floored) and characters drawn from the
    class's character distribution.  Original rows are kept with
    ``is_synthetic`` false; synthetic rows have null ids."""
    rows = df.where(F.col(label).isNotNull())
    stats = rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("_c"), F.floor(F.avg(F.length(text))).cast("int").alias("_len")
    )
    small = stats.where(F.col("_c") < min_size)
    chars = (
        rows.join(small.select(label), label, "left_semi")
        .select(label, F.explode(characters(F.col(text))).alias("ch"))
        .groupBy(label, "ch")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cum = chars.withColumn(
        "hi", F.sum("n").over(Window.partitionBy(label).orderBy("ch").rowsBetween(Window.unboundedPreceding, 0))
    )
    dist = cum.groupBy(label).agg(
        F.sort_array(F.collect_list(F.struct("hi", "ch"))).alias("_dist"), F.max("hi").alias("_total")
    )
    # A class of empty texts has no characters.
    plan = small.join(dist, label, "left").select(
        label, "_len", "_dist", "_total",
        F.explode(F.sequence(F.lit(1), F.lit(min_size) - F.col("_c"))).alias("_j"),
    )

    def draw(k: Column) -> Column:
        u = stable_unit(seed, F.concat_ws(":", F.col(label), F.col("_j").cast("string"), k.cast("string")))
        idx = F.floor(u * F.col("_total"))
        return F.get(F.filter(F.col("_dist"), lambda e: e["hi"] > idx), 0)["ch"]

    synthetic = plan.select(
        F.lit(None).cast("bigint").alias("id"),
        F.when(F.col("_len") > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.col("_len")), draw), "")).otherwise("").alias(text),
        F.lit(None).cast("string").alias("retailer"),
        label,
        F.lit(True).alias("is_synthetic"),
    )
    base = rows.select("id", text, "retailer", label, F.lit(False).alias("is_synthetic"))
    return base.unionByName(synthetic)


def chunks_of(text: Column, size: int) -> Column:
    """Consecutive non-overlapping chunks of ``size`` characters of the text
    without spaces; a shorter tail is dropped."""
    return F.regexp_extract_all(F.replace(text, F.lit(" "), F.lit("")), F.lit(f"(?s).{{{size}}}"), 0)


def top_chunks(df: DataFrame, text: str, label: str, target: str, size: int, n: int) -> DataFrame:
    """The ``n`` most frequent chunks in target-class texts, ranked from 1
    (ties by chunk)."""
    counts = (
        df.where(F.col(label) == target)
        .select(F.explode(chunks_of(F.col(text), size)).alias("chunk"))
        .groupBy("chunk")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = collect_bounded(counts.orderBy(F.desc("n"), F.asc("chunk")).limit(n), n, "top chunks")
    out = [(r["chunk"], r["n"], i + 1) for i, r in enumerate(rows)]
    return df.sparkSession.createDataFrame(out, "chunk string, n bigint, rank int")


def class_chunks(df: DataFrame, text: str, label: str, size: int, k: int) -> DataFrame:
    """The ``k`` most and ``k`` least frequent chunks of every class, each side
    ranked from 1 (ties by chunk)."""
    counts = (
        df.where(F.col(label).isNotNull())
        .select(label, F.explode(chunks_of(F.col(text), size)).alias("chunk"))
        .groupBy(label, "chunk")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def ranked(side: str, order: Column) -> DataFrame:
        w = Window.partitionBy(label).orderBy(order, F.asc("chunk"))
        rows = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        return rows.select(label, F.lit(side).alias("side"), "rank", "chunk", "n")

    return ranked("most", F.desc("n")).unionByName(ranked("least", F.asc("n")))


ALL_DIGITS = "^[0-9]+$"


def rule_hits(clean_text: Column, raw_text: Column, rules: list[str]) -> Column:
    """True when a rule occurs anywhere in the text without spaces, or the
    raw text is all digits and there is a rule."""
    if not rules:
        return F.lit(False)
    squeezed = F.replace(clean_text, F.lit(" "), F.lit(""))
    found = F.exists(F.array(*[F.lit(r) for r in rules]), lambda r: squeezed.contains(r))
    return F.coalesce(found, F.lit(False)) | F.coalesce(raw_text.rlike(ALL_DIGITS), F.lit(False))


def rule_predict(df: DataFrame, rules: list[str], target: str) -> DataFrame:
    hit = rule_hits(F.col("clean_text"), F.col("product_text"), rules)
    return df.withColumn("predicted", F.when(hit, F.lit(target)).otherwise(F.lit(None).cast("string")))


def confusion(df: DataFrame, rules: list[str], target: str, label: str = "category") -> dict:
    """Confusion counts and FP rate of a rule set, plus, per rule, whether
    it occurs in some false-positive row (one aggregation)."""
    labelled = df.where(F.col(label).isNotNull())
    hit = rule_hits(F.col("clean_text"), F.col("product_text"), rules)
    pos = F.col(label) == target
    squeezed = F.replace(F.col("clean_text"), F.lit(" "), F.lit(""))
    fp_row = hit & ~pos
    aggs = [
        F.count_if(hit & pos).alias("tp"), F.count_if(~hit & pos).alias("fn"),
        F.count_if(fp_row).alias("fp"), F.count_if(~hit & ~pos).alias("tn"),
    ]
    aggs += [F.max(fp_row & squeezed.contains(r)).alias(f"r{i}") for i, r in enumerate(rules)]
    row = collect_bounded(labelled.agg(*aggs), 1, "confusion")[0]
    fp, tn = row["fp"], row["tn"]
    return {
        "tp": row["tp"], "fn": row["fn"], "fp": fp, "tn": tn,
        "fp_rate": fp / (fp + tn) if fp + tn else None,
        "fp_rules": [r for i, r in enumerate(rules) if row[f"r{i}"]],
    }


def confusion_table(df: DataFrame, rules: list[str], target: str, label: str = "category") -> DataFrame:
    hit = rule_hits(F.col("clean_text"), F.col("product_text"), rules)
    pos = F.col(label) == target
    return (
        df.where(F.col(label).isNotNull())
        .agg(
            F.count_if(hit & pos).alias("tp"), F.count_if(~hit & pos).alias("fn"),
            F.count_if(hit & ~pos).alias("fp"), F.count_if(~hit & ~pos).alias("tn"),
        )
        .withColumn("fp_rate", F.try_divide(F.col("fp").cast("double"), F.col("fp") + F.col("tn")))
    )


@dataclass
class RuleFit:
    rules: list[str]
    size: int
    passes: int
    fp_rate: float | None


def rule_fit(
    df: DataFrame, target: str = "tax", n: int = 5, start_size: int = 3,
    band: tuple[float, float] = (0.0, 0.1), min_size: int = 1, max_size: int = 30,
    max_passes: int = 30, label: str = "category",
) -> RuleFit:
    """Learn up to ``n`` substring rules for ``target``.

    Each pass adds the most frequent chunks of the current size to the
    surviving rules (cut to n) and measures the false-positive rate.  In
    the closed band: stop.  Above: drop rules seen in false positives and
    grow the chunk size.  Below: shrink it.  A size outside the limits or
    the pass limit stops with the last rules."""
    data = cut_lineage(df.select("clean_text", "product_text", label))
    rules: list[str] = []
    size, passes, rate = start_size, 0, None
    while passes < max_passes:
        passes += 1
        mined = [r["chunk"] for r in collect_bounded(top_chunks(data, "clean_text", label, target, size, n), n, "chunks")]
        rules = (rules + [c for c in mined if c not in rules])[:n]
        stats = confusion(data, rules, target, label)
        rate = stats["fp_rate"]
        if rate is None or band[0] <= rate <= band[1]:
            break
        nxt = size + 1 if rate > band[1] else size - 1
        if nxt < min_size or nxt > max_size or passes == max_passes:
            break
        if rate > band[1]:
            rules = [r for r in rules if r not in set(stats["fp_rules"])]
        size = nxt
    return RuleFit(rules, size, passes, rate)


def head_tail(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """First and last ``n`` rows in the given order, numbered from 1 in
    that order within each end."""
    asc_order = [F.col(c).asc() for c in order]
    desc_order = [F.col(c).desc() for c in order]
    head = df.orderBy(*asc_order).limit(n).withColumn("end", F.lit("head"))
    tail = df.orderBy(*desc_order).limit(n).withColumn("end", F.lit("tail"))
    both = head.unionByName(tail)
    w = Window.partitionBy("end").orderBy(*asc_order)
    return both.withColumn("pos", F.row_number().over(w).cast("int"))


def merge_predictions(rule_pred: DataFrame, other_pred: DataFrame, key: str = "id") -> DataFrame:
    """One list of both models' predictions ``(key, source, predicted, seq)``.

    Duplicates stay; ``seq`` numbers rows from 1 by key, then the other
    model before the rule model, then predicted value.  The order is
    global, so it is computed by the bucketed ordering helper rather than
    one unpartitioned window."""
    both = other_pred.select(key, F.lit("other").alias("source"), "predicted").unionByName(
        rule_pred.select(key, F.lit("rule").alias("source"), "predicted")
    )
    ranked = ordered_positions(both, [asc(key), asc("source"), asc("predicted")], pos_col="seq")
    return ranked.select(key, "source", "predicted", "seq")
