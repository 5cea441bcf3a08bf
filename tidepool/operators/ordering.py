"""Global order over a distributed table.

Ranks, running totals and dense codes need one order over all rows.  A
window without ``partitionBy`` does that in a single task, which does not
survive a large input.  :func:`ordered_positions` instead

1. range-partitions the rows by the sort key and sorts each partition,
2. totals each partition (count and sum; one row per partition), and
3. adds the totals of all earlier partitions to each row's place in its own.

The sorted rows are checkpointed, so both passes see the same order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import cut_lineage

# ``monotonically_increasing_id`` holds the row's place in its partition in
# the low 33 bits and the partition above them.
PLACE_BITS = 33


@dataclass(frozen=True)
class Key:
    """One sort column."""

    name: str
    ascending: bool = True


def asc(name: str) -> Key:
    return Key(name, True)


def desc(name: str) -> Key:
    return Key(name, False)


def ordered_positions(
    df: DataFrame,
    keys: list[Key],
    pos_col: str = "pos",
    value_col: str | None = None,
    cum_col: str = "cum",
    stop_at: float | None = None,
    unique: bool = False,
) -> DataFrame:
    """Add a 1-based global position (and a running total of ``value_col``).

    ``stop_at`` lets a caller that only needs rows whose preceding total
    stays below a bound skip whole partitions past it (only used when all
    values are non-negative, so the running total never decreases).
    Running totals of decimal values are exact and independent of
    partitioning.

    ``unique`` declares that no two rows share the whole key.  Other inputs
    are checkpointed first and get a tie-break id, so that even a group of
    equal keys with a third of the rows spans several partitions."""
    order = [F.col(k.name).asc_nulls_first() if k.ascending else F.col(k.name).desc_nulls_first() for k in keys]
    base = df
    if not unique:
        base = cut_lineage(df).withColumn("_tie", F.monotonically_increasing_id())
        order.append(F.col("_tie").asc())
    placed = cut_lineage(
        base.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_place", PLACE_BITS))

    value = F.col(value_col) if value_col else F.lit(0)
    totals = placed.groupBy("_part").agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"), F.min(value).alias("_low"))
    # One row per partition: small enough for one task and for a broadcast.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_sum").over(earlier).alias("_sum_before"),
        F.min("_low").over(Window.partitionBy()).alias("_lowest"),
    )
    if stop_at is not None and value_col:
        offsets = offsets.where(F.col("_sum_before").isNull() | (F.col("_sum_before") < stop_at) | (F.col("_lowest") < 0))
    out = placed.join(F.broadcast(offsets), "_part")
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    out = out.withColumn(pos_col, (F.col("_rows_before") + place + 1).cast("bigint"))
    if value_col:
        run = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        inside = F.sum(value).over(run)
        out = out.withColumn(cum_col, F.coalesce(F.col("_sum_before") + inside, inside, F.col("_sum_before")))
    added = [pos_col, cum_col] if value_col else [pos_col]
    return out.select(*df.columns, *added)


def dense_codes(
    df: DataFrame, value_col: str, code_col: str = "code", start: int = 0
) -> DataFrame:
    """Consecutive integer codes for the distinct values of ``value_col``
    in ascending (binary string) order, starting at ``start``."""
    distinct = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    ranked = ordered_positions(distinct, [asc(value_col)], pos_col="_p", unique=True)
    return ranked.select(value_col, (F.col("_p") - 1 + F.lit(start)).cast("bigint").alias(code_col))
