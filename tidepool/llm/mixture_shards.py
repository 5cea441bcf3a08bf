"""Deal rows into shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are put into a
seeded random order, row ``r`` of ``n`` gets the fractional rank
``(r - 1/2) / n``, and all rows sorted by that fraction are cut into runs of
equal length.  Every run then holds each source in its overall proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import stage

# Each order is computed inside this many hash or fraction ranges, so a source
# with most of the rows is ranked by many tasks.
RANGE_BITS = 10


def _with_offsets(counts: DataFrame, by: list[str], cell: str) -> DataFrame:
    """Rows before each cell, and rows in all cells, within ``by``."""
    whole = Window.partitionBy(*by)
    before = whole.orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *by,
        cell,
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
        F.sum("count").over(whole).alias("_total"),
    )


def interleave(
    rows: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 17
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0,
    without gaps, inside the shard).

    Shard sizes differ by one row at most.  A null ``stratum`` is a source of
    its own; repeated and null keys are ordinary rows.  Columns of ``rows``
    named ``shard`` or ``slot`` are replaced.  An empty input gives an empty
    result.  ``rows`` is written once in between, so pass the columns needed,
    not long texts."""
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    dealt = F.xxhash64(F.lit(seed), F.col(key), *[F.col(c) for c in columns if c != key])
    keyed = stage(
        rows.select(
            *columns,
            F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("_stratum"),
            dealt.alias("_dealt"),
        ).withColumn("_cell", F.shiftrightunsigned("_dealt", 64 - RANGE_BITS)),
        "shard-rows",
    )
    counts = keyed.groupBy("_stratum", "_cell").count()
    in_cell = Window.partitionBy("_stratum", "_cell").orderBy("_dealt", key)
    ranked = (
        keyed.join(_with_offsets(counts, ["_stratum"], "_cell"), ["_stratum", "_cell"])
        .withColumn("_rank", F.col("_before") + F.row_number().over(in_cell))
        .withColumn("_fraction", (F.col("_rank") - 0.5) / F.col("_total"))
        .withColumn("_range", F.floor(F.col("_fraction") * (1 << RANGE_BITS)))
        .select(*columns, "_stratum", "_dealt", "_fraction", "_range")
    )
    ranked = stage(ranked, "shard-ranks")
    # One row for each range: at most 2 ** RANGE_BITS.
    totals = _with_offsets(ranked.groupBy("_range").count().withColumn("_all", F.lit(0)), ["_all"], "_range")
    in_range = Window.partitionBy("_range").orderBy("_fraction", "_stratum", "_dealt", key)
    position = F.col("_before") + F.row_number().over(in_range) - 1
    return (
        ranked.join(totals, "_range")
        .withColumn("_at", position)
        .withColumn("shard", F.expr(f"cast(_at * {shards} div _total as int)"))
        .withColumn("slot", F.expr(f"_at - (shard * _total + {shards - 1}) div {shards}"))
        .select(*columns, "shard", "slot")
    )


def write_shards(rows: DataFrame, path: str, shards: int, **options) -> None:
    """Write ``rows`` with one folder for each shard, in slot order."""
    dealt = interleave(rows, shards, **options)
    dealt.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards of equal row counts."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return interleave(documents, 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
