"""A games table that follows pages which are fetched again and again.

Fetches arrive as a stream, in any order.  The table keeps one row for each
page: its newest fetch and the games listed there, none if that fetch has no
results table.  A newer fetch replaces the whole row, so games that are no
longer listed are gone, and a page without games still outdates fetches that
arrive late.  Which fetch is newest depends on the fetches alone; neither their
order nor their division into batches changes the result.

Rows lie in buckets by page, and each bucket has two slots.  A batch reads only
the buckets of its pages, from the slot that the last finished batch left, and
writes the other slot.  A batch that is run again after a failure therefore
starts from the same rows as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators import web
from tidepool.operators.joins import collect_bounded
from tidepool.session import cut_lineage

# A bucket is written by one task.  The number must stay the same for a table.
BUCKETS = 32
GAME = (
    "struct<row_no: int, season: string, game_date: date, loc_abbr: string, home_team: string, away_team: string, "
    "home_score: bigint, away_score: bigint, overtime: boolean, overtime_count: bigint, winner: string, "
    "margin: bigint, matched: boolean>"
)
TABLE = (
    f"page_id bigint, fetch struct<at: timestamp_ntz, id: bigint>, games array<{GAME}>, batch bigint, "
    "bucket int, slot int"
)


def bucket_of(page: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(page), F.lit(buckets)).cast("int")


def latest_slots(table: DataFrame, before: int | None = None) -> dict[int, int]:
    """Slot of each bucket with its rows after the last batch, or after the
    last one earlier than batch ``before``."""
    batches = table if before is None else table.where(F.col("batch") < before)
    found = batches.groupBy("bucket").agg(F.max_by("slot", "batch").alias("slot"))
    return {r["bucket"]: r["slot"] for r in collect_bounded(found, 100_000, "buckets")}


def in_slots(slots: dict[int, int]) -> Column:
    """Whether a row lies in the slot given for its bucket."""
    chosen = [[bucket for bucket, slot in slots.items() if slot == side] for side in (0, 1)]
    return (F.col("slot") == 0) & F.col("bucket").isin(chosen[0]) | (F.col("slot") == 1) & F.col("bucket").isin(chosen[1])


def merge_fetches(fetches: DataFrame, batch_id: int, venue_map: DataFrame, table_dir: str, buckets: int = BUCKETS) -> None:
    """Bring the table up to date with ``fetches`` (``page_id``, ``fetch_id``,
    ``fetched_at``, ``html``).

    Only pages whose fetch is newer than the one in the table are parsed; of
    equal times the higher ``fetch_id`` is newer.  Rows without a ``page_id``
    belong to no page and are left out."""
    spark = fetches.sparkSession
    fetch = F.struct(F.col("fetched_at").cast("timestamp_ntz").alias("at"), F.col("fetch_id").alias("id"))
    fetches = fetches.where("page_id is not null").select("page_id", fetch.alias("fetch"), "html")
    newest = fetches.groupBy("page_id").agg(F.max("fetch").alias("fetch"))
    newest = cut_lineage(newest.withColumn("bucket", bucket_of(F.col("page_id"), buckets)))
    touched = [r["bucket"] for r in collect_bounded(newest.select("bucket").distinct(), buckets, "buckets")]

    slots: dict[int, int] = {}
    before = spark.createDataFrame([], TABLE)
    if batch_id > 0:
        table = spark.read.schema(TABLE).parquet(table_dir).where(F.col("bucket").isin(touched))
        slots = latest_slots(table, batch_id)
        before = table.where(in_slots(slots))

    known = before.select("page_id", F.col("fetch").alias("known"))
    newer = newest.join(known, "page_id", "left").where("known is null or fetch > known").select("page_id", "fetch")
    newer = cut_lineage(newer)
    games = web.parse_games(fetches.join(newer, ["page_id", "fetch"]).select("page_id", "html"), venue_map)
    # A fetch can be delivered twice in one batch.
    games = games.dropDuplicates(["page_id", "row_no"])
    listed = games.groupBy("page_id").agg(F.collect_list(F.struct(*web.GAME_COLUMNS[1:])).alias("games"))
    changed = newer.join(listed, "page_id", "left")
    kept = before.join(newer, "page_id", "left_anti").select("page_id", "fetch", "games")

    used_before = F.col("bucket").isin([bucket for bucket, slot in slots.items() if slot == 0])
    rows = kept.unionByName(changed).withColumn("batch", F.lit(batch_id).cast("bigint"))
    rows = rows.withColumn("bucket", bucket_of(F.col("page_id"), buckets)).withColumn("slot", used_before.cast("int"))
    (
        rows.repartition(min(buckets, max(1, len(touched))), "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "slot")
        .parquet(table_dir)
    )


def follow_fetches(
    fetches: DataFrame, venue_map: DataFrame, table_dir: str, checkpoint_dir: str, buckets: int = BUCKETS
) -> StreamingQuery:
    """Start a stream that keeps the table current with ``fetches``, takes what
    is there now, and stops.  The next call goes on where it left off."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_fetches(batch, batch_id, venue_map, table_dir, buckets)

    return (
        fetches.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_games(spark: SparkSession, table_dir: str) -> DataFrame:
    """``page_id``, ``row_no``, ``fetch_id`` and the columns of a game, for
    each game that the newest fetch of a page lists."""
    table = spark.read.schema(TABLE).parquet(table_dir)
    pages = table.where(in_slots(latest_slots(table)))
    games = pages.select("page_id", F.col("fetch.id").alias("fetch_id"), F.inline("games"))
    return games.select("page_id", "row_no", "fetch_id", *web.GAME_COLUMNS[2:])
