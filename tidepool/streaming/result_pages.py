"""Incremental scrapes of stored pages with Structured Streaming.

Pages arrive as Parquet files.  The stream's checkpoint records which files
were taken, so a restarted job goes on after the last finished batch.  Each
batch is merged into a games table that follows the newest fetch of every page
(``page_games``).  No watermark is used: pages that arrive late still count.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import web
from tidepool.operators.matches import venue_map
from tidepool.session import output_dir
from tidepool.sources.tables import SCHEMAS, read_table, table_path
from tidepool.streaming.page_games import follow_fetches, read_games


def games_of_stream(fetches: DataFrame, venues: DataFrame, state_dir: str) -> DataFrame:
    """Take all new rows of the stream ``fetches``, going on from the
    checkpoint in ``state_dir``, and return the current games."""
    table_dir, checkpoint = (f"{state_dir.rstrip('/')}/{x}" for x in ("games", "checkpoint"))
    query = follow_fetches(fetches, venue_map(venues), table_dir, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_games(fetches.sparkSession, table_dir)


def run_incremental(spark: SparkSession, source: str, venues: DataFrame, state_dir: str) -> DataFrame:
    """Consume every new page file of ``source`` (a folder or a pattern) and
    return the current games table."""
    pages = spark.readStream.schema(SCHEMAS["result_pages"]).parquet(source)
    # These pages carry no number of their fetch; their content decides ties.
    games = games_of_stream(pages.withColumn("fetch_id", F.xxhash64("html")), venues, state_dir)
    return games.select(*web.GAME_COLUMNS)


def table_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Where a stream over a stored table reads, and where it keeps its state.

    The state is named after the table and its oldest file: a run resumes if
    files were added, and starts anew if the table was written anew."""
    path = table_path(tables_dir, name)
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_size")
    oldest = spark.read.parquet(path).agg(F.min(file).alias("file")).select(F.to_json("file")).first()[0]
    tag = hashlib.md5(f"{path}:{oldest}".encode()).hexdigest()[:12]
    # A stream takes folders and patterns; this pattern fits only the path itself.
    return f"{path[:-1]}[{path[-1]}]", output_dir(spark, f"{name}_games/{tag}")


def result_pages_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming version of the scrape over the stored result pages, held in
    one file or a folder of part files."""
    source, state = table_source(spark, tables_dir, "result_pages")
    return run_incremental(spark, source, read_table(spark, tables_dir, "venues", with_order=True), state)


def games_from_page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games that the newest fetch of every page lists, from a log of fetches
    read as a stream."""
    source, state = table_source(spark, tables_dir, "page_fetches")
    fetches = spark.readStream.schema(SCHEMAS["page_fetches"]).parquet(source)
    return games_of_stream(fetches, read_table(spark, tables_dir, "venues", with_order=True), state)
