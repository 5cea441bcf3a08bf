from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators.matches import venue_map
from tidepool.sources.tables import read_table
from tidepool.streaming import page_games
from tidepool.streaming import result_pages as S

FETCH = "fetch_id long, page_id long, fetched_at timestamp_ntz, html string"


def page(*scores):
    """A results page made up for the test, with one game for each score."""
    rows = "".join(
        f"<tr><td>1999-00 season:</td><td>Fri Oct 1 1999</td><td>at ALP</td><td>Alpha {x}, Beta 90</td></tr>" for x in scores
    )
    return f'<table cellpadding="5" cellspacing="0"><tr><th>Season</th></tr>{rows}</table>'


@pytest.fixture(scope="module")
def venues(spark):
    rows = [("Alpha", "ALP", "Alpha Club", 1990, 2010, "f", 0)]
    schema = "name string, abbrev string, full_name string, startdate int, enddate int, _file string, _row long"
    return venue_map(spark.createDataFrame(rows, schema))


def listed(spark, table):
    return sorted((r["page_id"], r["fetch_id"], r["home_score"]) for r in page_games.read_games(spark, table).collect())


def test_order_and_batches_do_not_matter(spark, venues, tmp_path):
    day = dt.datetime(2020, 1, 1)
    fetches = [
        (1, 1, day, page(100, 101)),
        (2, 1, day + dt.timedelta(2), page(102)),  # one game fewer, one put right
        (3, 2, day, page(110)),
        (4, 2, day + dt.timedelta(1), "<p>moved</p>"),  # no results table any more
        (5, 3, day, page(120)),
        (6, 3, day, page(121)),  # at the same time: the higher fetch_id counts
        (7, 4, day, page()),
        (8, 5, day, page(130, 131)),
    ]
    want = [(1, 2, 102), (3, 6, 121), (5, 8, 130), (5, 8, 131)]
    draw = random.Random(5)
    for i, size in enumerate((3, 11)):
        rows = [*fetches, *draw.sample(fetches, 3)]
        draw.shuffle(rows)
        table = str(tmp_path / f"t{i}")
        for batch, at in enumerate(range(0, len(rows), size)):
            chosen = spark.createDataFrame(rows[at : at + size], FETCH)
            page_games.merge_fetches(chosen, batch, venues, table, buckets=2)
        assert listed(spark, table) == want


def test_a_batch_that_is_run_again_starts_from_the_batch_before(spark, venues, tmp_path):
    table, day = str(tmp_path / "t"), dt.datetime(2020, 1, 1)

    def merge(batch, *rows):
        page_games.merge_fetches(spark.createDataFrame(list(rows), FETCH), batch, venues, table, buckets=1)

    merge(0, (1, 1, day, page(100)), (2, 2, day, page(110)))
    # The batch fails after it has written a part of its pages only.
    merge(1, (3, 1, day + dt.timedelta(1), page(101)))
    merge(1, (3, 1, day + dt.timedelta(1), page(101)), (4, 3, day, page(120)))
    assert listed(spark, table) == [(1, 3, 101), (2, 2, 110), (3, 4, 120)]
    merge(2, (5, 2, day - dt.timedelta(1), page(111)))
    assert listed(spark, table) == [(1, 3, 101), (2, 2, 110), (3, 4, 120)]


def test_a_batch_writes_only_buckets_of_its_pages(spark, venues, tmp_path):
    table, day = str(tmp_path / "t"), dt.datetime(2020, 1, 1)
    first = spark.createDataFrame([(i, i, day, page(i)) for i in range(40)], FETCH)
    page_games.merge_fetches(first, 0, venues, table, buckets=8)
    before = {x: x.stat().st_mtime_ns for x in (tmp_path / "t").glob("bucket=*/slot=*/*.parquet")}
    page_games.merge_fetches(spark.createDataFrame([(99, 7, day, page(1))], FETCH), 1, venues, table, buckets=8)
    after = {x: x.stat().st_mtime_ns for x in (tmp_path / "t").glob("bucket=*/slot=*/*.parquet")}
    assert before.items() <= after.items() and len({x.parent for x in after.keys() - before.keys()}) == 1
    assert len(listed(spark, table)) == 40


def test_an_added_file_resumes_the_stream(spark, data_root, tmp_path):
    tables = str(data_root / "odd")
    read_table(spark, tables, "venues").toPandas().to_parquet(tmp_path / "venues.parquet")
    fetches = read_table(spark, tables, "page_fetches")
    folder = str(tmp_path / "page_fetches.parquet")
    states = []
    for part in (0, 1):
        fetches.where(F.col("fetch_id") % 2 == part).coalesce(1).write.mode("append").parquet(folder)
        got = S.games_from_page_fetches(spark, str(tmp_path))
        states.append(S.table_source(spark, str(tmp_path), "page_fetches")[1])
    assert states[0] == states[1]
    want = S.games_from_page_fetches(spark, tables).select(*got.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
