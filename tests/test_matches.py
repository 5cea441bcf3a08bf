from __future__ import annotations

import pytest
from oracle import assert_matches_sql

from tidepool.operators import matches as m
from tidepool.plans import matches as P

CASES = {
    "load_game_log": (P.load_game_log, P.LOAD_GAME_LOG_SQL),
    "distinct_games": (P.distinct_games, P.DISTINCT_GAMES_SQL),
    "venue_lookup": (P.venue_lookup, P.VENUE_LOOKUP_SQL),
    "season_margins": (P.season_margins, P.SEASON_MARGINS_SQL),
    "home_advantage_by_season": (P.home_advantage_by_season, P.HOME_ADVANTAGE_BY_SEASON_SQL),
    "home_record_by_team": (P.home_record_by_team, P.HOME_RECORD_BY_TEAM_SQL),
    "home_record_extremes": (P.home_record_extremes, P.HOME_RECORD_EXTREMES_SQL),
    "head_to_head": (P.head_to_head, P.HEAD_TO_HEAD_SQL),
    "win_rate_matrix": (P.win_rate_matrix, P.WIN_RATE_MATRIX_SQL),
    "net_rate_matrix": (P.net_rate_matrix, P.NET_RATE_MATRIX_SQL),
    "team_list_since": (P.team_list_since, P.TEAM_LIST_SINCE_SQL),
    "score_density": (P.score_density, P.SCORE_DENSITY_SQL),
    "venue_history_lookup": (P.venue_history_lookup, P.VENUE_HISTORY_LOOKUP_SQL),
    "overtime_share_by_season": (P.overtime_share_by_season, P.OVERTIME_SHARE_BY_SEASON_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables = str(data_root / scale)
    assert_matches_sql(job(spark, tables), sql, tables)


def _games(spark, rows):
    schema = "game_id long, year int, home_team string, away_team string, winner string, margin long"
    return spark.createDataFrame(rows, schema)


def test_margins_hand_case(spark):
    rows = [(1, 2000, "A", "B", "home", 1), (2, 2000, "A", "B", "home", 2),
            (3, 2000, "A", "B", "away", 4), (4, 2001, "A", "B", "tie", 0),
            (5, 2001, "A", "B", "home", 2), (6, 2001, "A", "B", None, None)]
    got = {r["year"]: r for r in m.season_margins(_games(spark, rows)).collect()}
    assert got[2000]["harmonic_mean"] == pytest.approx(12 / 7)
    assert got[2000]["median"] == 2
    assert got[2001]["harmonic_mean"] == 0 and got[2001]["median"] == 1
    assert got[2001]["n"] == 2


def test_rates_when_one_team_beat_the_other_twice(spark):
    rows = [(1, 2015, "A", "B", "home", 3), (2, 2015, "B", "A", "away", 5)]
    games = _games(spark, rows)
    rates = {(r["team"], r["opponent"]): r for r in m.win_rate_matrix(games).collect()}
    nets = {(r["team"], r["opponent"]): r for r in m.net_rate_matrix(games).collect()}
    assert len(rates) == 4
    assert rates[("A", "B")]["rate"] == 0.6667 and nets[("A", "B")]["net"] == 0.3333
    assert rates[("A", "A")]["rate"] == 0 and nets[("A", "A")]["net"] == -1
    assert nets[("A", "A")]["ahead"] is False and nets[("A", "B")]["ahead"] is True
    assert rates[("B", "A")]["wins"] == 0 and rates[("B", "A")]["losses"] == 2


def test_rank_is_stable_under_repartition(spark, data_root):
    tables = str(data_root / "sf0.01")
    a = P.home_record_by_team(spark, tables).select("home_team", "rank").collect()
    games = P.load_game_log(spark, tables).repartition(5, "game_id")
    b = m.home_record(games).select("home_team", "rank").collect()
    assert sorted(a) == sorted(b)


def test_venue_years_prefers_latest_start(spark):
    # Made-up venue rows: two franchises share a code with overlapping years.
    venues = spark.createDataFrame(
        [("Old ", "Abc", "Old Town ", 1950, 1960, "f", 0), ("New", "Abc", "New Town", 1958, 1970, "f", 1)],
        "name string, abbrev string, full_name string, startdate int, enddate int, _file string, _row long",
    )
    games = spark.createDataFrame(
        [(1, "1955-56", " Abc"), (2, "1959-60", "Abc"), (3, "1975-76", "Abc"), (4, None, "Abc")],
        "game_id long, season string, loc_abbr string",
    )
    got = {r["game_id"]: (r["venue_team"], r["matched"]) for r in
           m.lookup_venue_by_season(games, m.venue_years(venues)).collect()}
    assert got == {1: ("Old", True), 2: ("New", True), 3: (None, False), 4: (None, False)}


def test_records_with_both_scores_decide_a_game(spark):
    games = spark.createDataFrame(
        [(5, 100, None, None), (7, 100, 98, "home"), (9, 100, 98, "home")], "game_id long, home_score long, away_score long, winner string"
    ).selectExpr("*", "date'2001-02-03' as game_date", "'A' as home_team", "'B' as away_team")
    row = m.distinct_games(games).collect()[0]
    assert (row.game_id, row.home_score, row.away_score, row.winner, row.n_records, row.conflict) == (7, 100, 98, "home", 3, False)
