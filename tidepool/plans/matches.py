"""Game-record jobs: read the stored game log and venue list, summarise.

Each job takes ``(spark, tables_dir)``.  The ``*_SQL`` constants state the
same results in plain SQL over the tables (as views named after them);
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import matches as m
from tidepool.session import output_dir
from tidepool.sources import files
from tidepool.sources.tables import SCHEMAS, read_table


def _games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.load_games(read_table(spark, tables_dir, "game_log"))


def load_game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game log with winner, margin and calendar parts."""
    return _games(spark, tables_dir)


# A view of the game log with winner, margin and calendar parts, shared by
# the SQL statements below.
GAMES_CTE = r"""
games AS (
  SELECT game_id, season, game_date,
         CAST(year(game_date) AS INTEGER) AS year,
         CAST(month(game_date) AS INTEGER) AS month,
         CAST(day(game_date) AS INTEGER) AS day,
         dayname(game_date) AS dayofweek,
         regexp_replace(loc_abbr, '^\s+|\s+$', '', 'g') AS loc_abbr,
         home_team, away_team, home_score, away_score, overtime, overtime_count,
         CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL
              WHEN home_score > away_score THEN 'home'
              WHEN home_score < away_score THEN 'away' ELSE 'tie' END AS winner,
         CAST(abs(home_score - away_score) AS BIGINT) AS margin
  FROM game_log)
"""

LOAD_GAME_LOG_SQL = "WITH " + GAMES_CTE + " SELECT * FROM games"


def distinct_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games stored under several ids merged into one row each.  Writes the
    games, and those whose records disagree as ``conflicting_games``; returns
    the written games."""
    path = output_dir(spark, "distinct_games")
    m.distinct_games(_games(spark, tables_dir)).write.mode("overwrite").parquet(path)
    games = spark.read.parquet(path)
    games.where("conflict").write.mode("overwrite").parquet(output_dir(spark, "conflicting_games"))
    return games


DISTINCT_GAMES_SQL = "WITH " + GAMES_CTE + r"""
, ranked AS (
  SELECT *, home_score IS NOT NULL AND away_score IS NOT NULL AS scored FROM games),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY game_date, home_team, away_team ORDER BY scored DESC, game_id) AS place,
         count(*) OVER (PARTITION BY game_date, home_team, away_team) AS n_records
  FROM ranked),
versions AS (
  SELECT game_date, home_team, away_team, count(DISTINCT (home_score, away_score)) AS n
  FROM ranked WHERE scored GROUP BY ALL)
SELECT g.game_id, g.game_date, g.home_team, g.away_team, g.home_score, g.away_score, g.winner, g.n_records,
       coalesce(v.n > 1, false) AS conflict
FROM numbered g LEFT JOIN versions v USING (game_date, home_team, away_team) WHERE g.place = 1
"""


def venue_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's venue code resolved to the venue's short team name."""
    games = read_table(spark, tables_dir, "game_log")
    vmap = m.venue_map(read_table(spark, tables_dir, "venues", with_order=True))
    return m.lookup_venues(games, vmap).select("game_id", "code", "venue_team", "matched")


# The last row of a venue code in file order wins (row order of the file).
VENUE_MAP_CTE = r"""
vnum AS (SELECT *, row_number() OVER () AS file_row FROM venues),
vmap AS (
  SELECT regexp_replace(abbrev, '^\s+|\s+$', '', 'g') AS code,
         arg_max(regexp_replace(name, '^\s+|\s+$', '', 'g'), file_row) AS venue_team
  FROM vnum GROUP BY 1)
"""

VENUE_LOOKUP_SQL = "WITH " + VENUE_MAP_CTE + r"""
SELECT g.game_id, regexp_replace(g.loc_abbr, '^\s+|\s+$', '', 'g') AS code,
       v.venue_team, v.venue_team IS NOT NULL AS matched
FROM game_log g LEFT JOIN vmap v ON v.code = regexp_replace(g.loc_abbr, '^\s+|\s+$', '', 'g')
"""


def season_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonic mean and median of the winning margin per year."""
    return m.season_margins(_games(spark, tables_dir)).select(
        "year", "n", "harmonic_mean", "median"
    )


SEASON_MARGINS_SQL = "WITH " + GAMES_CTE + r"""
SELECT year, count(margin) AS n,
       CASE WHEN min(margin) = 0 THEN 0.0 ELSE count(margin) / sum(1.0 / margin) END AS harmonic_mean,
       quantile_cont(margin, 0.5)::DOUBLE AS median
FROM games WHERE margin IS NOT NULL GROUP BY year
"""


def home_advantage_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away win counts and shares per year."""
    return m.home_advantage(_games(spark, tables_dir))


HOME_ADVANTAGE_BY_SEASON_SQL = "WITH " + GAMES_CTE + r"""
, agg AS (
  SELECT year, count(*) AS games, count(*) FILTER (WHERE winner = 'home') AS home_wins,
         count(*) FILTER (WHERE winner = 'away') AS away_wins
  FROM games WHERE winner IS NOT NULL GROUP BY year)
SELECT year, games, home_wins, away_wins, home_wins / games AS home_share,
       away_wins / games AS away_share, round(100 * home_wins / games, 2) AS home_pct,
       round(100 * away_wins / games, 2) AS away_pct
FROM agg
"""


def home_record_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home record of every team, ranked by win share."""
    return m.home_record(_games(spark, tables_dir))


HOME_RECORD_CTE = r"""
rec AS (
  SELECT home_team, list_sort(list_distinct(list(year))) AS years,
         count(*) FILTER (WHERE winner = 'home') AS wins,
         count(*) FILTER (WHERE winner = 'away') AS losses, count(*) AS games
  FROM games WHERE winner IS NOT NULL GROUP BY home_team),
rec2 AS (
  SELECT home_team, years, CAST(len(years) AS INTEGER) AS n_years, wins, losses, games,
         wins / games AS win_share, losses / games AS loss_share,
         wins / games / len(years) AS win_share_adj, losses / games / len(years) AS loss_share_adj
  FROM rec)
"""

HOME_RECORD_BY_TEAM_SQL = "WITH " + GAMES_CTE + "," + HOME_RECORD_CTE + r"""
SELECT *, CAST(row_number() OVER (ORDER BY win_share DESC, home_team) - 1 AS INTEGER) AS rank
FROM rec2
"""


def home_record_extremes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten best and worst home records, raw and adjusted."""
    return m.record_extremes(m.home_record(_games(spark, tables_dir)), k)


HOME_RECORD_EXTREMES_SQL = "WITH " + GAMES_CTE + "," + HOME_RECORD_CTE + r"""
, lists AS (
  SELECT 'top_raw' AS list, home_team, win_share AS value,
         row_number() OVER (ORDER BY win_share DESC, home_team) AS position FROM rec2
  UNION ALL
  SELECT 'bottom_raw', home_team, win_share,
         row_number() OVER (ORDER BY win_share, home_team) FROM rec2
  UNION ALL
  SELECT 'top_adjusted', home_team, win_share_adj,
         row_number() OVER (ORDER BY win_share_adj DESC, home_team) FROM rec2
  UNION ALL
  SELECT 'bottom_adjusted', home_team, win_share_adj,
         row_number() OVER (ORDER BY win_share_adj, home_team) FROM rec2)
SELECT list, CAST(position AS INTEGER) AS position, home_team, value
FROM lists WHERE position <= 10
"""


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins and losses of every team against every opponent it met."""
    return m.head_to_head(_games(spark, tables_dir)).select(
        "team", "opponent", "games", "wins", "losses"
    )


SIDES_CTE = r"""
sides AS (
  SELECT home_team AS team, away_team AS opponent, winner = 'home' AS won FROM games WHERE winner IS NOT NULL
  UNION ALL
  SELECT away_team, home_team, winner = 'away' FROM games WHERE winner IS NOT NULL)
"""

HEAD_TO_HEAD_SQL = "WITH " + GAMES_CTE + "," + SIDES_CTE + r"""
SELECT team, opponent, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE NOT won) AS losses
FROM sides GROUP BY team, opponent
"""


def win_rate_matrix(
    spark: SparkSession, tables_dir: str, since: int = 2010, missing_losses: int = 1
) -> DataFrame:
    """Win rate of every team against every team since a year."""
    return m.win_rate_matrix(_games(spark, tables_dir), since, missing_losses)


GRID_CTE = r"""
recent AS (SELECT * FROM games WHERE year >= 2010 AND winner IS NOT NULL),
members AS (SELECT DISTINCT away_team AS team FROM recent),
rsides AS (
  SELECT home_team AS team, away_team AS opponent, winner = 'home' AS won FROM recent
  UNION ALL SELECT away_team, home_team, winner = 'away' FROM recent),
h2h AS (SELECT team, opponent, count(*) FILTER (WHERE won) AS wins,
               count(*) FILTER (WHERE NOT won) AS losses FROM rsides GROUP BY 1, 2),
grid AS (
  SELECT a.team, b.team AS opponent, CAST(coalesce(h.wins, 0) AS BIGINT) AS wins,
         CAST(CASE WHEN coalesce(h.losses, 0) = 0 THEN 1 ELSE h.losses END AS BIGINT) AS losses
  FROM members a CROSS JOIN members b
  LEFT JOIN h2h h ON h.team = a.team AND h.opponent = b.team)
"""

WIN_RATE_MATRIX_SQL = "WITH " + GAMES_CTE + "," + GRID_CTE + r"""
SELECT team, opponent, wins, losses,
       CASE WHEN wins + losses = 0 THEN NULL ELSE round(wins / (wins + losses), 4) END AS rate
FROM grid
"""


def net_rate_matrix(
    spark: SparkSession, tables_dir: str, since: int = 2010, missing_losses: int = 1
) -> DataFrame:
    """Net win rate of every team against every team since a year."""
    return m.net_rate_matrix(_games(spark, tables_dir), since, missing_losses)


NET_RATE_MATRIX_SQL = "WITH " + GAMES_CTE + "," + GRID_CTE + r"""
SELECT team, opponent,
       CASE WHEN wins + losses = 0 THEN NULL ELSE round((wins - losses) / (wins + losses), 4) END AS net,
       CASE WHEN wins + losses = 0 THEN NULL ELSE round((wins - losses) / (wins + losses), 4) > 0 END AS ahead
FROM grid
"""


def team_list_since(spark: SparkSession, tables_dir: str, since: int = 2010) -> DataFrame:
    """Distinct teams that played away since a year."""
    return m.teams_since(read_table(spark, tables_dir, "game_log"), since)


TEAM_LIST_SINCE_SQL = r"""
SELECT DISTINCT away_team AS team FROM game_log WHERE year(game_date) >= 2010
"""


def score_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap counts of the home-score against away-score scatter."""
    return m.score_density(read_table(spark, tables_dir, "game_log"))


SCORE_DENSITY_SQL = r"""
SELECT home_score, away_score, count(*) AS n, avg(abs(home_score - away_score)) AS mean_margin
FROM game_log WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY 1, 2
"""


def venue_history_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's venue team for its season, using the venue list's start
    and end years (the row that started last wins overlaps)."""
    years = m.venue_years(read_table(spark, tables_dir, "venues", with_order=True))
    return m.lookup_venue_by_season(read_table(spark, tables_dir, "game_log"), years)


VENUE_HISTORY_LOOKUP_SQL = r"""
WITH vnum AS (SELECT *, row_number() OVER () AS file_row FROM venues),
vy AS (
  SELECT regexp_replace(abbrev, '^\s+|\s+$', '', 'g') AS code, unnest(range(startdate, greatest(startdate, enddate) + 1)) AS year,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS venue_team, regexp_replace(full_name, '^\s+|\s+$', '', 'g') AS full_name,
         startdate, file_row
  FROM vnum),
best AS (
  SELECT code, year, arg_max(venue_team, startdate * 1000000 + file_row) AS venue_team,
         arg_max(full_name, startdate * 1000000 + file_row) AS full_name
  FROM vy GROUP BY code, year),
g AS (SELECT game_id, regexp_replace(loc_abbr, '^\s+|\s+$', '', 'g') AS code,
             TRY_CAST(regexp_extract(season, '^\s*(\d{4})', 1) AS INTEGER) AS season_year FROM game_log)
SELECT g.game_id, g.code, g.season_year, b.venue_team, b.full_name, b.venue_team IS NOT NULL AS matched
FROM g LEFT JOIN best b ON b.code = g.code AND b.year = g.season_year
"""


def overtime_share_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of games that went to overtime, and mean overtime periods of
    those games, per season."""
    return m.overtime_by_season(read_table(spark, tables_dir, "game_log"))


OVERTIME_SHARE_BY_SEASON_SQL = r"""
SELECT season, count(*) AS games, count(*) FILTER (WHERE coalesce(overtime, false)) AS overtime_games,
       count(*) FILTER (WHERE coalesce(overtime, false)) / count(*) AS overtime_share,
       avg(CASE WHEN coalesce(overtime, false) THEN overtime_count END) AS mean_overtimes
FROM game_log GROUP BY season
"""


def game_log_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the game log as CSV with a header row (replacing earlier
    output) and read it back with its declared schema and key."""
    path = files.write_table(read_table(spark, tables_dir, "game_log"), output_dir(spark, "game_log_csv"))
    return files.read_csv_table(spark, path, SCHEMAS["game_log"], key="game_id")


GAME_LOG_CSV_ROUNDTRIP_SQL = "SELECT * FROM game_log"
