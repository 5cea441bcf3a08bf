"""Game records: winner and margin, venue lookup, season and team records,
head-to-head counts and rate matrices.

Every summary is one aggregation with map-side partial aggregation, so a
home team or season holding a large share of the games costs no more than
its partial counts.  Lookups are broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import ustrip
from tidepool.operators.joins import collect_bounded
from tidepool.operators.ordering import asc, desc, ordered_positions

# Most teams a rate matrix is built for (the grid has this many squared rows).
MAX_MEMBERS = 2_000

GAME_COLUMNS = [
    "game_id", "season", "game_date", "year", "month", "day", "dayofweek",
    "loc_abbr", "home_team", "away_team", "home_score", "away_score",
    "overtime", "overtime_count", "winner", "margin",
]


def winner_and_margin(home_score: str = "home_score", away_score: str = "away_score"):
    """``winner`` ('home', 'away', 'tie', or null without both scores) and
    the absolute ``margin``."""
    h, a = F.col(home_score), F.col(away_score)
    winner = (
        F.when(h.isNull() | a.isNull(), F.lit(None).cast("string"))
        .when(h > a, "home")
        .when(h < a, "away")
        .otherwise("tie")
    )
    return winner, F.abs(h - a).cast("bigint")


def load_games(game_log: DataFrame) -> DataFrame:
    """Game rows with calendar parts, stripped venue code, winner, margin."""
    winner, margin = winner_and_margin()
    d = F.col("game_date")
    return game_log.select(
        "game_id", "season", "game_date",
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.date_format(d, "EEEE").alias("dayofweek"),
        ustrip("loc_abbr").alias("loc_abbr"),
        "home_team", "away_team", "home_score", "away_score",
        "overtime", "overtime_count",
        winner.alias("winner"), margin.alias("margin"),
    )


def distinct_games(games: DataFrame) -> DataFrame:
    """One row per date and pair of teams, for games stored more than once.

    The record with the lowest id counts, one with both scores before others.
    ``conflict`` tells that records with both scores disagree."""
    scored = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    scores = F.when(scored, F.struct("home_score", "away_score"))
    best = F.min(F.struct((~scored).alias("unscored"), "game_id", "home_score", "away_score", "winner"))
    return (
        games.groupBy("game_date", "home_team", "away_team")
        .agg(
            best.alias("best"),
            F.count(F.lit(1)).alias("n_records"),
            F.coalesce(F.min(scores) != F.max(scores), F.lit(False)).alias("conflict"),
        )
        .select(
            "best.game_id", "game_date", "home_team", "away_team",
            "best.home_score", "best.away_score", "best.winner", "n_records", "conflict",
        )
    )


def venue_map(venues: DataFrame) -> DataFrame:
    """Venue code -> short team name; the last row of a code in file order
    wins.  ``venues`` must carry ``_file`` and ``_row``."""
    return (
        venues.select(
            ustrip("abbrev").alias("code"),
            ustrip("name").alias("venue_team"),
            F.struct("_file", "_row").alias("_order"),
        )
        .groupBy("code")
        .agg(F.max_by("venue_team", "_order").alias("venue_team"))
    )


def lookup_venues(games: DataFrame, vmap: DataFrame, code_col: str = "loc_abbr") -> DataFrame:
    """Add ``code``, ``venue_team`` (null when unknown) and ``matched``."""
    coded = games.withColumn("code", ustrip(code_col))
    return (
        coded.join(vmap, "code", "left")
        .withColumn("matched", F.col("venue_team").isNotNull())
    )


def season_margins(games: DataFrame) -> DataFrame:
    """Harmonic mean and median of the margin per calendar year.

    One zero margin makes the harmonic mean 0."""
    m = F.col("margin")
    return (
        games.where(m.isNotNull())
        .groupBy("year")
        .agg(
            F.count(m).alias("n"),
            F.when(F.min(m) == 0, F.lit(0.0))
            .otherwise(F.count(m) / F.sum(F.try_divide(F.lit(1.0), m)))
            .alias("harmonic_mean"),
            F.percentile(m, 0.5).cast("double").alias("median"),
        )
    )


def home_advantage(games: DataFrame) -> DataFrame:
    """Home and away win counts and shares per year; ties count in games."""
    w = F.col("winner")
    agg = (
        games.where(w.isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(w == "home").alias("home_wins"),
            F.count_if(w == "away").alias("away_wins"),
        )
    )
    return agg.select(
        "year", "games", "home_wins", "away_wins",
        (F.col("home_wins") / F.col("games")).alias("home_share"),
        (F.col("away_wins") / F.col("games")).alias("away_share"),
        F.round(100 * F.col("home_wins") / F.col("games"), 2).alias("home_pct"),
        F.round(100 * F.col("away_wins") / F.col("games"), 2).alias("away_pct"),
    )


def home_record(games: DataFrame) -> DataFrame:
    """Home record per team with shares adjusted by years played, ranked
    from 0 by win share (ties by team)."""
    w = F.col("winner")
    agg = (
        games.where(w.isNotNull())
        .groupBy("home_team")
        .agg(
            F.sort_array(F.collect_set("year")).alias("years"),
            F.count_if(w == "home").alias("wins"),
            F.count_if(w == "away").alias("losses"),
            F.count(F.lit(1)).alias("games"),
        )
        .withColumn("n_years", F.size("years").cast("int"))
        .withColumn("win_share", F.col("wins") / F.col("games"))
        .withColumn("loss_share", F.col("losses") / F.col("games"))
        .withColumn("win_share_adj", F.col("win_share") / F.col("n_years"))
        .withColumn("loss_share_adj", F.col("loss_share") / F.col("n_years"))
    )
    ranked = ordered_positions(agg, [desc("win_share"), asc("home_team")], pos_col="_pos", unique=True)
    return ranked.select(
        "home_team", "years", "n_years", "wins", "losses", "games", "win_share",
        "loss_share", "win_share_adj", "loss_share_adj",
        (F.col("_pos") - 1).cast("int").alias("rank"),
    )


def record_extremes(record: DataFrame, k: int = 10) -> DataFrame:
    """Top and bottom ``k`` teams by raw and by year-adjusted win share."""
    lists = F.array(
        F.struct(F.lit("top_raw").alias("list"), F.col("win_share").alias("value")),
        F.struct(F.lit("bottom_raw").alias("list"), F.col("win_share").alias("value")),
        F.struct(F.lit("top_adjusted").alias("list"), F.col("win_share_adj").alias("value")),
        F.struct(F.lit("bottom_adjusted").alias("list"), F.col("win_share_adj").alias("value")),
    )
    long = record.select("home_team", F.inline(lists))
    order = F.when(F.col("list").startswith("top"), -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("list").orderBy(order, F.col("home_team"))
    return (
        long.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("list", "position", "home_team", "value")
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Wins and losses of each team against each opponent it met; every
    game counts once for each side, ties as losses for both."""
    sides = F.array(
        F.struct(
            F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
            (F.col("winner") == "home").alias("won"),
        ),
        F.struct(
            F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
            (F.col("winner") == "away").alias("won"),
        ),
    )
    return (
        games.where(F.col("winner").isNotNull())
        .select(F.inline(sides))
        .groupBy("team", "opponent")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
        .withColumn("losses", F.col("games") - F.col("wins"))
    )


def pair_grid(games: DataFrame, since: int = 2010, missing_losses: int = 1) -> DataFrame:
    """Wins and losses of every member against every member since a year.

    Members are the distinct away teams of the games.  The grid is the
    full member matrix by definition (pairs that never met get 0 wins);
    a zero loss count becomes ``missing_losses``."""
    recent = games.where((F.col("year") >= since) & F.col("winner").isNotNull())
    members = recent.select(F.col("away_team").alias("team")).distinct()
    # The grid is every member against every member; the member list is a
    # league's teams, collected under a size check and expanded per team.
    names = [r["team"] for r in collect_bounded(members.orderBy("team"), MAX_MEMBERS, "grid members")]
    everyone = F.array(*[F.lit(t) for t in names]) if names else F.array().cast("array<string>")
    grid_keys = members.select("team", F.explode(everyone).alias("opponent"))
    counts = head_to_head(recent).select("team", "opponent", "wins", "losses")
    grid = grid_keys.join(counts, ["team", "opponent"], "left")
    losses = F.coalesce(F.col("losses"), F.lit(0))
    return grid.select(
        "team", "opponent",
        F.coalesce(F.col("wins"), F.lit(0)).cast("bigint").alias("wins"),
        F.when(losses == 0, F.lit(missing_losses)).otherwise(losses).cast("bigint").alias("losses"),
    )


def win_rate_matrix(games: DataFrame, since: int = 2010, missing_losses: int = 1) -> DataFrame:
    g = pair_grid(games, since, missing_losses)
    total = F.col("wins") + F.col("losses")
    rate = F.when(total == 0, F.lit(None)).otherwise(F.round(F.col("wins") / total, 4))
    return g.withColumn("rate", rate.cast("double"))


def net_rate_matrix(games: DataFrame, since: int = 2010, missing_losses: int = 1) -> DataFrame:
    g = pair_grid(games, since, missing_losses)
    total = F.col("wins") + F.col("losses")
    net = F.when(total == 0, F.lit(None)).otherwise(
        F.round((F.col("wins") - F.col("losses")) / total, 4)
    ).cast("double")
    return g.select("team", "opponent", net.alias("net"), (net > 0).alias("ahead"))


def teams_since(game_log: DataFrame, since: int = 2010) -> DataFrame:
    """Distinct away teams of games played in or after ``since``."""
    return (
        game_log.where(F.year("game_date") >= since)
        .select(F.col("away_team").alias("team"))
        .distinct()
    )


def score_density(game_log: DataFrame) -> DataFrame:
    """Count and mean margin per distinct (home score, away score) point."""
    h, a = F.col("home_score"), F.col("away_score")
    return (
        game_log.where(h.isNotNull() & a.isNotNull())
        .groupBy("home_score", "away_score")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(h - a)).alias("mean_margin"))
    )


def venue_years(venues: DataFrame) -> DataFrame:
    """``(code, year, venue_team, full_name)``: for each venue code and each
    year inside a row's start and end years, the row that started last
    (later file rows win ties).  The table is small (codes x years), so
    games are resolved by an equi-join on (code, year) without a range join."""
    expanded = venues.select(
        ustrip("abbrev").alias("code"),
        F.explode(F.sequence(F.col("startdate"), F.greatest(F.col("startdate"), F.col("enddate")))).alias("year"),
        ustrip("name").alias("venue_team"),
        ustrip("full_name").alias("full_name"),
        F.struct(F.col("startdate"), F.col("_file"), F.col("_row")).alias("_order"),
    )
    return expanded.groupBy("code", "year").agg(
        F.max_by(F.struct("venue_team", "full_name"), "_order").alias("v")
    ).select("code", "year", "v.venue_team", "v.full_name")


def lookup_venue_by_season(game_log: DataFrame, years: DataFrame) -> DataFrame:
    """Each game's venue resolved for the first year of its season
    (``1995-96`` -> 1995); ``matched`` false when no venue row covers it."""
    season_year = F.regexp_extract(F.col("season"), r"^\s*(\d{4})", 1).try_cast("int")
    games = game_log.select(
        "game_id", ustrip("loc_abbr").alias("code"), season_year.alias("season_year")
    )
    y = years.withColumnRenamed("year", "season_year")
    return games.join(y, ["code", "season_year"], "left").select(
        "game_id", "code", "season_year", "venue_team", "full_name",
        F.col("venue_team").isNotNull().alias("matched"),
    )


def overtime_by_season(game_log: DataFrame) -> DataFrame:
    """Per season: games, games that went to overtime, their share, and the
    mean number of overtime periods of those games."""
    ot = F.coalesce(F.col("overtime"), F.lit(False))
    agg = game_log.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(ot).alias("overtime_games"),
        F.avg(F.when(ot, F.col("overtime_count"))).alias("mean_overtimes"),
    )
    return agg.select(
        "season", "games", "overtime_games", (F.col("overtime_games") / F.col("games")).alias("overtime_share"),
        "mean_overtimes",
    )
