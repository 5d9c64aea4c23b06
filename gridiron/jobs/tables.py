"""Jobs that build and store one table each, or all of them.

Every job takes a Spark session and the folder holding the raw tables, writes its
table under ``root`` (a fresh folder in the cluster's shared folder by default)
and returns the stored table read back. Audit columns come from ``batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.jobs import sql_text as q
from gridiron.operators.identity import staged_rosters
from gridiron.operators.staging import STAGED_PLAY_SUMMARY, stage_plays, stage_rosters_typed
from gridiron.operators.tables import (
    DATE_COLUMNS,
    GAME_COLUMNS,
    MIN_FOURTH_DOWN_ROWS,
    dates_table,
    field_goals_table,
    fourth_downs_table,
    games_table,
    players_table,
    plays_table,
    team_players_table,
    teams_table,
)
from gridiron.plans.build import BUILD_ORDER, Batch, build_all, require_rows
from gridiron.plans.storage import new_workspace, store
from gridiron.sources.tables import raw_plays, raw_rosters

AUDIT = ["batch_id", "batch_ts"]


def _root(spark: SparkSession, root: str | None) -> str:
    return root or new_workspace(spark, "tables")


def staged_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Staged plays of seasons 2009-2023, not stored (a plan over the raw table)."""
    return stage_plays(raw_plays(spark, folder))


def build_staged_plays(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Type, key and filter every raw play; store all staged columns by game day."""
    stored = store(spark, staged_plays(spark, folder), _root(spark, root), "stg_play_by_play")
    return stored.select(*STAGED_PLAY_SUMMARY)


def build_plays_table(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """The play fact table: staged plays with this run's audit columns."""
    batch = batch or Batch()
    plays = plays_table(staged_plays(spark, folder), batch.batch_id, batch.batch_ts)
    return store(spark, plays, _root(spark, root), "plays").select(*STAGED_PLAY_SUMMARY, *AUDIT)


def build_games_table(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """One row per game, rolled up from staged plays."""
    batch = batch or Batch()
    games = games_table(staged_plays(spark, folder), batch.batch_id, batch.batch_ts)
    return store(spark, games, _root(spark, root), "games").select(*GAME_COLUMNS, *AUDIT)


def _stored_games(spark: SparkSession, folder: str, root: str, batch: Batch) -> DataFrame:
    games = games_table(staged_plays(spark, folder), batch.batch_id, batch.batch_ts)
    return store(spark, games, root, "games")


def build_dates_table(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """The game-day calendar, rebuilt in full from the whole games table."""
    batch, root = batch or Batch(), _root(spark, root)
    games = _stored_games(spark, folder, root, batch)
    dates = store(spark, dates_table(games, batch.batch_id, batch.batch_ts), root, "dates")
    return dates.select(*DATE_COLUMNS, *AUDIT).orderBy("game_date")


def build_teams_table(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """Distinct consolidated home-team codes."""
    batch = batch or Batch()
    teams = teams_table(staged_plays(spark, folder), batch.batch_id, batch.batch_ts)
    return store(spark, teams, _root(spark, root), "teams").select("team_code", *AUDIT)


def _staged_rosters(spark: SparkSession, folder: str) -> DataFrame:
    return staged_rosters(stage_rosters_typed(raw_rosters(spark, folder)), staged_plays(spark, folder))


def build_staged_rosters(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed rosters with malformed ids repaired from passers and receivers in plays."""
    return store(spark, _staged_rosters(spark, folder), _root(spark, root), "stg_rosters")


def build_players_table(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """One row per repaired player id with name and mean height and weight."""
    batch, root = batch or Batch(), _root(spark, root)
    rosters = store(spark, _staged_rosters(spark, folder), root, "stg_rosters")
    players = store(spark, players_table(rosters, batch.batch_id, batch.batch_ts), root, "players")
    return players.orderBy("player_id")


def build_team_players_table(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """One roster row per player, team and season."""
    batch, root = batch or Batch(), _root(spark, root)
    rosters = store(spark, _staged_rosters(spark, folder), root, "stg_rosters")
    tp = store(spark, team_players_table(rosters, batch.batch_id, batch.batch_ts), root, "teams_players")
    return tp.orderBy("season_nbr", "team_code", "player_id")


def _stored_plays_and_dates(
    spark: SparkSession, folder: str, root: str, batch: Batch
) -> tuple[DataFrame, DataFrame]:
    """Staged plays (as a plan) and the stored calendar built from them.

    The modelling tables read a few staged columns, so the staged plan stands in
    for the play fact table (the same rows without audit columns) and Spark types
    only those columns; games and the calendar are stored, since the calendar is
    counted before it is broadcast.
    """
    staged = staged_plays(spark, folder)
    games = store(spark, games_table(staged, batch.batch_id, batch.batch_ts), root, "games")
    dates = store(spark, dates_table(games, batch.batch_id, batch.batch_ts), root, "dates")
    return staged, dates


def build_field_goals_table(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """One row per field-goal try with calendar week, distance and kick angles."""
    batch, root = batch or Batch(), _root(spark, root)
    plays, dates = _stored_plays_and_dates(spark, folder, root, batch)
    return store(spark, field_goals_table(plays, dates), root, "xa_field_goals")


def build_fourth_downs_table(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    batch: Batch | None = None,
    min_rows: int = MIN_FOURTH_DOWN_ROWS,
) -> DataFrame:
    """One row per fourth-down run or pass; fails if fewer than ``min_rows`` are built."""
    batch, root = batch or Batch(), _root(spark, root)
    plays, dates = _stored_plays_and_dates(spark, folder, root, batch)
    fd = store(spark, fourth_downs_table(plays, dates), root, "xa_fourth_downs")
    if min_rows:
        require_rows(fd, "xa_fourth_downs", min_rows)
    return fd


def full_build_all_tables(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """Build all ten tables from scratch and report each one's stored row count."""
    root = _root(spark, root)
    tables = build_all(spark, raw_plays(spark, folder), raw_rosters(spark, folder), root, batch)
    counts = [(name, tables[name].count()) for name in BUILD_ORDER]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Reference SQL for the jobs above (DuckDB, over the raw tables as views).
STAGED_PLAYS_SQL = q.with_staged(f"SELECT {q.STAGED_SUMMARY_SQL} FROM stg")
GAMES_SQL = q.with_tables("SELECT * FROM games")
DATES_SQL = q.with_tables("SELECT * FROM dates ORDER BY game_date")
TEAMS_SQL = q.with_staged(
    "SELECT DISTINCT home_team_code AS team_code FROM stg "
    "WHERE NULLIF(TRIM(home_team_code), '') IS NOT NULL"
)
FIELD_GOALS_SQL = q.with_tables(
    """SELECT play_key, game_date, week_nbr, season_week_code, game_id, play_id, season_nbr,
        season_type_code, season_code, quarter, down, play_type, home_team_code, away_team_code,
        off_team_code, def_team_code, kicker_player_id, kicker_player_name, yards_to_go,
        yardline_100, kick_distance_yards, field_goal_result, is_field_goal_success,
        field_goals, successful_field_goals,
        CASE WHEN kick_distance_yards > 0 THEN atan(29.25 / (kick_distance_yards * 3))
             - atan(10.75 / (kick_distance_yards * 3)) ELSE 0 END AS kick_angle_horizontal,
        CASE WHEN kick_distance_yards > 0 THEN atan(35.0 / (kick_distance_yards * 3))
             ELSE 0 END AS kick_angle_vertical
    FROM fg"""
)
FOURTH_DOWNS_SQL = q.with_tables("SELECT * FROM fd")
