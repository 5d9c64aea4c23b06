"""Incremental refresh jobs: full build from the first delivery, then a refresh
from the re-delivered current season as of a given date.

Each job starts from a fresh full build under ``root`` (the stored state) and
returns the refreshed table it is named after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridiron.functions import cutoff_date
from gridiron.jobs import sql_text as q
from gridiron.operators.staging import STAGED_PLAY_SUMMARY
from gridiron.operators.tables import DATE_COLUMNS, GAME_COLUMNS
from gridiron.plans.build import Batch, build_all
from gridiron.plans.refresh import (
    incremental_refresh,
    refresh_games,
    refresh_plays,
)
from gridiron.plans.storage import new_workspace
from gridiron.sources.tables import raw_plays, raw_redelivery, raw_rosters

# The refresh these jobs run: as of the end of January 2024, 30 days back.
AS_OF = dt.date(2024, 1, 31)
LOOKBACK_DAYS = 30


class RefreshStopped(RuntimeError):
    """Raised to stop a refresh part-way, as a lost driver would."""


def _built(spark: SparkSession, folder: str, root: str | None, targets: list[str] | None = None) -> str:
    """The stored state a refresh starts from: a full build (or the tables it refreshes)."""
    root = root or new_workspace(spark, "refresh")
    build_all(
        spark, raw_plays(spark, folder), raw_rosters(spark, folder), root, Batch(),
        min_fourth_downs=0, targets=targets,
    )
    return root


def _refreshed(spark: SparkSession, folder: str, root: str | None, batch: Batch | None, targets: list[str]) -> dict[str, DataFrame]:
    root = _built(spark, folder, root, ["plays", "games", *targets])
    return incremental_refresh(
        spark, raw_redelivery(spark, folder), raw_rosters(spark, folder), root, AS_OF, batch or Batch(), LOOKBACK_DAYS,
        targets=targets,
    )


def incremental_refresh_plays(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """Upsert the last 30 days of re-delivered plays into staged plays and plays."""
    root = _built(spark, folder, root, ["plays"])
    plays = refresh_plays(spark, raw_redelivery(spark, folder), root, AS_OF, batch or Batch(), LOOKBACK_DAYS)
    return plays.select(*STAGED_PLAY_SUMMARY, "batch_id", "batch_ts")


def incremental_refresh_games(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """Upsert games rolled up again from refreshed plays of the window."""
    root = _built(spark, folder, root, ["plays", "games"])
    batch = batch or Batch()
    refresh_plays(spark, raw_redelivery(spark, folder), root, AS_OF, batch, LOOKBACK_DAYS)
    games = refresh_games(spark, root, cutoff_date(AS_OF, LOOKBACK_DAYS), batch)
    return games.select(*GAME_COLUMNS, "batch_id", "batch_ts")


def incremental_refresh_field_goals(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """Upsert field-goal rows of refreshed plays of the window."""
    return _refreshed(spark, folder, root, batch, ["xa_field_goals"])["xa_field_goals"]


def incremental_refresh_fourth_downs(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """Upsert fourth-down rows of refreshed plays of the window."""
    return _refreshed(spark, folder, root, batch, ["xa_fourth_downs"])["xa_fourth_downs"]


def refresh_dates_after_upsert(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """The calendar rebuilt from the whole refreshed games table."""
    dates = _refreshed(spark, folder, root, batch, ["dates", "teams", "players", "teams_players"])["dates"]
    return dates.select(*DATE_COLUMNS, "batch_id", "batch_ts").orderBy("game_date")


def refresh_restart_after_stop(
    spark: SparkSession, folder: str, root: str | None = None, batch: Batch | None = None
) -> DataFrame:
    """Stop a refresh after its first partition commit, run it again, return the plays.

    The second run finds the first run's complete staging and replaces every
    touched partition again, so the result equals one uninterrupted run.
    """
    root = _built(spark, folder, root, ["plays"])
    batch = batch or Batch()
    redelivery = raw_redelivery(spark, folder)

    def stop(_chunk) -> None:
        raise RefreshStopped("refresh stopped after its first commit")

    try:
        refresh_plays(spark, redelivery, root, AS_OF, batch, LOOKBACK_DAYS, partitions_per_commit=2, on_commit=stop)
    except RefreshStopped:
        pass
    plays = refresh_plays(spark, redelivery, root, AS_OF, batch, LOOKBACK_DAYS, partitions_per_commit=2)
    return plays.select(*STAGED_PLAY_SUMMARY, "batch_id", "batch_ts")


# Reference SQL (DuckDB): the stored state after the refresh, from the raw views.
_REFRESHED_SQL = f"""
    WITH old AS ({q.staged_plays_sql('play_by_play')}),
    new AS (SELECT * FROM ({q.staged_plays_sql('play_by_play_redelivery')})
            WHERE season_nbr = 2023 AND game_date >= DATE '2024-01-01'),
    stg AS (
        SELECT * FROM old WHERE play_key NOT IN (SELECT play_key FROM new)
        UNION ALL SELECT * FROM new
    )
"""

REFRESH_PLAYS_SQL = _REFRESHED_SQL + f"SELECT {q.STAGED_SUMMARY_SQL} FROM stg"

REFRESH_GAMES_SQL = _REFRESHED_SQL + f"""
    , old_games AS ({q.GAMES_BODY_SQL.replace('FROM stg', 'FROM old')}),
    new_games AS ({q.GAMES_BODY_SQL.replace('FROM stg', "FROM stg WHERE game_date >= DATE '2024-01-01'")})
    SELECT * FROM old_games WHERE game_id NOT IN (SELECT game_id FROM new_games)
    UNION ALL SELECT * FROM new_games
"""

REFRESH_DATES_SQL = REFRESH_GAMES_SQL.replace(
    "    SELECT * FROM old_games WHERE game_id NOT IN (SELECT game_id FROM new_games)\n"
    "    UNION ALL SELECT * FROM new_games\n",
    "    , games AS (SELECT * FROM old_games WHERE game_id NOT IN (SELECT game_id FROM new_games)\n"
    "               UNION ALL SELECT * FROM new_games)\n"
    f"    {q.DATES_BODY_SQL}\n",
)
