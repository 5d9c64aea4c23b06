"""Incremental refresh of the stored tables from a re-delivered current season.

Plays dated on or after the cutoff (as-of date minus the lookback) are re-staged
from the new delivery and upserted by play key into the staged plays and the play
fact table. Games dated on or after the cutoff are rolled up again from the
refreshed staged plays and upserted by game id. The calendar, teams, staged
rosters, players and team players are rebuilt in full from the whole refreshed
tables (a calendar built from the batch alone would get season start dates
wrong). The field-goal and fourth-down tables are then upserted by play key from
the refreshed plays of the window. Nothing is deleted: rows outside the window,
or no longer delivered, keep their stored values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions import cutoff_date
from gridiron.operators.identity import staged_rosters
from gridiron.operators.staging import CURRENT_SEASON, FIRST_SEASON, stage_plays, stage_rosters_typed
from gridiron.operators.tables import (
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
from gridiron.plans.build import BUILD_ORDER, Batch, require_rows, with_dependencies
from gridiron.plans.storage import PARTITION_COLUMN, read_table, store, table_path, write_table
from gridiron.plans.upsert import PARTITIONS_PER_COMMIT, require_unique_keys, upsert

DEFAULT_LOOKBACK_DAYS = 30


def _stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_table(spark, table_path(root, table))


def refresh_batch(redelivery_raw: DataFrame, cutoff: dt.date, current_season: int = CURRENT_SEASON) -> DataFrame:
    """The re-delivered current season, staged, from the cutoff on (no upper bound)."""
    return stage_plays(redelivery_raw, [current_season]).where(F.col(PARTITION_COLUMN) >= F.lit(cutoff))


def refresh_plays(
    spark: SparkSession,
    redelivery_raw: DataFrame,
    root: str,
    as_of: dt.date,
    batch: Batch,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    current_season: int = CURRENT_SEASON,
    partitions_per_commit: int = PARTITIONS_PER_COMMIT,
    on_commit: Callable[[list[dt.date]], None] | None = None,
) -> DataFrame:
    """Upsert the window's re-delivered plays into staged plays, then the whole window into plays.

    The typed batch is stored once and read by every later step. Fails before changing
    any table if a play key repeats within the batch. Every play dated on or after the
    cutoff, re-delivered or not, then carries this run's batch id in ``plays``.
    """
    cutoff = cutoff_date(as_of, lookback_days)
    staging_root = f"{root.rstrip('/')}/_refresh"
    stg = _stored(spark, root, "stg_play_by_play")
    batch_path = f"{staging_root}/batches/{batch.batch_id}"
    write_table(refresh_batch(redelivery_raw, cutoff, current_season), batch_path)
    new_plays = read_table(spark, batch_path)
    require_unique_keys(new_plays, ["play_key"])
    upsert(
        spark, table_path(root, "stg_play_by_play"), stg.schema, new_plays, ["play_key"],
        f"{staging_root}/stg_play_by_play", batch.batch_id, False, partitions_per_commit, on_commit,
    )
    plays = _stored(spark, root, "plays")
    window = _stored(spark, root, "stg_play_by_play").where(F.col(PARTITION_COLUMN) >= F.lit(cutoff))
    return upsert(
        spark, table_path(root, "plays"), plays.schema, plays_table(window, batch.batch_id, batch.batch_ts),
        ["play_key"], f"{staging_root}/plays", batch.batch_id, False, partitions_per_commit, on_commit,
    )


def refresh_games(spark: SparkSession, root: str, cutoff: dt.date, batch: Batch) -> DataFrame:
    """Upsert games rolled up from refreshed staged plays dated on or after the cutoff."""
    stg = _stored(spark, root, "stg_play_by_play").where(F.col(PARTITION_COLUMN) >= F.lit(cutoff))
    games = _stored(spark, root, "games")
    new_games = games_table(stg, batch.batch_id, batch.batch_ts)
    return upsert(
        spark, table_path(root, "games"), games.schema, new_games, ["game_id"],
        f"{root.rstrip('/')}/_refresh/games", batch.batch_id,
    )


def rebuild_dimensions(
    spark: SparkSession, raw_rosters: DataFrame | None, root: str, batch: Batch,
    seasons=range(FIRST_SEASON, CURRENT_SEASON + 1), targets: Iterable[str] = tuple(BUILD_ORDER),
) -> dict[str, DataFrame]:
    """Rebuild calendar, teams and (given raw rosters) rosters, players and team players, where among ``targets``."""
    bid, bts = batch.batch_id, batch.batch_ts
    out = {}
    stg = _stored(spark, root, "stg_play_by_play")
    steps = {
        "dates": lambda: dates_table(_stored(spark, root, "games"), bid, bts),
        "teams": lambda: teams_table(stg, bid, bts),
    }
    if raw_rosters is not None:
        steps |= {
            "stg_rosters": lambda: staged_rosters(stage_rosters_typed(raw_rosters, seasons), stg),
            "players": lambda: players_table(out["stg_rosters"], bid, bts),
            "teams_players": lambda: team_players_table(out["stg_rosters"], bid, bts),
        }
    for table, build in steps.items():
        if table in targets:
            out[table] = store(spark, build(), root, table)
    return out


def refresh_model_tables(
    spark: SparkSession, root: str, cutoff: dt.date, batch: Batch, min_fourth_downs: int = MIN_FOURTH_DOWN_ROWS,
    targets: Iterable[str] = tuple(BUILD_ORDER),
) -> dict[str, DataFrame]:
    """Upsert field-goal and fourth-down rows of refreshed plays dated on or after the cutoff."""
    plays = _stored(spark, root, "plays").where(F.col(PARTITION_COLUMN) >= F.lit(cutoff))
    dates = _stored(spark, root, "dates")
    out = {}
    for table, build in (("xa_field_goals", field_goals_table), ("xa_fourth_downs", fourth_downs_table)):
        if table not in targets:
            continue
        stored = _stored(spark, root, table)
        out[table] = upsert(
            spark, table_path(root, table), stored.schema, build(plays, dates), ["play_key"],
            f"{root.rstrip('/')}/_refresh/{table}", batch.batch_id, unique_keys=False,
        )
    if min_fourth_downs and "xa_fourth_downs" in out:
        require_rows(out["xa_fourth_downs"], "xa_fourth_downs", min_fourth_downs)
    return out


def incremental_refresh(
    spark: SparkSession,
    redelivery_raw: DataFrame,
    raw_rosters: DataFrame | None,
    root: str,
    as_of: dt.date,
    batch: Batch,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    current_season: int = CURRENT_SEASON,
    min_fourth_downs: int = MIN_FOURTH_DOWN_ROWS,
    targets: Iterable[str] = tuple(BUILD_ORDER),
) -> dict[str, DataFrame]:
    """The refresh in dependency order; returns every refreshed table.

    Only ``targets`` and the tables they are built from are refreshed; plays and games always
    are. Only a refresh of the fourth-down table checks its number of rows.
    """
    cutoff, wanted = cutoff_date(as_of, lookback_days), with_dependencies(targets)
    out = {"plays": refresh_plays(spark, redelivery_raw, root, as_of, batch, lookback_days, current_season)}
    out["stg_play_by_play"] = _stored(spark, root, "stg_play_by_play")
    out["games"] = refresh_games(spark, root, cutoff, batch)
    out.update(rebuild_dimensions(spark, raw_rosters, root, batch, targets=wanted))
    out.update(refresh_model_tables(spark, root, cutoff, batch, min_fourth_downs, wanted))
    return out
