"""Full build of the staged and analysis tables, in dependency order.

Staged plays are written once and read back by every later table, so the raw
files are parsed a single time and each table starts from stored data. Games are
written before the calendar, which is rebuilt from the whole games table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators.identity import staged_rosters
from gridiron.operators.staging import (
    CURRENT_SEASON,
    FIRST_SEASON,
    stage_plays,
    stage_rosters_typed,
)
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
from gridiron.plans.storage import store

# Tables of a full build, in the order they are written.
BUILD_ORDER = [
    "stg_play_by_play", "stg_rosters", "plays", "games", "dates", "teams",
    "players", "teams_players", "xa_field_goals", "xa_fourth_downs",
]


class DataCheckError(RuntimeError):
    """A built table failed a check the build requires."""


@dataclass
class Batch:
    """Identity of one run: every table it writes carries this id and start time."""

    batch_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    batch_ts: dt.datetime = field(
        default_factory=lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    )


def require_rows(df: DataFrame, table: str, minimum: int) -> int:
    n = df.count()
    if n < minimum:
        raise DataCheckError(f"{table} has {n} rows, fewer than the required {minimum}")
    return n


# Tables each table is built from.
DEPENDS_ON: dict[str, list[str]] = {
    "stg_play_by_play": [],
    "stg_rosters": ["stg_play_by_play"],
    "plays": ["stg_play_by_play"],
    "games": ["stg_play_by_play"],
    "dates": ["games"],
    "teams": ["stg_play_by_play"],
    "players": ["stg_rosters"],
    "teams_players": ["stg_rosters"],
    "xa_field_goals": ["plays", "dates"],
    "xa_fourth_downs": ["plays", "dates"],
}


def with_dependencies(targets: Iterable[str]) -> set[str]:
    """The targets and every table they are built from."""
    needed: set[str] = set()
    stack = list(targets)
    while stack:
        table = stack.pop()
        if table not in needed:
            needed.add(table)
            stack.extend(DEPENDS_ON[table])
    return needed


def build_all(
    spark: SparkSession,
    raw_plays: DataFrame,
    raw_rosters: DataFrame | None,
    root: str,
    batch: Batch | None = None,
    seasons: Iterable[int] = range(FIRST_SEASON, CURRENT_SEASON + 1),
    min_fourth_downs: int = MIN_FOURTH_DOWN_ROWS,
    targets: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """Build tables from scratch under ``root``; existing tables are replaced.

    All ten by default, or only ``targets`` and the tables they are built from.
    Returns each stored table, read back from its files.
    """
    batch = batch or Batch()
    seasons = list(seasons)
    bid, bts = batch.batch_id, batch.batch_ts
    wanted = with_dependencies(targets if targets is not None else BUILD_ORDER)
    steps = {
        "stg_play_by_play": lambda t: stage_plays(raw_plays, seasons),
        "stg_rosters": lambda t: staged_rosters(stage_rosters_typed(raw_rosters, seasons), t["stg_play_by_play"]),
        "plays": lambda t: plays_table(t["stg_play_by_play"], bid, bts),
        "games": lambda t: games_table(t["stg_play_by_play"], bid, bts),
        "dates": lambda t: dates_table(t["games"], bid, bts),
        "teams": lambda t: teams_table(t["stg_play_by_play"], bid, bts),
        "players": lambda t: players_table(t["stg_rosters"], bid, bts),
        "teams_players": lambda t: team_players_table(t["stg_rosters"], bid, bts),
        "xa_field_goals": lambda t: field_goals_table(t["plays"], t["dates"]),
        "xa_fourth_downs": lambda t: fourth_downs_table(t["plays"], t["dates"]),
    }
    out: dict[str, DataFrame] = {}
    for table in BUILD_ORDER:
        if table in wanted:
            # Plays come from the staged plays, which are stored by day as well.
            out[table] = store(spark, steps[table](out), root, table, rebalance=table != "plays")
    if min_fourth_downs and "xa_fourth_downs" in out:
        require_rows(out["xa_fourth_downs"], "xa_fourth_downs", min_fourth_downs)
    return out
