"""What was known before a game, and what its situations and series of calls are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators import drives, form
from gridiron.plans.storage import new_workspace, read_table, write_table
from gridiron.plans.warehouse import Warehouse


def game_form_before_kickoff(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each game with both teams' form over the year before it."""
    return form.game_form(Warehouse.of(spark, folder, root).games).drop("home_score", "away_score")


def pregame_win_forecast(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The home team's chance in every game, learned from earlier seasons."""
    path = f"{new_workspace(spark, 'forecast')}/form"
    write_table(form.game_form(Warehouse.of(spark, folder, root).games), path)
    return form.pregame_forecasts(read_table(spark, path))


def expected_points_by_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Expected points of the rest of a drive, by down, distance and field position."""
    return drives.expected_points(Warehouse.of(spark, folder, root).staged)


def recurring_play_calls(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Series of play calls that at least one drive in a hundred shows."""
    return drives.recurring_calls(Warehouse.of(spark, folder, root).staged, new_workspace(spark, "calls"))
