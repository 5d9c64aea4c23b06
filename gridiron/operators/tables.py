"""The analysis tables built from staged plays and rosters.

Each builder is a pure function from DataFrames to a DataFrame. Audit columns
(``batch_id``, ``batch_ts``) are supplied by the caller so that a build is
reproducible and one run stamps every table alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions import (
    day_name,
    day_name_short,
    iso_day_of_week,
    kick_angle_horizontal,
    kick_angle_vertical,
    kick_distance,
    month_name,
    month_name_short,
    nullif_blank,
    season_code,
    season_week_code,
    surrogate_key,
    to_degrees,
)
from gridiron.operators.joins import join_bounded


def audit_columns(batch_id: str, batch_ts: dt.datetime) -> dict[str, Column]:
    """The run's id and start time, as literal columns."""
    return {
        "batch_id": F.lit(batch_id).cast("string"),
        "batch_ts": F.lit(batch_ts).cast("timestamp"),
    }


def with_audit(df: DataFrame, batch_id: str, batch_ts: dt.datetime) -> DataFrame:
    return df.withColumns(audit_columns(batch_id, batch_ts))


def plays_table(staged: DataFrame, batch_id: str, batch_ts: dt.datetime) -> DataFrame:
    """The play fact table: every staged play, repeated plays kept, with audit columns."""
    return with_audit(staged, batch_id, batch_ts)


GAME_COLUMNS = [
    "game_id", "game_date", "season_nbr", "season_type_code", "week_nbr",
    "home_team_code", "away_team_code", "home_score", "away_score",
]


def game_rollup(staged: DataFrame) -> DataFrame:
    """One row per game: independent maxima of its plays' context and running scores.

    The final score is the greatest running score among plays with possession. Plays
    are first grouped by the game with its texts, which needs no sorting; the texts'
    own maxima are then taken over the few rows left of each game.
    """
    texts = ["season_type_code", "home_team_code", "away_team_code"]
    numbers = {
        "game_date": "game_date", "season_nbr": "season_nbr", "week_nbr": "week_nbr",
        "total_home_score": "home_score", "total_away_score": "away_score",
    }
    if not staged.isStreaming:  # a stream keeps one aggregation's state
        staged = staged.groupBy("game_id", *texts).agg(*(F.max(c).alias(c) for c in numbers))
    rolled = staged.groupBy("game_id").agg(
        *(F.max(c).alias(c) for c in texts), *(F.max(c).alias(n) for c, n in numbers.items())
    )
    return rolled.select(*GAME_COLUMNS)


def games_table(staged: DataFrame, batch_id: str, batch_ts: dt.datetime) -> DataFrame:
    return with_audit(game_rollup(staged), batch_id, batch_ts)


DATE_COLUMNS = [
    "game_date", "season_nbr", "season_type_code", "season_code", "season_start_date",
    "season_type_start_date", "week_nbr", "season_week_code", "day_of_week",
    "day_of_week_name", "day_of_week_name_short", "month_of_year", "month_name",
    "month_name_short",
]


def dates_rows(games: DataFrame) -> DataFrame:
    """The game-day calendar without audit columns.

    One row per distinct (season type, season, week, date) of the games; a date in
    two weeks gives two rows. Start dates are the earliest game dates of the season
    and of the season and type. The distinct step runs first, so both windows see
    only calendar rows (bounded by days), never games.
    """
    days = games.select("season_type_code", "season_nbr", "week_nbr", "game_date").distinct()
    season = Window.partitionBy("season_nbr")
    season_type = Window.partitionBy("season_nbr", "season_type_code")
    d = F.col("game_date")
    return days.select(
        d.alias("game_date"),
        F.col("season_nbr"),
        F.col("season_type_code"),
        season_code("season_type_code", "season_nbr").alias("season_code"),
        F.min(d).over(season).alias("season_start_date"),
        F.min(d).over(season_type).alias("season_type_start_date"),
        F.col("week_nbr"),
        season_week_code("season_type_code", "season_nbr", "week_nbr").alias("season_week_code"),
        iso_day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_of_week_name"),
        day_name_short(d).alias("day_of_week_name_short"),
        F.month(d).cast("long").alias("month_of_year"),
        month_name(d).alias("month_name"),
        month_name_short(d).alias("month_name_short"),
    )


def dates_table(games: DataFrame, batch_id: str, batch_ts: dt.datetime) -> DataFrame:
    """The calendar, rebuilt from the whole games table.

    Rows are sorted by date within each output file; readers wanting one global
    order sort on read, which spares a range shuffle on every build.
    """
    return with_audit(dates_rows(games), batch_id, batch_ts).sortWithinPartitions("game_date")


def teams_table(staged: DataFrame, batch_id: str, batch_ts: dt.datetime) -> DataFrame:
    """Distinct consolidated home-team codes; blank or NULL codes are left out."""
    teams = (
        staged.where(nullif_blank("home_team_code").isNotNull())
        .select(F.col("home_team_code").alias("team_code"))
        .distinct()
    )
    return with_audit(teams, batch_id, batch_ts)


def identified(rosters: DataFrame) -> DataFrame:
    return rosters.where(F.col("player_id").isNotNull() & F.col("player_name").isNotNull())


def players_table(rosters: DataFrame, batch_id: str, batch_ts: dt.datetime) -> DataFrame:
    """One row per player id: greatest name, mean height and weight over all rows."""
    players = identified(rosters).groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.avg("player_height").cast("double").alias("avg_player_height"),
        F.avg("player_weight").cast("double").alias("avg_player_weight"),
    )
    return with_audit(players, batch_id, batch_ts).sortWithinPartitions("player_id")


ROSTER_TIEBREAK = ["player_name", "position_code", "jersey_number", "player_height", "player_weight"]


def team_players_table(rosters: DataFrame, batch_id: str, batch_ts: dt.datetime) -> DataFrame:
    """One roster row per (season, team, player id), keyed by a surrogate key.

    Within each group the first row by name, position, jersey, height and weight
    (ascending, NULLs last) survives; Spark plans the rank-1 filter as a group limit
    that trims each partition before the shuffle. Groups whose kept row lacks an id
    or a name are then dropped.
    """
    keys = ["season_nbr", "team_code", "player_id"]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in ROSTER_TIEBREAK])
    first = rosters.withColumn("rn", F.row_number().over(w).cast("long")).where(F.col("rn") == 1)
    kept = identified(first).select(
        surrogate_key(keys).alias("team_player_key"),
        "season_nbr", "player_id", "player_name", "team_code", "position_code",
        "jersey_number", "player_height", "player_weight", "rn",
    )
    return with_audit(kept, batch_id, batch_ts).sortWithinPartitions(*keys)


CALENDAR_KEYS = ["game_date", "week_nbr", "season_week_code"]

# Largest calendar broadcast to every task: one row per game day and week, so a
# century of seasons stays far below this.
MAX_CALENDAR_ROWS = 2_000_000


def join_calendar(plays: DataFrame, dates: DataFrame, max_rows: int = MAX_CALENDAR_ROWS) -> DataFrame:
    """Plays joined on game date to every calendar row of that date.

    Week number and week code come from the calendar. The calendar is broadcast when
    its row count is within ``max_rows``; otherwise both sides are shuffled.
    """
    calendar = dates.select(*CALENDAR_KEYS)
    return join_bounded(plays.drop("week_nbr"), calendar, ["game_date"], max_rows)


FIELD_GOAL_COLUMNS = [
    "play_key", "game_date", "week_nbr", "season_week_code", "game_id", "play_id",
    "season_nbr", "season_type_code", "season_code", "quarter", "down", "play_type",
    "home_team_code", "away_team_code", "off_team_code", "def_team_code",
    "kicker_player_id", "kicker_player_name", "yards_to_go", "yardline_100",
    "kick_distance_yards", "is_within_goal_line", "field_goal_result",
    "is_field_goal_success", "field_goals", "successful_field_goals",
    "kick_angle_horizontal", "kick_angle_vertical", "kick_angle_horizontal_degrees",
    "kick_angle_vertical_degrees",
]


def field_goal_tries(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("is_field_goal_attempt") & ~F.col("is_extra_point_attempt"))


def field_goal_rows(tries: DataFrame) -> DataFrame:
    """Field-goal measures and geometry for tries already joined to the calendar."""
    distance = kick_distance(F.col("kick_distance"), F.col("yardline_100"))
    horizontal = kick_angle_horizontal(F.col("kick_distance_yards"))
    vertical = kick_angle_vertical(F.col("kick_distance_yards"))
    return (
        tries.withColumn("kick_distance_yards", distance)
        .withColumns({
            "field_goals": F.lit(1).cast("long"),
            "successful_field_goals": F.when(F.col("is_field_goal_success"), 1).otherwise(0).cast("long"),
            "kick_angle_horizontal": horizontal,
            "kick_angle_vertical": vertical,
        })
        .withColumns({
            "kick_angle_horizontal_degrees": to_degrees(F.col("kick_angle_horizontal")),
            "kick_angle_vertical_degrees": to_degrees(F.col("kick_angle_vertical")),
        })
        .select(*FIELD_GOAL_COLUMNS)
    )


def field_goals_table(plays: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per field-goal try (extra points excluded), with distance and angles."""
    return field_goal_rows(join_calendar(field_goal_tries(plays), dates))


FOURTH_DOWN_COLUMNS = [
    "play_key", "game_date", "week_nbr", "season_week_code", "game_id", "play_id",
    "season_nbr", "season_type_code", "season_code", "quarter", "down", "drive",
    "play_type", "home_team_code", "away_team_code", "off_team_code", "def_team_code",
    "is_fourth_down_converted", "is_fourth_down_failed", "is_penalty", "yards_to_go",
    "yardline_100", "yards_gained", "fourth_down_attempts", "fourth_down_conversions",
]

# Fewest fourth-down rows a healthy build produces.
MIN_FOURTH_DOWN_ROWS = 100


def fourth_down_tries(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("is_fourth_down_attempt") & ~F.col("is_field_goal_attempt"))


def fourth_down_rows(tries: DataFrame) -> DataFrame:
    return tries.withColumns({
        "fourth_down_attempts": F.lit(1).cast("long"),
        "fourth_down_conversions": F.when(F.col("is_fourth_down_converted"), 1).otherwise(0).cast("long"),
    }).select(*FOURTH_DOWN_COLUMNS)


def fourth_downs_table(plays: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per fourth-down run or pass that is not a field-goal try."""
    return fourth_down_rows(join_calendar(fourth_down_tries(plays), dates))
