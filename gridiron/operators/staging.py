"""Typing raw plays and rosters into the staged tables.

Raw season tables hold every value as text. Staging is a single projection per
source: it renames, parses and consolidates columns, derives the play key and the
season, and drops plays without both an offense and a defense. The projection is
built once from a column specification, over the union of all seasons, so the plan
stays one ``Project`` whatever the number of seasons.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions import (
    franchise_code,
    game_date,
    int_or_zero,
    numeric_flag,
    safe_string,
    season_code,
    surrogate_key,
    trimmed,
    week_from_game_id,
)

FIRST_SEASON = 2009
CURRENT_SEASON = 2023

# Season in a delivered file's name: the four digits right before its extensions,
# e.g. pbp/archive/play_by_play_2009.csv.gz.
SEASON_IN_FILE_PATTERN = r"([0-9]{4})(\.[^/.]+)+$"

# Core play columns, in staged order: (staged name, kind, raw column).
# Kinds: copy (text as is), int (int_or_zero), flag (numeric_flag), code (franchise).
CORE_COLUMNS: list[tuple[str, str, str]] = [
    ("season_type_code", "copy", "season_type"),
    ("game_date", "date", "game_date"),
    ("play_id", "int", "play_id"),
    ("game_id", "copy", "game_id"),
    ("week_nbr", "week", "game_id"),
    ("home_team_code", "code", "home_team"),
    ("away_team_code", "code", "away_team"),
    ("off_team_code", "code", "posteam"),
    ("off_team_type", "copy", "posteam_type"),
    ("is_home_team", "home", "posteam_type"),
    ("def_team_code", "code", "defteam"),
    ("side_of_field", "copy", "side_of_field"),
    ("game_half", "copy", "game_half"),
    ("yardline_100", "int", "yardline_100"),
    ("time_remaining", "copy", "time"),
    ("quarter_seconds_remaining", "int", "quarter_seconds_remaining"),
    ("half_seconds_remaining", "int", "half_seconds_remaining"),
    ("game_seconds_remaining", "int", "game_seconds_remaining"),
    ("is_quarter_end", "flag", "quarter_end"),
    ("quarter", "int", "qtr"),
    ("drive", "int", "drive"),
    ("down", "int", "down"),
    ("play_type", "copy", "play_type"),
    ("is_special_point", "flag", "sp"),
    ("is_within_goal_line", "flag", "goal_to_go"),
    ("yardline_desc", "copy", "yrdln"),
    ("yards_to_go", "int", "ydstogo"),
    ("net_yards", "int", "ydsnet"),
    ("yards_gained", "int", "yards_gained"),
    ("play_description", "blank", ""),
    ("is_fourth_down_attempt", "fourth_down", "down"),
    ("pass_length", "int", "pass_length"),
    ("pass_location", "copy", "pass_location"),
    ("air_yards", "int", "air_yards"),
    ("yards_after_catch", "int", "yards_after_catch"),
    ("run_location", "copy", "run_location"),
    ("run_gap", "copy", "run_gap"),
    ("field_goal_result", "copy", "field_goal_result"),
    ("is_field_goal_success", "made", "field_goal_result"),
    ("kick_distance", "int", "kick_distance"),
    ("extra_point_result", "copy", "extra_point_result"),
    ("two_point_conv_result", "copy", "two_point_conv_result"),
    ("home_timeouts_remaining", "copy", "home_timeouts_remaining"),
    ("away_timeouts_remaining", "copy", "away_timeouts_remaining"),
    ("timeout_number", "int", "timeout"),
    ("timeout_team_code", "copy", "timeout_team"),
    ("td_team_code", "copy", "td_team"),
    ("off_team_timeouts_remaining", "int", "posteam_timeouts_remaining"),
    ("def_team_timeouts_remaining", "int", "defteam_timeouts_remaining"),
    ("total_home_score", "int", "total_home_score"),
    ("total_away_score", "int", "total_away_score"),
    ("off_team_score", "int", "posteam_score"),
    ("def_team_score", "int", "defteam_score"),
    ("score_differential", "int", "score_differential"),
    ("off_team_score_post", "int", "posteam_score_post"),
    ("def_team_score_post", "int", "defteam_score_post"),
    ("score_differential_post", "int", "score_differential_post"),
    ("replay_or_challenge_result", "copy", "replay_or_challenge_result"),
    ("penalty_type", "copy", "penalty_type"),
]

# Raw 0/1 play flags; each raw column x is staged as boolean is_x, in this order.
PLAY_FLAGS: list[str] = """
shotgun no_huddle qb_dropback qb_kneel qb_spike qb_scramble punt_blocked first_down_rush
first_down_pass first_down_penalty third_down_converted third_down_failed fourth_down_converted
fourth_down_failed incomplete_pass touchback interception punt_inside_twenty punt_in_endzone
punt_out_of_bounds punt_downed punt_fair_catch kickoff_inside_twenty kickoff_in_endzone
kickoff_out_of_bounds kickoff_downed kickoff_fair_catch fumble_forced fumble_not_forced
fumble_out_of_bounds solo_tackle safety penalty replay_or_challenge tackled_for_loss fumble_lost
own_kickoff_recovery own_kickoff_recovery_td qb_hit rush_attempt pass_attempt sack touchdown
pass_touchdown rush_touchdown return_touchdown extra_point_attempt two_point_attempt
field_goal_attempt kickoff_attempt punt_attempt fumble complete_pass assist_tackle lateral_reception
lateral_rush lateral_return lateral_recovery defensive_two_point_attempt defensive_two_point_conv
defensive_extra_point_attempt defensive_extra_point_conv
""".split()

# Participant columns, in staged order. Names are unchanged; the ones ending in
# _yards are parsed as integers, the rest stay text.
PARTICIPANT_COLUMNS: list[str] = """
passer_player_id passer_player_name receiver_player_id receiver_player_name rusher_player_id
rusher_player_name lateral_receiver_player_id lateral_receiver_player_name lateral_rusher_player_id
lateral_rusher_player_name lateral_sack_player_id lateral_sack_player_name interception_player_id
interception_player_name lateral_interception_player_id lateral_interception_player_name
punt_returner_player_id punt_returner_player_name lateral_punt_returner_player_id
lateral_punt_returner_player_name kickoff_returner_player_name kickoff_returner_player_id
lateral_kickoff_returner_player_id lateral_kickoff_returner_player_name punter_player_id
punter_player_name kicker_player_name kicker_player_id own_kickoff_recovery_player_id
own_kickoff_recovery_player_name blocked_player_id blocked_player_name tackle_for_loss_1_player_id
tackle_for_loss_1_player_name tackle_for_loss_2_player_id tackle_for_loss_2_player_name
qb_hit_1_player_id qb_hit_1_player_name qb_hit_2_player_id qb_hit_2_player_name
forced_fumble_player_1_team forced_fumble_player_1_player_id forced_fumble_player_1_player_name
forced_fumble_player_2_team forced_fumble_player_2_player_id forced_fumble_player_2_player_name
solo_tackle_1_team solo_tackle_2_team solo_tackle_1_player_id solo_tackle_2_player_id
solo_tackle_1_player_name solo_tackle_2_player_name assist_tackle_1_player_id
assist_tackle_1_player_name assist_tackle_1_team assist_tackle_2_player_id
assist_tackle_2_player_name assist_tackle_2_team assist_tackle_3_player_id
assist_tackle_3_player_name assist_tackle_3_team assist_tackle_4_player_id
assist_tackle_4_player_name assist_tackle_4_team pass_defense_1_player_id pass_defense_1_player_name
pass_defense_2_player_id pass_defense_2_player_name fumbled_1_team fumbled_1_player_id
fumbled_1_player_name fumbled_2_player_id fumbled_2_player_name fumbled_2_team
fumble_recovery_1_team fumble_recovery_1_yards fumble_recovery_1_player_id
fumble_recovery_1_player_name fumble_recovery_2_team fumble_recovery_2_player_id
fumble_recovery_2_player_name penalty_team penalty_yards penalty_player_id penalty_player_name
return_team return_yards
""".split()

PLAYER_ID_COLUMNS: list[str] = [c for c in PARTICIPANT_COLUMNS if c.endswith("_player_id")]

# Participant (id, name) column pairs of one role each.
PLAYER_ID_NAME_PAIRS: list[tuple[str, str]] = [
    (c, c[: -len("_id")] + "_name")
    for c in PLAYER_ID_COLUMNS
    if c[: -len("_id")] + "_name" in PARTICIPANT_COLUMNS
]

STAGED_PLAY_COLUMNS: list[str] = (
    ["play_key", "season_code", "season_nbr"]
    + [name for name, _, _ in CORE_COLUMNS]
    + [f"is_{flag}" for flag in PLAY_FLAGS]
    + PARTICIPANT_COLUMNS
)

# Raw columns that staging parses as integers (season comes from the file name).
RAW_INTEGER_COLUMNS: list[str] = [raw for _, kind, raw in CORE_COLUMNS if kind == "int"] + [
    c for c in PARTICIPANT_COLUMNS if c.endswith("_yards")
]

# The columns most reports return from the staged plays.
STAGED_PLAY_SUMMARY: list[str] = [
    "play_key", "season_code", "season_nbr", "season_type_code", "game_date", "play_id",
    "game_id", "week_nbr", "home_team_code", "away_team_code", "off_team_code",
    "def_team_code", "is_home_team", "quarter", "down", "yards_to_go", "play_type",
    "yards_gained", "is_fourth_down_attempt", "field_goal_result", "is_field_goal_success",
    "kick_distance", "is_touchdown",
]


def season_from_file(source_file) -> Column:
    """Season of a delivered file, from the four digits before its extensions."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, SEASON_IN_FILE_PATTERN, 1).cast("long")


def _core_expr(kind: str, raw: str) -> Column:
    c = F.col(raw)
    if kind == "copy":
        return c
    if kind == "int":
        return int_or_zero(c)
    if kind == "flag":
        return numeric_flag(c)
    if kind == "code":
        return franchise_code(c)
    if kind == "date":
        return game_date(c)
    if kind == "week":
        return week_from_game_id(c)
    if kind == "home":
        return F.coalesce(c == F.lit("home"), F.lit(False))
    if kind == "blank":
        return F.lit("")
    if kind == "fourth_down":
        return F.coalesce(
            (int_or_zero(c) == 4) & F.col("play_type").isin("run", "pass"), F.lit(False)
        )
    if kind == "made":
        return F.coalesce(c == F.lit("made"), F.lit(False))
    raise ValueError(f"unknown column kind {kind!r}")


def typed_play_columns(season: Column) -> list[Column]:
    """All staged columns except the key and season code, in staged order."""
    cols = [season.alias("season_nbr")]
    cols += [_core_expr(kind, raw).alias(name) for name, kind, raw in CORE_COLUMNS]
    cols += [numeric_flag(flag).alias(f"is_{flag}") for flag in PLAY_FLAGS]
    cols += [
        (int_or_zero(c) if c.endswith("_yards") else safe_string(F.col(c))).alias(c)
        for c in PARTICIPANT_COLUMNS
    ]
    return cols


def file_season_of(raw: DataFrame) -> Column:
    """Season of each raw row's file: the ``file_season`` that landing adds, a partition
    column, or else the year in ``source_file``."""
    return F.col("file_season").cast("long") if "file_season" in raw.columns else season_from_file("source_file")


def type_plays(raw: DataFrame) -> DataFrame:
    """Type every raw play without filtering: the staged columns plus the play key.

    The season is that of the file. Raw columns beyond those staged are
    ignored; a missing one is an error.
    """
    typed = raw.select(*typed_play_columns(file_season_of(raw)))
    return typed.select(
        surrogate_key(["game_id", "play_id"]).alias("play_key"),
        season_code(F.col("season_type_code"), F.col("season_nbr")).alias("season_code"),
        *[F.col(c) for c in STAGED_PLAY_COLUMNS[2:]],
    )


def with_possession(plays: DataFrame) -> DataFrame:
    """Plays with both an offensive and a defensive team."""
    return plays.where(F.col("off_team_code").isNotNull() & F.col("def_team_code").isNotNull())


def in_seasons(raw: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    """Raw plays of the given seasons (by file name); all rows when ``seasons`` is None."""
    if seasons is None:
        return raw
    return raw.where(file_season_of(raw).isin([int(s) for s in seasons]))


def stage_plays(
    raw: DataFrame,
    seasons: Iterable[int] | None = range(FIRST_SEASON, CURRENT_SEASON + 1),
) -> DataFrame:
    """The staged play table: typed, keyed plays with possession, repeated rows kept."""
    return with_possession(type_plays(in_seasons(raw, seasons)))


# Roster columns in staged order.
STAGED_ROSTER_COLUMNS: list[str] = [
    "season_nbr", "player_id", "player_name", "team_code", "position_code",
    "jersey_number", "player_height", "player_weight",
]


def type_rosters(raw: DataFrame) -> DataFrame:
    """Typed roster rows before id repair.

    Id, name, position, jersey and height are trimmed; the team is consolidated.
    Height and weight stay text here and become integers after repair.
    """
    return raw.select(
        int_or_zero("season").alias("season_nbr"),
        trimmed("gsis_id").alias("player_id"),
        trimmed("full_name").alias("player_name"),
        franchise_code("team").alias("team_code"),
        trimmed("position").alias("position_code"),
        trimmed("jersey_number").alias("jersey_number"),
        trimmed("height").alias("player_height"),
        F.col("weight").alias("player_weight"),
    )


def stage_rosters_typed(
    raw: DataFrame,
    seasons: Sequence[int] | None = range(FIRST_SEASON, CURRENT_SEASON + 1),
) -> DataFrame:
    """Typed roster rows of the given seasons (by file name; all when None)."""
    return type_rosters(in_seasons(raw, seasons))
