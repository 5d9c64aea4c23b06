"""Scalar Column builders shared by every model."""

from gridiron.functions.calendar import (
    compact_date,
    cutoff_date,
    day_name,
    day_name_short,
    game_date,
    iso_day_of_week,
    lookback_cutoff,
    month_name,
    month_name_short,
    season_code,
    season_week_code,
    week_from_game_id,
)
from gridiron.functions.keys import row_fingerprint, surrogate_key
from gridiron.functions.kicks import (
    kick_angle_horizontal,
    kick_angle_vertical,
    kick_distance,
    to_degrees,
)
from gridiron.functions.numbers import is_decimal_text, int_or_zero, numeric_flag, safe_string
from gridiron.functions.text import FRANCHISE_ALIASES, franchise_code, left_chars, nullif_blank, trimmed

__all__ = [
    "FRANCHISE_ALIASES",
    "compact_date",
    "cutoff_date",
    "day_name",
    "day_name_short",
    "franchise_code",
    "game_date",
    "int_or_zero",
    "is_decimal_text",
    "iso_day_of_week",
    "kick_angle_horizontal",
    "kick_angle_vertical",
    "kick_distance",
    "left_chars",
    "lookback_cutoff",
    "month_name",
    "month_name_short",
    "nullif_blank",
    "trimmed",
    "numeric_flag",
    "row_fingerprint",
    "safe_string",
    "season_code",
    "season_week_code",
    "surrogate_key",
    "to_degrees",
    "week_from_game_id",
]
