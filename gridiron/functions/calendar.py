"""Dates, season codes and calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridiron.functions._col import as_col
from gridiron.functions.numbers import int_or_zero

# Days before the as-of date that an incremental refresh re-reads by default.
DEFAULT_LOOKBACK_DAYS = 30


def game_date(value) -> Column:
    """Strict parse of ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text to a date.

    Unparsable text fails the job (ANSI cast), as a corrupt date must not pass silently.
    """
    return as_col(value).cast("timestamp").cast("date")


def compact_date(value, strict: bool = False) -> Column:
    """Parse ``yyyyMMdd`` text; NULL for impossible dates unless ``strict``."""
    text = as_col(value).cast("string")
    if strict:
        return F.to_date(text, "yyyyMMdd")
    return F.try_to_date(text, "yyyyMMdd")


def week_from_game_id(value) -> Column:
    """The second ``_``-separated part of a game id as an integer (0 if unparsable).

    A game id without any ``_`` fails the job, like any malformed key would.
    """
    return int_or_zero(F.split(as_col(value), "_").getItem(1))


def season_code(season_type, season) -> Column:
    """Season type followed by the season, e.g. ``REG2023``; NULL propagates."""
    return F.concat(as_col(season_type), as_col(season).cast("string"))


def season_week_code(season_type, season, week) -> Column:
    """Type, season and week without padding, e.g. ``REG20231``."""
    return F.concat(as_col(season_type), as_col(season).cast("string"), as_col(week).cast("string"))


def iso_day_of_week(value) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    return (F.weekday(as_col(value)) + 1).cast("long")


def day_name(value) -> Column:
    return F.date_format(as_col(value), "EEEE")


def day_name_short(value) -> Column:
    return F.date_format(as_col(value), "EEE")


def month_name(value) -> Column:
    return F.date_format(as_col(value), "MMMM")


def month_name_short(value) -> Column:
    return F.date_format(as_col(value), "MMM")


def lookback_cutoff(as_of: dt.date | None = None, days: int = 0, plus: int = 0) -> Column:
    """First date an incremental refresh re-reads.

    ``as_of`` minus ``days`` (the default lookback when ``days`` is not positive)
    minus ``plus`` days. Without ``as_of`` the current UTC date is used.
    """
    span = (days if days > 0 else DEFAULT_LOOKBACK_DAYS) + plus
    base = F.current_date() if as_of is None else F.lit(as_of)
    return F.date_sub(base, span)


def cutoff_date(as_of: dt.date, days: int = 0, plus: int = 0) -> dt.date:
    """The same cutoff as :func:`lookback_cutoff`, as a Python date for partition filters."""
    span = (days if days > 0 else DEFAULT_LOOKBACK_DAYS) + plus
    return as_of - dt.timedelta(days=span)
