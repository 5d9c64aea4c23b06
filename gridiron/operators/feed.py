"""The per-game feed: typing it and reconciling its scores with the play data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions import compact_date, int_or_zero, left_chars

FEED_COLUMNS = [
    "game_id", "game_date", "season_nbr", "season_type_code", "week_nbr",
    "home_team_code", "away_team_code", "home_score", "away_score", "game_url",
]


def type_game_feed(raw: DataFrame) -> DataFrame:
    """Typed feed rows: numeric id, date from the id's first 8 characters, upper-case type.

    An id whose leading date is impossible gives a NULL date. Team codes are kept as
    delivered. Repeated rows are kept.
    """
    return raw.select(
        int_or_zero("game_id").alias("game_id"),
        compact_date(left_chars(F.col("game_id"), 8)).alias("game_date"),
        int_or_zero("season").alias("season_nbr"),
        F.upper("type").alias("season_type_code"),
        int_or_zero("week").alias("week_nbr"),
        F.col("home_team").alias("home_team_code"),
        F.col("away_team").alias("away_team_code"),
        int_or_zero("home_score").alias("home_score"),
        int_or_zero("away_score").alias("away_score"),
        F.col("game_url"),
    )


def game_links(raw_plays: DataFrame) -> DataFrame:
    """Distinct (feed id, play game id) pairs, the feed id read as a long."""
    return raw_plays.select(
        int_or_zero("old_game_id").alias("feed_game_id"), F.col("game_id")
    ).distinct()


def reconcile_feed_scores(typed_feed: DataFrame, games: DataFrame, links: DataFrame) -> DataFrame:
    """Feed final scores against scores rolled up from plays, one row per game either side.

    Status is ``missing_in_plays`` (feed only), ``missing_in_feed`` (built only),
    ``match`` or ``mismatch``. A feed id delivered with two score versions gives two rows.
    """
    feed = typed_feed.select(
        F.col("game_id").alias("feed_game_id"),
        F.col("home_score").alias("feed_home_score"),
        F.col("away_score").alias("feed_away_score"),
    ).distinct()
    built = games.select(
        "game_id", F.col("home_score").alias("built_home_score"), F.col("away_score").alias("built_away_score")
    ).join(links.withColumnRenamed("feed_game_id", "link_id"), "game_id", "left")
    both = feed.join(built, feed["feed_game_id"] == built["link_id"], "full_outer")
    status = (
        F.when(F.col("game_id").isNull(), "missing_in_plays")
        .when(F.col("feed_game_id").isNull(), "missing_in_feed")
        .when(
            (F.col("feed_home_score") == F.col("built_home_score"))
            & (F.col("feed_away_score") == F.col("built_away_score")),
            "match",
        )
        .otherwise("mismatch")
    )
    return both.select(
        "feed_game_id", "game_id", "feed_home_score", "feed_away_score",
        "built_home_score", "built_away_score", status.alias("status"),
    )
