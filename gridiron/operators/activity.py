"""Rolling activity from mergeable daily summaries.

A day's summary holds sketches of its players and its yards, which merge into those of any
longer period. Plays are read once, when their day is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.operators.reports import distinct_plays
from gridiron.operators.staging import PLAYER_ID_COLUMNS

MONTHS = 12
#: Sketch sizes: about 0.3% standard error for players, 0.2% of the ranks for yards.
PLAYER_BITS = 16
YARDS_K = 2000
_COUNTS = ["n_plays", "n_attempts"]


def daily_summaries(staged: DataFrame) -> DataFrame:
    """One row per game day: distinct plays, pass and rush attempts, and sketches of players and yards."""
    plays = distinct_plays(staged, "game_date", "yards_gained", "is_pass_attempt", "is_rush_attempt", *PLAYER_ID_COLUMNS)
    attempt = F.col("is_pass_attempt") | F.col("is_rush_attempt")
    ids = F.array_distinct(F.array_compact(F.array(*PLAYER_ID_COLUMNS)))
    rows = plays.select("game_date", attempt.alias("attempt"), F.when(attempt, F.col("yards_gained")).alias("yards"), F.posexplode_outer(ids).alias("place", "player"))
    first = F.coalesce("place", F.lit(0)) == 0  # a play's other rows only name more players
    return rows.groupBy("game_date").agg(
        F.count_if(first).alias("n_plays"),
        F.count_if(first & F.col("attempt")).alias("n_attempts"),
        F.hll_sketch_agg("player", PLAYER_BITS).alias("players"),
        F.kll_sketch_agg_bigint(F.when(first, F.col("yards")), YARDS_K).alias("yards"),
    )


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    merged = [F.hll_union_agg("players").alias("players"), F.kll_merge_agg_bigint("yards", YARDS_K).alias("yards")]
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in _COUNTS), *merged)


def rolling_activity(summaries: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per calendar month with plays: its plays, and players, attempts and typical yards of the ``months`` ending with it."""
    monthly = _merged(summaries.where("n_plays > 0").withColumn("month_start", F.trunc("game_date", "month")), "month_start")
    reach = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    rolled = _merged(monthly.select("*", reach.alias("ahead")).withColumn("month_start", F.add_months("month_start", F.col("ahead"))), "month_start")
    quantile = lambda q: F.when(F.col("n_attempts") > 0, F.kll_sketch_get_quantile_bigint("yards", F.lit(q)))
    return monthly.select("month_start", "n_plays").join(rolled.drop("n_plays"), "month_start").select(
        "month_start",
        "n_plays",
        F.hll_sketch_estimate("players").cast("double").alias("approx_players"),
        "n_attempts",
        quantile(0.5).alias("yards_p50"),
        quantile(0.9).alias("yards_p90"),
    )
