"""Score progression within games: scoring plays, lead changes, points by quarter.

Each game's plays are ordered by play id with a window partitioned by game, so a
task holds one game's plays at a time (a few hundred rows), never a season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Columns of the staged plays that the score progression reads.
SCORE_COLUMNS = ["game_id", "play_id", "home_team_code", "away_team_code", "quarter", "total_home_score", "total_away_score"]


def score_after_each_play(plays: DataFrame) -> DataFrame:
    """Each (game, play id) with the score after it and before it.

    Scores only rise, so copies of a play that disagree count with the higher score
    of each side. The score before the first play of a game is 0-0.
    """
    # One shuffle by game serves the grouping and the window below; copies of a
    # play are rare, so a map-side combine would save little.
    scores = plays.repartition("game_id").groupBy("game_id", "play_id").agg(
        *(F.max(c).alias(c) for c in SCORE_COLUMNS if c not in ("game_id", "play_id"))
    )
    w = Window.partitionBy("game_id").orderBy("play_id")
    return scores.select(
        "game_id", "play_id", "home_team_code", "away_team_code", "quarter",
        F.coalesce(F.lag("total_home_score").over(w), F.lit(0)).cast("long").alias("home_before"),
        F.coalesce(F.lag("total_away_score").over(w), F.lit(0)).cast("long").alias("away_before"),
        F.col("total_home_score").alias("home_after"),
        F.col("total_away_score").alias("away_after"),
    )


def scoring_plays(plays: DataFrame, with_quarter: bool = False) -> DataFrame:
    """Every play after which the game's score changed, with the score before and after.

    With ``with_quarter`` the play's quarter (equal for all copies of a play) is kept.
    """
    s = score_after_each_play(plays)
    changed = (F.col("home_after") != F.col("home_before")) | (F.col("away_after") != F.col("away_before"))
    points = (F.col("home_after") + F.col("away_after")) - (F.col("home_before") + F.col("away_before"))
    scorer = (
        F.when(F.col("home_after") > F.col("home_before"), F.col("home_team_code"))
        .when(F.col("away_after") > F.col("away_before"), F.col("away_team_code"))
    )
    cols = [
        "game_id", "play_id", "home_before", "away_before", "home_after", "away_after",
        points.alias("points"), scorer.alias("scoring_team_code"),
    ]
    return s.where(changed).select(*cols, *(["quarter"] if with_quarter else []))


def lead_changes(plays: DataFrame) -> DataFrame:
    """Lead changes, ties after the start and final margin per game.

    A lead change is a switch of the leading side, ignoring ties in between; a tie
    counts when the score becomes level after being unequal.
    """
    s = score_after_each_play(plays)
    leader = F.signum(F.col("home_after") - F.col("away_after")).cast("int")
    w = Window.partitionBy("game_id").orderBy("play_id", "home_after", "away_after")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    per_play = s.select(
        "game_id", "play_id", "home_after", "away_after",
        leader.alias("leader"),
        F.coalesce(F.lag(leader).over(w), F.lit(0)).alias("prev_leader"),
        F.last(F.when(leader != 0, leader), ignorenulls=True).over(before).alias("last_leader"),
    )
    order = F.struct("play_id", "home_after", "away_after")
    return per_play.groupBy("game_id").agg(
        F.count_if(
            (F.col("leader") != 0) & F.col("last_leader").isNotNull() & (F.col("leader") != F.col("last_leader"))
        ).cast("long").alias("lead_changes"),
        F.count_if((F.col("leader") == 0) & (F.col("prev_leader") != 0)).cast("long").alias("ties_after_start"),
        F.max_by(F.col("home_after") - F.col("away_after"), order).cast("long").alias("final_margin"),
    )


QUARTERS = {"q1": 1, "q2": 2, "q3": 3, "q4": 4}
OVERTIME_FROM_QUARTER = 5


def quarter_scoring_pivot(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Points per game and team in each quarter, one column per quarter.

    The rise in each side's score on scoring plays is credited to the quarter of
    the play; every game's home and away teams get a row, zeros where none.
    """
    changes = scoring_plays(plays, with_quarter=True)
    sides = F.explode(F.array(
        F.struct(F.lit("home").alias("side"), (F.col("home_after") - F.col("home_before")).alias("rise")),
        F.struct(F.lit("away").alias("side"), (F.col("away_after") - F.col("away_before")).alias("rise")),
    )).alias("r")
    rises = changes.select("game_id", "quarter", sides).select("game_id", "quarter", "r.side", "r.rise")
    q = F.col("quarter")
    per_side = rises.groupBy("game_id", "side").agg(
        *[F.sum(F.when(q == n, F.col("rise")).otherwise(0)).alias(name) for name, n in QUARTERS.items()],
        F.sum(F.when(q >= OVERTIME_FROM_QUARTER, F.col("rise")).otherwise(0)).alias("overtime"),
    )
    teams = games.select(
        "game_id",
        F.explode(F.array(
            F.struct(F.lit("home").alias("side"), F.col("home_team_code").alias("team_code")),
            F.struct(F.lit("away").alias("side"), F.col("away_team_code").alias("team_code")),
        )).alias("t"),
    ).select("game_id", "t.side", "t.team_code")
    cols = list(QUARTERS) + ["overtime"]
    out = teams.join(per_side, ["game_id", "side"], "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    return out.select("game_id", "team_code", *filled).withColumn(
        "total", sum((F.col(c) for c in cols), F.lit(0)).cast("long")
    )
