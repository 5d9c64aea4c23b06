"""Teams' form before each game, and forecasts made from it alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions import franchise_code

FORM_DAYS = 365
SIDES = ("home", "away")


def game_form(games: DataFrame, days: int = FORM_DAYS) -> DataFrame:
    """Each game with both teams' results of the ``days`` days before it; the same day never counts.

    A team's results are first summed per day. The form is then a sliding sum over a team's game
    days, whose number doesn't grow with the number of games, and no game is joined to the earlier
    ones. Without earlier games the counts are 0 and the other values NULL.
    """
    game = games.select(
        "game_id", "game_date", "season_nbr", *(franchise_code(F.upper(f"{s}_team_code")).alias(f"{s}_team") for s in SIDES), "home_score", "away_score"
    )
    margin = F.col("home_score") - F.col("away_score")
    played = F.array(*(F.struct(F.col(f"{s}_team").alias("team"), (margin if s == "home" else -margin).alias("margin")) for s in SIDES))
    day = F.datediff("game_date", F.lit("1970-01-01").cast("date"))
    per_day = game.select("game_date", F.explode(played).alias("p")).groupBy("p.team", "game_date").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("p.margin") > 0).alias("wins"), F.sum("p.margin").alias("margin"), F.count("p.margin").alias("scored")
    )
    before = Window.partitionBy("team").orderBy(day).rangeBetween(-days, -1)
    form = per_day.select(
        "team",
        "game_date",
        F.coalesce(F.sum("games").over(before), F.lit(0)).alias("games"),
        F.coalesce(F.sum("wins").over(before), F.lit(0)).alias("wins"),
        (F.sum("margin").over(before) / F.sum("scored").over(before)).alias("mean_margin"),
        F.datediff("game_date", F.max("game_date").over(before)).cast("long").alias("rest_days"),
    )
    for side in SIDES:
        own = form.select(F.col("team").alias(f"{side}_team"), "game_date", *(F.col(c).alias(f"{side}_{c}") for c in form.columns[2:]))
        game = game.join(own, [f"{side}_team", "game_date"], "left")
    measures = [f"{side}_{c}" for side in SIDES for c in form.columns[2:]]
    filled = {c: F.coalesce(c, F.lit(0)) for c in measures if c.endswith(("_games", "_wins"))}
    return game.withColumns(filled).select("game_id", "game_date", "season_nbr", "home_team", "away_team", *measures, "home_score", "away_score")


def pregame_forecasts(form: DataFrame, turns: int = 100) -> DataFrame:
    """The home team's chance of winning each game, by a model refitted for every season.

    P(home win) = 1 / (1 + exp(-(b0 + b1 * x))), where x is how much better the home team's mean
    margin is. A season's b0 and b1 are fitted by Newton's method to all earlier seasons' games
    with a winner, each with a normal prior of variance 1. All seasons are fitted at once: a turn
    is one pass over the games and brings back six sums per season. ``form``: a stored table.
    """
    mean = lambda side: F.coalesce(f"{side}_mean_margin", F.lit(0.0))
    margin = F.col("home_score") - F.col("away_score")
    games = form.select("game_id", "season_nbr", (mean("home") - mean("away")).alias("x"), F.when(margin != 0, margin > 0).alias("home_won"))
    seasons = sorted(r[0] for r in form.select("season_nbr").distinct().where("season_nbr IS NOT NULL").collect())[1:]
    fitted, counts = {s: np.zeros(2) for s in seasons}, dict.fromkeys(seasons, 0)
    table = lambda: F.array(*(F.struct(F.lit(s).alias("season"), F.lit(float(b[0])).alias("b0"), F.lit(float(b[1])).alias("b1")) for s, b in fitted.items()))
    chance = lambda b0, b1: 1 / (1 + F.exp(-(b0 + b1 * F.col("x"))))
    for _ in range(turns if seasons else 0):
        later = games.where("home_won IS NOT NULL").select("x", F.col("home_won").cast("int").alias("y"), "season_nbr", F.explode(table()).alias("m"))
        later = later.where("season_nbr < m.season").withColumn("p", chance(F.col("m.b0"), F.col("m.b1")))
        gap, weight = F.col("y") - F.col("p"), F.col("p") * (1 - F.col("p"))
        values = [gap, gap * F.col("x"), weight, weight * F.col("x"), weight * F.col("x") ** 2]
        moved = 0.0
        for row in later.groupBy("m.season").agg(F.count(F.lit(1)).alias("n"), *(F.sum(v).alias(f"s{i}") for i, v in enumerate(values))).collect():
            b = fitted[row["season"]]
            step = np.linalg.solve([[row["s2"] + 1, row["s3"]], [row["s3"], row["s4"] + 1]], np.array([row["s0"], row["s1"]]) - b)
            fitted[row["season"]], counts[row["season"]] = b + step, row["n"]
            moved = max(moved, np.abs(step).max())
        if moved < 1e-10:
            break
    else:
        if seasons:
            raise RuntimeError(f"the forecast model did not converge in {turns} turns")
    if not seasons:
        table = lambda: F.array().cast("array<struct<season:bigint,b0:double,b1:double>>")
    trained = F.create_map(*(F.lit(v) for s in seasons for v in (s, counts[s]))) if seasons else F.lit(None).cast("map<bigint,bigint>")
    own = games.select("*", F.explode(F.filter(table(), lambda m: m["season"] == F.col("season_nbr"))).alias("m"))
    return own.select(
        "game_id", "season_nbr", trained[F.col("season_nbr")].cast("long").alias("train_games"),
        chance(F.col("m.b0"), F.col("m.b1")).alias("home_win_probability"), "home_won",
    )
