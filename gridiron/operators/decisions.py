"""What teams gain by their choices: next points after fourth downs, win probability, kickers.

Game situations come from windows over one game's plays at a time; models are fitted by
sums over all rows (see :mod:`gridiron.operators.models`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.operators.models import fit_logistic

CHOICE_COLUMNS = [
    "game_id", "play_id", "quarter", "down", "yards_to_go", "yardline_100", "play_type", "is_home_team",
    "total_home_score", "total_away_score",
]
WIN_COLUMNS = [
    "play_key", "game_id", "play_id", "quarter", "game_seconds_remaining", "is_home_team", "total_home_score",
    "total_away_score",
]
SKILL_PRIOR_SD = 0.5
CURVE_YARDS = range(18, 71)


def fourth_down_choice_values(plays: DataFrame) -> DataFrame:
    """Mean next points after going for it, kicking or punting, per field position and distance.

    The next points are those of the first score in the same half, from the fourth down
    itself on: positive for its offense, negative for the opponent, 0 if nobody scores.
    Copies of a play count once, with the greatest value of each column.
    """
    one = plays.repartition("game_id").groupBy("game_id", "play_id").agg(*(F.max(c).alias(c) for c in CHOICE_COLUMNS[2:]))
    game = Window.partitionBy("game_id").orderBy("play_id")
    one = one.withColumns({side: F.coalesce(F.max(f"total_{side}_score").over(game), F.lit(0)) for side in ("home", "away")})
    rise = lambda side: F.col(side) - F.coalesce(F.lag(side).over(game), F.lit(0))
    one = one.withColumns({
        "home_rise": rise("home"),
        "away_rise": rise("away"),
        "half": F.when(F.col("quarter") <= 2, 1).when(F.col("quarter") <= 4, 2).otherwise(3),
    })
    scored = F.when((F.col("home_rise") != 0) | (F.col("away_rise") != 0), F.col("home_rise") - F.col("away_rise"))
    from_here_on = Window.partitionBy("game_id", "half").orderBy(F.desc("play_id")).rowsBetween(Window.unboundedPreceding, 0)
    home_gain = F.coalesce(F.last(scored, ignorenulls=True).over(from_here_on), F.lit(0))
    choice = F.when(F.col("play_type").isin("run", "pass"), "go").when(F.col("play_type").isin("field_goal", "punt"), F.col("play_type"))
    valued = one.withColumns({"home_gain": home_gain, "choice": choice}).where("down = 4 AND choice IS NOT NULL")
    band = (F.floor(F.col("yardline_100") / 10) * 10).cast("long")
    return valued.groupBy(band.alias("yardline_band"), "yards_to_go", "choice").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.avg(F.when(F.col("is_home_team"), F.col("home_gain")).otherwise(-F.col("home_gain"))).alias("mean_next_points"),
    )


def win_probability(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Home team's probability of winning after each play.

    A logistic model of the home side's margin, the share of the game played, their product
    and possession, fitted to all plays of games with a winner. Raises if the data has no
    unique finite fit. Plays of level games are judged as well.
    """
    described = plays.withColumns({
        "margin": (F.col("total_home_score") - F.col("total_away_score")).cast("double"),
        "played": F.when(F.col("quarter") >= 5, 1.0).otherwise(1 - F.col("game_seconds_remaining") / 3600),
        "home_ball": F.when(F.col("is_home_team"), 1.0).otherwise(0.0),
    }).withColumn("margin_played", F.col("margin") * F.col("played"))
    features = ["margin", "played", "margin_played", "home_ball"]
    decided = games.where("home_score != away_score").select("game_id", (F.col("home_score") > F.col("away_score")).alias("home_won"))
    fit = fit_logistic(described.join(decided, "game_id"), "home_won", features)
    linear = sum((F.lit(float(b)) * F.col(f) for b, f in zip(fit.coefficients[1:], features)), F.lit(float(fit.coefficients[0])))
    return described.select("play_key", "game_id", "play_id", (1 / (1 + F.exp(-linear))).alias("home_win_probability"))


def kicker_distance_curve(field_goals: DataFrame, skill_sd: float = SKILL_PRIOR_SD) -> DataFrame:
    """Make probability of each kicker at each distance, drawn towards the league's.

    The league's curve is the logistic model of a make by distance. A kicker shifts it by a
    skill with a normal prior (mean 0, ``skill_sd``), updated by all the kicker's kicks;
    ``make_probability`` is the posterior mean. Kicks are summed per kicker and distance
    first, so a kicker's group has one row per distance.
    """
    league = fit_logistic(field_goals, "successful_field_goals", ["kick_distance_yards"]).coefficients
    yards = np.array(CURVE_YARDS)

    def makes(logit: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-logit))

    def curve(kicks: pd.DataFrame) -> pd.DataFrame:
        known = kicks.dropna(subset=["yards"])
        base = league[0] + league[1] * known["yards"].to_numpy(float)
        n, made = known["kicks"].to_numpy(float), known["made"].to_numpy(float)

        def log_posterior(skill: np.ndarray) -> np.ndarray:
            logit = base + skill[:, None]
            return logit @ made - np.logaddexp(0, logit) @ n - skill**2 / (2 * skill_sd**2)

        # The posterior has one peak: find it on ever finer grids, then integrate around it.
        centre, width = 0.0, 40 * skill_sd
        for _ in range(12):
            grid = np.linspace(centre - width, centre + width, 81)
            centre, width = grid[log_posterior(grid).argmax()], width / 10
        p = makes(base + centre)
        spread = 1 / np.sqrt(1 / skill_sd**2 + n @ (p * (1 - p)))
        reach = min(8 * skill_sd, 40 * spread)
        grid = np.linspace(centre - reach, centre + reach, 2001)
        weight = log_posterior(grid)
        weight = np.exp(weight - weight.max())
        league_logit = league[0] + league[1] * yards
        return pd.DataFrame({
            "kicker_player_id": kicks["kicker_player_id"].iloc[0],
            "distance_yards": yards,
            "attempts": int(kicks["kicks"].sum()),
            "league_probability": makes(league_logit),
            "make_probability": weight @ makes(grid[:, None] + league_logit) / weight.sum(),
        })

    kicks = field_goals.where("kicker_player_id IS NOT NULL").groupBy("kicker_player_id", F.col("kick_distance_yards").alias("yards"))
    summed = kicks.agg(F.count(F.lit(1)).alias("kicks"), F.sum("successful_field_goals").alias("made"))
    schema = "kicker_player_id string, distance_yards long, attempts long, league_probability double, make_probability double"
    return summed.groupBy("kicker_player_id").applyInPandas(curve, schema)
