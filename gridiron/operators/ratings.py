"""Team strength ratings: least-squares margins and Elo.

Least squares never gathers games: each season's normal equations are summed by
Spark into one entry per (team, opponent) pair, so a season's solve sees at most
teams² numbers whatever the number of games. Elo is sequential by nature: each
season's games are replayed in date order inside one task, carrying only the five
columns the update needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGULAR_SEASON = "REG"


def _sides(games: DataFrame) -> DataFrame:
    """Each game twice, from the home and from the away team's side."""
    margin = (F.col("home_score") - F.col("away_score")).cast("double")
    return games.select(
        "season_nbr",
        F.explode(F.array(
            F.struct(F.col("home_team_code").alias("team_code"), F.col("away_team_code").alias("opp_code"),
                     margin.alias("margin")),
            F.struct(F.col("away_team_code").alias("team_code"), F.col("home_team_code").alias("opp_code"),
                     (-margin).alias("margin")),
        )).alias("s"),
    ).select("season_nbr", "s.team_code", "s.opp_code", "s.margin")


_SOLVE_SCHEMA = "season_nbr long, team_code string, rating double"


def _solve_season(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from its pair counts and margin sums.

    Solves the normal equations L r = b, with L the graph Laplacian of games
    between teams and b each team's summed margin. The minimum-norm solution is
    orthogonal to every connected group's indicator, so each group's ratings sum
    to zero, which makes them unique.
    """
    season = int(pdf["season_nbr"].iloc[0])
    teams = sorted(set(pdf["team_code"].dropna()) | set(pdf["opp_code"].dropna()))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    lap = np.zeros((n, n))
    rhs = np.zeros(n)
    for team, opp, games, margin in pdf[["team_code", "opp_code", "games", "margin_sum"]].itertuples(index=False):
        i, j = idx[team], idx[opp]
        lap[i, i] += games
        lap[i, j] -= games
        rhs[i] += margin
    ratings = np.zeros(n)
    # Solve each connected group on its own, projecting out its constant vector.
    seen = np.zeros(n, dtype=bool)
    adjacency = (lap != 0) & ~np.eye(n, dtype=bool)
    for start in range(n):
        if seen[start]:
            continue
        group, stack = [], [start]
        seen[start] = True
        while stack:
            k = stack.pop()
            group.append(k)
            for m in np.nonzero(adjacency[k])[0]:
                if not seen[m]:
                    seen[m] = True
                    stack.append(m)
        g = np.array(sorted(group))
        sub = lap[np.ix_(g, g)]
        ones = np.ones((len(g), 1)) / np.sqrt(len(g))
        # (L + 11ᵀ) is invertible on a connected group and returns the sum-zero solution.
        ratings[g] = np.linalg.solve(sub + ones @ ones.T, rhs[g] - ones[:, 0] * (ones[:, 0] @ rhs[g]))
    return pd.DataFrame({"season_nbr": season, "team_code": teams, "rating": ratings})


def team_ratings_least_squares(games: DataFrame, season_type: str = REGULAR_SEASON) -> DataFrame:
    """Per-season ratings r minimising Σ (home − away score − (r_home − r_away))².

    Ratings of every group of teams connected by games sum to zero. Also returns
    games played and mean own-minus-opponent margin.
    """
    sides = _sides(games.where(F.col("season_type_code") == season_type))
    pairs = sides.groupBy("season_nbr", "team_code", "opp_code").agg(
        F.count(F.lit(1)).cast("double").alias("games"), F.sum("margin").alias("margin_sum")
    )
    ratings = pairs.groupBy("season_nbr").applyInPandas(_solve_season, _SOLVE_SCHEMA)
    stats = sides.groupBy("season_nbr", "team_code").agg(
        F.count(F.lit(1)).alias("games"), F.avg("margin").alias("mean_margin")
    )
    return ratings.join(stats, ["season_nbr", "team_code"], "inner").select(
        "season_nbr", "team_code", "rating", "games", "mean_margin"
    )


ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

_ELO_SCHEMA = "season_nbr long, team_code string, final_rating double, games long"


def _replay_games(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay games sorted by season, date and id; only ratings are kept between batches."""
    season: int | None = None
    rating: dict[str, float] = {}
    played: dict[str, int] = {}

    def finished() -> pd.DataFrame:
        teams = sorted(rating)
        return pd.DataFrame({
            "season_nbr": season,
            "team_code": teams,
            "final_rating": [rating[t] for t in teams],
            "games": [played[t] for t in teams],
        })

    for frame in frames:
        for of, home, away, hs, as_ in frame.itertuples(index=False):
            if of != season:
                if rating:
                    yield finished()
                season, rating, played = of, {}, {}
            rh = rating.get(home, ELO_START)
            ra = rating.get(away, ELO_START)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / ELO_SCALE))
            score = 1.0 if hs > as_ else (0.5 if hs == as_ else 0.0)
            delta = ELO_K * (score - expected)
            rating[home] = rh + delta
            rating[away] = rating.get(away, ELO_START) - delta
            played[home] = played.get(home, 0) + 1
            played[away] = played.get(away, 0) + 1
    if rating:
        yield finished()


def elo_team_ratings(games: DataFrame) -> DataFrame:
    """Elo ratings at the end of each season, every team starting at 1500.

    Games are replayed per season in order of date, then game id. Each task streams
    its seasons' games in that order and holds the teams' ratings alone.
    """
    ordered = games.repartition("season_nbr").sortWithinPartitions("season_nbr", "game_date", "game_id")
    narrow = ordered.select("season_nbr", "home_team_code", "away_team_code", "home_score", "away_score")
    return narrow.mapInPandas(_replay_games, _ELO_SCHEMA)
