from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import duck
from gridiron.operators import models, ratings
from gridiron.plans.warehouse import Warehouse


def _newton(x: np.ndarray, y: np.ndarray, prior: np.ndarray | None = None) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        if prior is not None:
            grad -= prior @ beta
            hess += prior
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_logistic_fit_matches_brute_force_newton(spark):
    rng = np.random.default_rng(5)
    d = rng.uniform(18, 60, 3000)
    y = (rng.uniform(size=3000) < 1 / (1 + np.exp(-(5 - 0.1 * d)))).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(d, y)], "kick_distance_yards double, successful_field_goals double")
    fit = models.fit_logistic(df, "successful_field_goals", ["kick_distance_yards"])
    x = np.column_stack([np.ones_like(d), d])
    want = _newton(x, y)
    assert np.allclose(fit.coefficients, want, atol=1e-8)
    p = 1 / (1 + np.exp(-x @ want))
    assert fit.log_loss == pytest.approx(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)), abs=1e-10)
    assert (fit.n_rows, fit.positives) == (3000, int(y.sum()))


def test_least_squares_ratings_match_numpy(spark, mid_dir):
    games = Warehouse(spark, mid_dir).game_rollup.where("season_type_code = 'REG'")
    got = {(r.season_nbr, r.team_code): r.rating for r in ratings.team_ratings_least_squares(games).collect()}
    rows = games.select("season_nbr", "home_team_code", "away_team_code", "home_score", "away_score").collect()
    for season in {r.season_nbr for r in rows}:
        sub = [r for r in rows if r.season_nbr == season]
        teams = sorted({r.home_team_code for r in sub} | {r.away_team_code for r in sub})
        idx = {t: i for i, t in enumerate(teams)}
        a = np.zeros((len(sub), len(teams)))
        b = np.zeros(len(sub))
        for k, r in enumerate(sub):
            a[k, idx[r.home_team_code]] += 1
            a[k, idx[r.away_team_code]] -= 1
            b[k] = r.home_score - r.away_score
        # The minimum-norm least-squares solution sums to zero on every connected group.
        want = np.linalg.lstsq(a, b, rcond=None)[0]
        for t, i in idx.items():
            assert got[(season, t)] == pytest.approx(want[i], abs=1e-6)


def test_elo_matches_sequential_replay(spark, mid_dir):
    games = Warehouse(spark, mid_dir).game_rollup
    got = {(r.season_nbr, r.team_code): (r.final_rating, r.games) for r in ratings.elo_team_ratings(games).collect()}
    rows = sorted(games.collect(), key=lambda r: (r.season_nbr, r.game_date, r.game_id))
    rating, played = {}, {}
    for r in rows:
        h, a = (r.season_nbr, r.home_team_code), (r.season_nbr, r.away_team_code)
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if r.home_score > r.away_score else 0.5 if r.home_score == r.away_score else 0.0
        rating[h] = rh + 20 * (s - e)
        rating[a] = rating.get(a, 1500.0) - 20 * (s - e)
        played[h] = played.get(h, 0) + 1
        played[a] = played.get(a, 0) + 1
    assert set(got) == set(rating)
    for k in rating:
        assert got[k][0] == pytest.approx(rating[k], abs=1e-9)
        assert got[k][1] == played[k]
