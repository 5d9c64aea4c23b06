"""Form, forecasts, expected points and recurring calls against plain Python over the dirty tables."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from gridiron.jobs import situations as J
from gridiron.operators import form
from gridiron.operators.drives import recurring_calls
from gridiron.plans.storage import new_workspace
from gridiron.plans.warehouse import Warehouse

GAME = "game_id string, game_date date, season_nbr long, home_team_code string, away_team_code string, home_score long, away_score long"


def _form(games, team: str, day) -> tuple:
    own = [
        (g.game_date, (g.home_score - g.away_score) * (1 if side == "home" else -1))
        for g in games for side in ("home", "away")
        if g[f"{side}_team"] == team and 1 <= (day - g.game_date).days <= 365
    ]
    margins = [m for _, m in own]
    return (len(own), sum(m > 0 for m in margins), sum(margins) / len(own) if own else None, (day - max(d for d, _ in own)).days if own else None)


def test_form_counts_earlier_days_only(spark):
    rows = [
        ("a", "2020-01-01", 2019, "KC", "jac", 10, 3), ("b", "2020-12-31", 2020, "KC", "JAX", 0, 7), ("c", "2020-12-31", 2020, "DEN", "KC", 3, 3),
        ("d", "2021-01-01", 2020, "JAC", "KC", 1, 2), ("e", "2021-01-01", 2020, "NYJ", "NE", 1, 1),
    ]
    games = spark.createDataFrame(rows, GAME.replace("date,", "string,", 1)).selectExpr(*(f"CAST({f.split()[0]} AS {f.split()[1]}) {f.split()[0]}" for f in GAME.split(", ")))
    found = {r.game_id: tuple(r)[3:13] for r in form.game_form(games).collect()}
    assert found["a"] == ("KC", "JAX", 0, 0, None, None, 0, 0, None, None)
    assert found["b"] == ("KC", "JAX", 1, 1, 7.0, 365, 1, 0, -7.0, 365)
    assert found["d"] == ("JAX", "KC", 1, 1, 7.0, 1, 2, 0, -3.5, 1)  # game a is 366 days old
    assert found["e"][2:] == (0, 0, None, None) * 2


def test_forecasts_equal_a_direct_fit(spark, odd_dir):
    games = form.game_form(Warehouse.shared(spark, odd_dir).games).collect()
    shown = {r.game_id: tuple(r) for r in J.game_form_before_kickoff(spark, odd_dir).collect()}
    for g in games:
        assert shown[g.game_id] == (*g[:5], *_form(games, g.home_team, g.game_date), *_form(games, g.away_team, g.game_date))
    found = J.pregame_win_forecast(spark, odd_dir).collect()
    assert len(found) == sum(g.season_nbr > min(o.season_nbr for o in games) for g in games) > 0
    x = {g.game_id: (g.home_mean_margin or 0) - (g.away_mean_margin or 0) for g in games}
    for season in {r.season_nbr for r in found}:
        train = [(x[g.game_id], g.home_score > g.away_score) for g in games if g.season_nbr < season and g.home_score != g.away_score]
        a, y = np.array([(1.0, v) for v, _ in train]).reshape(-1, 2), np.array([w for _, w in train], float)
        b = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-a @ b))
            b += np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + np.eye(2), a.T @ (y - p) - b)
        for r in (r for r in found if r.season_nbr == season):
            assert r.train_games == len(train)
            assert r.home_win_probability == pytest.approx(1 / (1 + math.exp(-b[0] - b[1] * x[r.game_id])), abs=1e-7)


@pytest.fixture(scope="module")
def drives(spark, odd_dir) -> list[list[dict]]:
    """Plays per drive, copies of a play merged by each column's greatest value."""
    columns = """game_id play_id drive is_home_team down yards_to_go yardline_100 off_team_score def_team_score
        off_team_score_post def_team_score_post play_type pass_location run_location""".split()
    plays: dict[tuple, dict] = {}
    for row in Warehouse.shared(spark, odd_dir).staged.select(*columns).collect():
        old = plays.setdefault((row.game_id, row.play_id), row.asDict())
        for c in columns:
            old[c] = max((v for v in (old[c], row[c]) if v is not None), default=None)
    out = defaultdict(list)
    for _, p in sorted(plays.items()):
        out[p["game_id"], p["drive"], p["is_home_team"]].append(p)
    return list(out.values())


def test_expected_points_solve_their_equations(spark, odd_dir, drives):
    found = {tuple(r)[:3]: (r.n_plays, r.expected_points) for r in J.expected_points_by_state(spark, odd_dir).collect()}
    name = lambda p: (p["down"], "short" if p["yards_to_go"] <= 3 else "medium" if p["yards_to_go"] <= 7 else "long", p["yardline_100"] // 10 * 10)
    worth = defaultdict(list)
    for own in drives:
        for p, after in zip(own, [*own[1:], None]):
            points = p["off_team_score_post"] - p["off_team_score"] - p["def_team_score_post"] + p["def_team_score"]
            worth[name(p)].append(points + (found[name(after)][1] if after else 0))
    assert found.keys() == worth.keys()
    for state, own in worth.items():
        assert found[state] == (len(own), pytest.approx(sum(own) / len(own), abs=1e-9))


def test_recurring_calls_equal_counting_every_series(spark, odd_dir, drives):
    called = []
    for own in drives:
        names = [" ".join(filter(None, (p["play_type"], p[f"{p['play_type']}_location"]))) for p in own if p["play_type"] in ("pass", "run")]
        if names:
            called.append(names)
    found = recurring_calls(Warehouse.shared(spark, odd_dir).staged, new_workspace(spark, "test"), min_share=0.05).collect()
    counts: dict[tuple, int] = defaultdict(int)
    longest = max(len(r.calls) for r in found) + 1
    for names in called:
        for series in {s for n in range(2, longest + 1) for s in combinations(names, n)}:
            counts[series] += 1
    want = {s: n for s, n in counts.items() if n / len(called) >= 0.05}
    assert {tuple(r.calls): r.n_drives for r in found} == want and len(want) > 5
    assert all(r.share == r.n_drives / len(called) for r in found)
