"""Fourth-down choices, win probability, kicker curves and delivery changes against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from gridiron.jobs import audits
from gridiron.operators import decisions
from gridiron.operators.models import fit_logistic
from gridiron.operators.reports import FINGERPRINT
from gridiron.operators.staging import stage_plays
from gridiron.plans.warehouse import Warehouse
from gridiron.sources.tables import raw_plays, raw_redelivery


def test_data_without_a_finite_fit_is_refused(spark):
    apart = spark.createDataFrame([(float(i), i > 5) for i in range(12)], "x double, y boolean")
    with pytest.raises((ValueError, RuntimeError)):
        fit_logistic(apart, "y", ["x"])
    alike = apart.selectExpr("x", "x % 3 = 0 AS y", "2 * x AS twice")
    with pytest.raises(ValueError):
        fit_logistic(alike, "y", ["x", "twice"])


def test_kicker_curves_average_over_the_posterior(spark):
    rng = np.random.default_rng(5)
    kicks = [(k, float(d), int(rng.random() < 1 / (1 + math.exp(0.1 * d - 5 - s))))
             for k, s, n in (("a", 0.5, 400), ("b", -0.5, 30), (None, 0.0, 50), ("", 0.0, 1)) for d in rng.integers(18, 65, n)]
    table = spark.createDataFrame(kicks, "kicker_player_id string, kick_distance_yards double, successful_field_goals long")
    a, b = fit_logistic(table, "successful_field_goals", ["kick_distance_yards"]).coefficients
    got = {(r.kicker_player_id, r.distance_yards): r for r in decisions.kicker_distance_curve(table).collect()}
    assert set(got) == {(k, d) for k in ("a", "b", "") for d in range(18, 71)}
    skill = np.linspace(-5, 5, 20001)
    for kicker in ("a", "b", ""):
        own = [(d, m) for k, d, m in kicks if k == kicker]
        log = -2 * skill**2
        for d, made in own:
            log -= np.log1p(np.exp((1 - 2 * made) * (a + b * d + skill)))
        weight = np.exp(log - log.max())
        for d in (18, 45, 70):
            r = got[kicker, d]
            assert r.attempts == len(own)
            assert math.isclose(r.league_probability, 1 / (1 + math.exp(-a - b * d)), rel_tol=1e-9)
            assert math.isclose(r.make_probability, (weight / (1 + np.exp(-a - b * d - skill))).sum() / weight.sum(), rel_tol=1e-7)


@pytest.mark.parametrize("scale", ["odd_dir", "mid_dir"])
def test_redelivery_changes_match_a_comparison_of_value_sets(spark, request, scale):
    folder = request.getfixturevalue(scale)
    sides = []
    for raw in (raw_plays, raw_redelivery):
        values = defaultdict(lambda: defaultdict(set))
        for row in Warehouse.shared(spark, folder).staged.collect() if raw is raw_plays else stage_plays(raw(spark, folder)).collect():
            for c, v in row.asDict().items():
                if c != FINGERPRINT:
                    values[row.play_key][c].add(v)
        sides.append(values)
    old, new = sides
    games = {g for v in new.values() for g in v["game_id"]}
    want = {}
    for key in {*old, *new}:
        if not (old.get(key) or new[key])["game_id"] & games:
            continue
        columns = sorted(c for c in old[key] if old[key][c] != new[key][c]) if key in old and key in new and new[key] else []
        status = "added" if key not in old else "withdrawn" if not new.get(key) else "corrected"
        if status != "corrected" or columns:
            late = bool(new.get(key)) and any(d >= dt.date(2024, 1, 1) for d in new[key]["game_date"])
            want[key] = (status, columns, late)
    got = {r.play_key: (r.status, r.changed_columns, r.in_refresh_window) for r in audits.redelivery_change_report(spark, folder).collect()}
    assert got == want and {s for s, _, _ in want.values()} >= {"corrected"}
