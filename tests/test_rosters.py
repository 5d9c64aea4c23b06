from __future__ import annotations

import pytest

from gridiron.operators import reports

# Made-up players and plays; ids, names and teams are invented for these tests.
ROSTERS = (
    "season_nbr long, player_id string, player_name string, team_code string, position_code string, "
    "jersey_number string, player_height string, player_weight string"
)
PLAYS = (
    "passer_player_id string, passer_player_name string, receiver_player_id string, receiver_player_name string, "
    "home_team_code string, season_nbr long"
)


def test_roster_reports(spark):
    bridge = spark.createDataFrame(
        [(2020, "a", "A", "KC", "QB"), (2020, "a", "A", "SF", "QB"), (2021, "a", "A", "SF", "QB"), (2020, "b", "B", "KC", "FB"),
         (2020, "c", "C", "KC", None), (2020, "d", "D", "KC", "NT")],
        "season_nbr long, player_id string, player_name string, team_code string, position_code string",
    )
    pivot = {(r.season_nbr, r.team_code): r for r in reports.roster_position_pivot(bridge).collect()}
    kc = pivot[(2020, "KC")]
    assert (kc.qb, kc.rb, kc.wr, kc.defense, kc.other, kc.total) == (1, 1, 0, 1, 1, 4)
    spans = {r.player_id: r for r in reports.player_career_spans(bridge).collect()}
    a = spans["a"]
    assert (a.first_season, a.last_season, a.n_seasons, a.n_teams, a.teams) == (2020, 2021, 2, 2, ["KC", "SF"])
    moved = [tuple(r) for r in reports.player_multi_team_seasons(bridge).select("season_nbr", "player_id", "n_teams").collect()]
    assert moved == [(2020, "a", 2)]
