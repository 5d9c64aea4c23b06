"""Names of rosters linked to ids of plays; players are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridiron.jobs import audits
from gridiron.operators import linkage
from gridiron.operators.staging import PLAYER_ID_COLUMNS, PLAYER_ID_NAME_PAIRS, stage_rosters_typed
from gridiron.plans.warehouse import Warehouse

_COLUMNS = [c for pair in PLAYER_ID_NAME_PAIRS for c in pair]
ROSTER = "season_nbr long, team_code string, player_name string, position_code string, player_id string"


def _plays(spark, told: list[tuple[str, str, str, str]], times: int = 20):
    """Plays of season 2020 of which each names one player: offense, role, id and name."""
    rows = []
    for team, role, player, name in told:
        named = {f"{role}_player_id": player, f"{role}_player_name": name}
        sides = (team, "OPP") if role in linkage.OFFENSE_ROLES else ("OPP", team)
        rows += [(2020, *sides, *(named.get(c) for c in _COLUMNS))] * times
    return spark.createDataFrame(rows, "season_nbr long, off_team_code string, def_team_code string, " + ", ".join(f"{c} string" for c in _COLUMNS))


def test_differently_written_names_are_linked(spark):
    people = [
        ("André O'Neil Jr.", "WR", "receiver", "00-1", "A.Oneil"),
        ("Jo-Ann Müller", "QB", "passer", "00-2", "Joann Muller"),
        ("Sam Lee", "RB", "rusher", "00-3", "S.Lee"),
        ("Seth Lee", "CB", "solo_tackle_1", "00-4", "S.Lee"),
        ("Bob Stone", "K", "kicker", "00-5", "Bob Stone"),
        ("Bill Stone", "LB", "solo_tackle_2", "00-6", "Bill Stone"),
    ]
    plays = _plays(spark, [("KC", role, player, name) for _, _, role, player, name in people] + [("DEN", "passer", "00-7", "T.Else")])
    rows = [(2020, "KC", name, position, "00-9999999") for name, position, *_ in people]
    rows += [rows[0], (2020, "KC", "Tim Else", "QB", None), (2019, "KC", "Sam Lee", "RB", None), (2020, "KC", None, "QB", None), (2020, "KC", "  ", "QB", None)]
    rows += [(2020, None, "Sam Lee", "RB", None), (2020, "KC", "Nobody", None, None)]
    found = {tuple(r)[:3]: (r.player_id, r.match_probability) for r in linkage.link_names(spark.createDataFrame(rows, ROSTER), plays).collect()}
    assert len(found) == len(people) + 4
    for name, _, _, player, _ in people:
        assert found[2020, "KC", name][0] == player and 0.5 < found[2020, "KC", name][1] <= 1
    for nobody in ((2020, "KC", "Tim Else"), (2019, "KC", "Sam Lee"), (2020, None, "Sam Lee"), (2020, "KC", "Nobody")):
        assert found[nobody] == (None, None)
    assert linkage.link_names(spark.createDataFrame([], ROSTER), plays).count() == 0


def test_weights_tell_two_kinds_of_pairs_apart():
    # Nine tenths of the matches agree in each feature, a tenth of the other pairs do.
    counts = {(a, b, c): round(1000 * (share(0.9) * 0.3 + share(0.1) * 0.7)) for a in (0, 2) for b in (0, 2) for c in (0, 2)
              for share in [lambda p: p ** ([a, b, c].count(2)) * (1 - p) ** ([a, b, c].count(0))]}
    odds = linkage.learn_weights(counts)
    assert odds[2, 2, 2] == pytest.approx(9**3 * 0.3 / 0.7, rel=0.25)
    assert odds[0, 0, 0] == pytest.approx(9**-3 * 0.3 / 0.7, rel=0.25)


def test_links_agree_with_the_ids_that_rosters_hold(spark, small_dir):
    warehouse = Warehouse.shared(spark, small_dir)
    ids = F.explode(F.array_distinct(F.array_compact(F.array(*PLAYER_ID_COLUMNS))))
    plays = warehouse.staged.select("season_nbr", "off_team_code", "def_team_code", ids.alias("known"))
    seen = plays.select("season_nbr", F.explode(F.array("off_team_code", "def_team_code")).alias("team_code"), "known").distinct()
    rosters = stage_rosters_typed(warehouse.raw_rosters).groupBy(*linkage.IDENTITY).agg(F.collect_set("player_id").alias("ids"))
    known = rosters.where("size(ids) = 1 AND ids[0] LIKE '00-%'").withColumn("known", F.col("ids")[0]).join(seen, ["season_nbr", "team_code", "known"])
    found = known.join(audits.link_roster_names_to_plays(spark, small_dir), linkage.IDENTITY)
    n, right, wrong = found.agg(F.count("*"), F.count_if(F.col("player_id") == F.col("known")), F.count_if(F.col("player_id") != F.col("known"))).first()
    assert n > 500 and right >= 0.95 * n and wrong <= 0.02 * n
