from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows

from gridiron.jobs import quality as Q
from gridiron.jobs import refresh as J
from gridiron.jobs import reports as R
from gridiron.jobs import tables as T
from gridiron.operators import quality
from gridiron.plans.build import Batch
from gridiron.plans.refresh import incremental_refresh
from gridiron.plans.storage import new_workspace, read_table, table_path
from gridiron.sources.tables import raw_redelivery, raw_rosters


def test_full_build_then_refresh_then_report_reads_the_stored_tables(spark, mid_dir):
    root = new_workspace(spark, "quality-test")
    built = {r.table_name: r.row_count for r in T.full_build_all_tables(spark, mid_dir, root).collect()}
    assert len(built) == 10 and min(built.values()) > 0
    assert_same_rows(Q.quality_season_ranges(spark, mid_dir, root), Q.QUALITY_SEASON_RANGES_SQL, mid_dir)
    before = {tuple(r)[:3]: r.failing for r in Q.quality_report(spark, mid_dir, root).collect()}
    assert len(before) == 70

    incremental_refresh(
        spark, raw_redelivery(spark, mid_dir), raw_rosters(spark, mid_dir), root, J.AS_OF, Batch(), J.LOOKBACK_DAYS
    )
    plays = read_table(spark, table_path(root, "plays"))
    repeated = plays.groupBy("play_key").count().where("count > 1").count()
    after = {(r.table_name, r.column_name, r.check_name): r for r in Q.quality_report(spark, mid_dir, root).collect()}
    assert after[("plays", "play_key", "unique")].failing == repeated
    assert all(r.passed == (r.failing == 0) for r in after.values())

    # Reports read the same stored state.
    games = read_table(spark, table_path(root, "games")).count()
    summary = R.season_summary(spark, mid_dir, root)
    assert sum(r.n_games for r in summary.collect()) == games
    assert sorted(R.publish_report_tables(spark, mid_dir, root).collect()) == sorted(summary.collect())
    passing = read_table(spark, f"{root}/reports/player_season_passing")
    assert sorted(passing.collect(), key=str) == sorted(R.player_season_passing(spark, mid_dir, root).collect(), key=str)


def _tables(spark, **overrides):
    """Tiny tables that pass every check unless a test plants a violation."""
    d = dt.date(2023, 9, 10)
    base = {
        "dates": spark.createDataFrame(
            [(d, 2023, "REG", "REG2023", d, d, 1, "REG20231", 7, "Sunday", "Sun", 9, "September", "Sep")],
            "game_date date, season_nbr long, season_type_code string, season_code string, "
            "season_start_date date, season_type_start_date date, week_nbr long, season_week_code string, "
            "day_of_week long, day_of_week_name string, day_of_week_name_short string, month_of_year long, "
            "month_name string, month_name_short string",
        ),
        "games": spark.createDataFrame(
            [("g1", d, 2023, "REG", 1, "KC", "JAX", 21, 17)],
            "game_id string, game_date date, season_nbr long, season_type_code string, week_nbr long, "
            "home_team_code string, away_team_code string, home_score long, away_score long",
        ),
        "players": spark.createDataFrame([("00-1", "A. Player")], "player_id string, player_name string"),
        "plays": spark.createDataFrame(
            [("k1", "REG2023", 2023, "REG", d, 1, "g1", "KC", "JAX", "KC", "JAX")],
            "play_key string, season_code string, season_nbr long, season_type_code string, game_date date, "
            "play_id long, game_id string, home_team_code string, away_team_code string, "
            "off_team_code string, def_team_code string",
        ),
        "teams": spark.createDataFrame([("KC",), ("JAX",)], "team_code string"),
        "teams_players": spark.createDataFrame(
            [("t1", 2023, "00-1", "A. Player", "KC")],
            "team_player_key string, season_nbr long, player_id string, player_name string, team_code string",
        ),
        "xa_field_goals": spark.createDataFrame(
            [("k1", 2023, 40.0, 0.1, 0.2)],
            "play_key string, season_nbr long, kick_distance_yards double, kick_angle_horizontal double, "
            "kick_angle_vertical double",
        ),
        "xa_fourth_downs": spark.createDataFrame(
            [(f"k{i}", 2023, 1, 1, 0) for i in range(100)],
            "play_key string, season_nbr long, yards_to_go long, fourth_down_attempts long, "
            "fourth_down_conversions long",
        ),
    }
    base.update(overrides)
    return base


def _failing(spark, **overrides):
    report = quality.quality_report(_tables(spark, **overrides)).collect()
    return {(r.table_name, r.column_name, r.check_name): r.failing for r in report if r.failing}


def test_clean_tables_pass_every_check(spark):
    assert _failing(spark) == {}


def test_planted_violations_are_reported(spark):
    t = _tables(spark)
    plays = t["plays"]
    null_key = plays.limit(1).selectExpr("CAST(NULL AS STRING) AS play_key", *plays.columns[1:])
    repeated = plays.unionByName(plays)
    old = plays.selectExpr(*[c if c != "season_nbr" else "1990L AS season_nbr" for c in plays.columns])
    orphan = plays.selectExpr(*[c if c != "game_id" else "'missing' AS game_id" for c in plays.columns])
    few = t["xa_fourth_downs"].limit(99)
    twice = t["teams_players"].unionByName(t["teams_players"])
    stranger = t["teams_players"].selectExpr(*[c if c != "player_id" else "'00-2' AS player_id" for c in t["teams_players"].columns])
    assert _failing(spark, plays=plays.unionByName(null_key)) == {("plays", "play_key", "not_null"): 1}
    assert _failing(spark, plays=repeated) == {("plays", "play_key", "unique"): 1}
    assert _failing(spark, plays=old) == {("plays", "season_nbr", "season_range"): 1}
    assert _failing(spark, plays=orphan) == {("plays", "game_id", "relationship"): 1}
    assert _failing(spark, teams_players=twice) == {("teams_players", "team_player_key", "unique"): 1}
    assert _failing(spark, teams_players=stranger) == {("teams_players", "player_id", "relationship"): 1}
    assert _failing(spark, xa_fourth_downs=few) == {("xa_fourth_downs", "*", "row_count"): 1}
