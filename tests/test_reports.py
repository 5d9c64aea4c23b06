from __future__ import annotations

import pytest
from conftest import assert_same_rows

from gridiron.jobs import reports as R

CASES = [
    (R.season_summary, R.SEASON_SUMMARY_SQL),
    (R.home_field_advantage_by_season, R.HOME_FIELD_ADVANTAGE_SQL),
    (R.team_season_records, R.TEAM_SEASON_RECORDS_SQL),
    (R.turnover_summary_team_season, R.TURNOVER_SUMMARY_SQL),
    (R.penalty_summary_team_season, R.PENALTY_SUMMARY_SQL),
    (R.red_zone_efficiency, R.RED_ZONE_SQL),
    (R.third_down_conversion_rates, R.THIRD_DOWN_SQL),
    (R.drive_summary, R.DRIVE_SUMMARY_SQL),
    (R.top_plays_by_yards, R.TOP_PLAYS_SQL),
    (R.top_pass_connections, R.TOP_PASS_CONNECTIONS_SQL),
    (R.player_season_passing, R.PASSING_SQL),
    (R.player_season_receiving, R.RECEIVING_SQL),
    (R.player_season_rushing, R.RUSHING_SQL),
    (R.defensive_player_season, R.DEFENSIVE_SQL),
    (R.game_team_stats, R.GAME_TEAM_STATS_SQL),
    (R.kicker_season_field_goals, R.KICKER_SQL),
    (R.field_goal_rates_by_distance, R.FG_RATES_SQL),
    (R.fourth_down_rates_by_distance, R.FD_RATES_SQL),
    (R.team_fourth_down_rates, R.TEAM_FD_RATES_SQL),
    (R.scoring_plays, R.SCORING_PLAYS_SQL),
    (R.lead_changes_per_game, R.LEAD_CHANGES_SQL),
    (R.quarter_scoring_pivot, R.QUARTER_PIVOT_SQL),
    (R.player_game_log, R.PLAYER_GAME_LOG_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, odd_dir, job, sql):
    df = job(spark, odd_dir)
    cols = df.columns
    if job is R.top_plays_by_yards:
        # Copies tied on yards, game and play may take either rank.
        cols = [c for c in cols if c not in ("rank", "play_key", "off_team_code", "play_type")]
    assert_same_rows(df, sql, odd_dir, cols)
