from __future__ import annotations

import pytest
from conftest import assert_same_rows

from gridiron.jobs import tables as T


@pytest.mark.parametrize(
    "job, sql",
    [
        (T.build_staged_plays, T.STAGED_PLAYS_SQL),
        (T.build_games_table, T.GAMES_SQL),
        (T.build_dates_table, T.DATES_SQL),
        (T.build_teams_table, T.TEAMS_SQL),
        (T.build_field_goals_table, T.FIELD_GOALS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_table_matches_reference_sql(spark, odd_dir, job, sql):
    df = job(spark, odd_dir)
    cols = [c for c in df.columns if c not in ("batch_id", "batch_ts")]
    if job is T.build_field_goals_table:
        cols = [c for c in cols if not c.endswith("_degrees") and c != "is_within_goal_line"]
    assert_same_rows(df, sql, odd_dir, cols)


def test_fourth_downs_match_reference_sql(spark, odd_dir):
    df = T.build_fourth_downs_table(spark, odd_dir)
    assert_same_rows(df, T.FOURTH_DOWNS_SQL, odd_dir)


def test_fourth_downs_require_minimum(spark, small_dir):
    from gridiron.plans.build import DataCheckError

    with pytest.raises(DataCheckError):
        T.build_fourth_downs_table(spark, small_dir, min_rows=10**9)


def test_audit_columns_equal_on_every_row(spark, small_dir):
    from gridiron.plans.build import Batch
    import datetime as dt

    batch = Batch("run-1", dt.datetime(2024, 1, 31, 6, 0, 0))
    df = T.build_games_table(spark, small_dir, batch=batch)
    audit = df.select("batch_id", "batch_ts").distinct().collect()
    assert [tuple(r) for r in audit] == [("run-1", dt.datetime(2024, 1, 31, 6, 0, 0))]


def test_plays_table_is_every_staged_play_with_one_batch(spark, small_dir):
    from gridiron.plans.build import Batch

    plays = T.build_plays_table(spark, small_dir, batch=Batch("run-2"))
    staged = T.staged_plays(spark, small_dir)
    assert sorted(r[0] for r in plays.select("play_key").collect()) == sorted(r[0] for r in staged.select("play_key").collect())
    assert [r[0] for r in plays.select("batch_id").distinct().collect()] == ["run-2"]
