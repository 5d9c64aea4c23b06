from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows

from gridiron.jobs import refresh as J
from gridiron.plans.build import Batch, DataCheckError
from gridiron.plans.upsert import DuplicateKeyError


def test_refresh_plays_matches_reference_sql(spark, mid_dir):
    batch = Batch("refresh-1", dt.datetime(2024, 1, 31, 5, 0, 0))
    df = J.incremental_refresh_plays(spark, mid_dir, batch=batch)
    cols = [c for c in df.columns if c not in ("batch_id", "batch_ts")]
    assert_same_rows(df, J.REFRESH_PLAYS_SQL, mid_dir, cols)
    # Exactly the plays of the window carry this run's id, re-delivered or not.
    assert df.where("game_date >= DATE '2024-01-01'").count() > 0
    assert df.where("(batch_id = 'refresh-1') != (game_date >= DATE '2024-01-01')").count() == 0


def test_refresh_games_and_dates_match_reference_sql(spark, mid_dir):
    games = J.incremental_refresh_games(spark, mid_dir)
    assert_same_rows(games, J.REFRESH_GAMES_SQL, mid_dir, [c for c in games.columns if not c.startswith("batch")])
    dates = J.refresh_dates_after_upsert(spark, mid_dir)
    assert_same_rows(dates, J.REFRESH_DATES_SQL, mid_dir, [c for c in dates.columns if not c.startswith("batch")])


def test_restart_after_stop_equals_one_run(spark, small_dir):
    batch = Batch("refresh-2", dt.datetime(2024, 1, 31, 5, 0, 0))
    once = J.incremental_refresh_plays(spark, small_dir, batch=batch)
    restarted = J.refresh_restart_after_stop(spark, small_dir, batch=batch)
    # Each job builds its own stored state, so only this refresh's stamp is shared.
    mark = "CASE WHEN batch_id = 'refresh-2' THEN batch_ts END AS refreshed_at"
    cols = [c for c in once.columns if not c.startswith("batch")]
    a = once.selectExpr(*cols, mark)
    b = restarted.selectExpr(*cols, mark)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0
    assert b.where("refreshed_at IS NOT NULL").count() > 0


def test_refresh_is_idempotent(spark, small_dir):
    from gridiron.plans.refresh import refresh_plays
    from gridiron.sources.tables import raw_redelivery

    batch = Batch("refresh-3", dt.datetime(2024, 1, 31, 5, 0, 0))
    root = J._built(spark, small_dir, None)
    first = refresh_plays(spark, raw_redelivery(spark, small_dir), root, J.AS_OF, batch).collect()
    again = refresh_plays(spark, raw_redelivery(spark, small_dir), root, J.AS_OF, Batch("refresh-4", batch.batch_ts)).collect()
    key = lambda r: tuple(str(v) for k, v in sorted(r.asDict().items()) if k != "batch_id")
    assert sorted(map(key, first)) == sorted(map(key, again))


def test_repeated_batch_key_fails_before_writing(spark, small_dir):
    from gridiron.plans.refresh import refresh_plays
    from gridiron.plans.storage import read_table, table_path
    from gridiron.sources.tables import raw_redelivery

    root = J._built(spark, small_dir, None)
    before = read_table(spark, table_path(root, "plays")).count()
    redelivery = raw_redelivery(spark, small_dir)
    doubled = redelivery.unionByName(redelivery)
    with pytest.raises(DuplicateKeyError):
        refresh_plays(spark, doubled, root, J.AS_OF, Batch())
    assert read_table(spark, table_path(root, "plays")).count() == before


def test_delivery_with_repeated_keys_is_refused(spark, odd_dir):
    with pytest.raises(DuplicateKeyError):
        J.incremental_refresh_plays(spark, odd_dir)


def test_refreshed_model_tables_keep_a_try_recoded_as_a_punt(spark, mid_dir):
    from gridiron.plans.storage import read_table, table_path

    root = J.new_workspace(spark, "refresh-test")
    kicks = J.incremental_refresh_field_goals(spark, mid_dir, root)
    downs = J.incremental_refresh_fourth_downs(spark, mid_dir)
    plays = read_table(spark, table_path(root, "plays"))
    window = plays.where("game_date >= DATE '2024-01-01'")
    # Every try of the refreshed window is there once per copy of the play and calendar row.
    tries = window.where("is_field_goal_attempt").select("play_key").distinct()
    assert tries.join(kicks, "play_key", "left_anti").count() == 0
    # Rows of tries that the new delivery re-codes are not deleted.
    assert kicks.join(plays, "play_key", "left_anti").count() == 0
    attempts = window.where("is_fourth_down_attempt AND NOT is_field_goal_attempt").select("play_key").distinct()
    assert attempts.join(downs, "play_key", "left_anti").count() == 0


def test_other_tables_refresh_while_fourth_downs_are_few(spark, small_dir):
    assert J.incremental_refresh_field_goals(spark, small_dir).count() > 0
    assert J.refresh_dates_after_upsert(spark, small_dir).count() > 0
    with pytest.raises(DataCheckError):
        J.incremental_refresh_fourth_downs(spark, small_dir)
