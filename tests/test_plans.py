from __future__ import annotations

import datetime as dt
import re

from gridiron.jobs import tables as T
from gridiron.operators import reports
from gridiron.operators.staging import stage_plays
from gridiron.operators.tables import field_goals_table, game_rollup
from gridiron.plans.storage import new_workspace, read_table, table_path
from gridiron.sources.tables import raw_plays


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    """The column list of every Parquet scan in the plan."""
    return re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)


def test_reports_read_only_the_columns_they_use(spark, small_dir):
    plan = _plan(game_rollup(stage_plays(raw_plays(spark, small_dir))))
    schemas = _read_schemas(plan)
    assert schemas
    for s in schemas:
        cols = s.split(",")
        assert len(cols) < 20, cols
        assert not any(c.startswith("desc#") for c in cols)


def test_staging_stays_in_the_jvm(spark, small_dir):
    staged = stage_plays(raw_plays(spark, small_dir))
    plan = _plan(reports.drive_summary(reports.distinct_plays(staged)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_calendar_join_is_a_checked_broadcast(spark, small_dir):
    root = new_workspace(spark, "plan-test")
    T.build_dates_table(spark, small_dir, root=root)
    dates = read_table(spark, table_path(root, "dates"))
    plan = _plan(field_goals_table(stage_plays(raw_plays(spark, small_dir)), dates))
    assert "BroadcastHashJoin" in plan


def test_window_filter_prunes_day_partitions(spark, small_dir):
    root = new_workspace(spark, "plan-test")
    T.build_staged_plays(spark, small_dir, root=root)
    stored = read_table(spark, table_path(root, "stg_play_by_play"))
    plan = _plan(stored.where(stored.game_date >= dt.date(2024, 1, 1)).select("play_key"))
    assert re.search(r"PartitionFilters: \[[^\]]*game_date", plan)
    scans = _read_schemas(plan)
    assert scans and all(s.split(",")[0].startswith("play_key#") for s in scans)


def test_distinct_plays_shuffle_only_what_a_report_reads(spark, small_dir):
    root = new_workspace(spark, "plan-test")
    reports.with_fingerprint(stage_plays(raw_plays(spark, small_dir))).write.parquet(f"{root}/staged")
    plays = reports.distinct_plays(read_table(spark, f"{root}/staged"), "game_id", "off_team_code", "yards_gained")
    plan = _plan(plays.groupBy("game_id").sum("yards_gained"))
    assert "SortAggregate" not in plan
    assert [len(s.split(",")) for s in _read_schemas(plan)] == [5]


def test_plays_for_reports_are_stored_without_day_folders(spark, small_dir):
    from gridiron.plans.warehouse import Warehouse

    stored = Warehouse(spark, small_dir, store_staged=True).fingerprinted
    assert stored.inputFiles() and not any("game_date=" in f for f in stored.inputFiles())


def test_partitioned_writes_restore_the_session(spark):
    from gridiron.plans.storage import open_partitions

    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with open_partitions(spark, 7):
        assert spark.conf.get(setting) == "7"
    assert spark.conf.get(setting) == before
