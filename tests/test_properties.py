from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridiron.operators.reports import distinct_plays, drive_summary
from gridiron.operators.staging import STAGED_PLAY_SUMMARY, stage_plays
from gridiron.operators.tables import game_rollup
from gridiron.plans.build import Batch, build_all
from gridiron.plans.refresh import refresh_plays
from gridiron.plans.storage import new_workspace, read_table, table_path
from gridiron.sources.tables import raw_plays, raw_rosters

AS_OF = dt.date(2024, 1, 31)
CUTOFF = "2024-01-01"


def _rows(df, cols):
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_refresh_equals_full_build_when_changes_fall_inside_the_window(spark, small_dir):
    raw = raw_plays(spark, small_dir)
    in_window = F.col("season") == "2023"
    in_window = in_window & (F.to_date(F.substring("game_date", 1, 10)) >= F.lit(CUTOFF))
    # The re-delivered season: every current-season play in the window, with a
    # corrected gain, plus one new play per game in the window.
    corrected = raw.where(in_window).dropDuplicates(["game_id", "play_id"]).withColumn(
        "yards_gained", (F.coalesce(F.col("yards_gained").try_cast("double"), F.lit(0.0)) + 3).cast("string")
    )
    added = (
        corrected.groupBy("game_id").agg(F.max_by(F.struct(*corrected.columns), "play_id").alias("r"))
        .select("r.*")
        .withColumn("play_id", F.lit("99999"))
    )
    redelivery = corrected.unionByName(added)
    root = new_workspace(spark, "property")
    build_all(spark, raw, raw_rosters(spark, small_dir), root, Batch(), min_fourth_downs=0, targets=["plays"])
    refreshed = refresh_plays(spark, redelivery, root, AS_OF, Batch())

    # The same delivery rebuilt from scratch: window rows replaced, new plays added.
    keyed = stage_plays(raw).where(F.col("game_date") >= F.lit(CUTOFF)).select("play_key")
    replaced = stage_plays(raw).join(keyed.distinct(), "play_key", "left_anti")
    rebuilt = replaced.unionByName(stage_plays(redelivery, [2023]).where(F.col("game_date") >= F.lit(CUTOFF)))
    assert _rows(refreshed, STAGED_PLAY_SUMMARY) == _rows(rebuilt, STAGED_PLAY_SUMMARY)
    assert read_table(spark, table_path(root, "stg_play_by_play")).count() == refreshed.count()


def test_results_ignore_input_order_and_partitioning(spark, odd_dir):
    raw = raw_plays(spark, odd_dir)
    shuffled = raw.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(3))
    for build in (lambda r: game_rollup(stage_plays(r)), lambda r: drive_summary(distinct_plays(stage_plays(r)))):
        a, b = build(raw), build(shuffled)
        assert _rows(a, a.columns) == _rows(b, b.columns)
