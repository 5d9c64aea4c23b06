"""Player activity over the past twelve months, from summaries kept per game day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridiron.jobs.refresh import AS_OF, LOOKBACK_DAYS
from gridiron.operators.activity import rolling_activity
from gridiron.plans.build import Batch, build_all
from gridiron.plans.refresh import refresh_plays
from gridiron.plans.storage import new_workspace
from gridiron.plans.summaries import summarise_days
from gridiron.sources.tables import raw_plays, raw_redelivery


def rolling_player_activity(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the plays and their summaries, refresh the plays, redo the days this touched, and report per month."""
    root = root or new_workspace(spark, "activity")
    build_all(spark, raw_plays(spark, folder), None, root, Batch(), targets=["plays"])
    summarise_days(spark, root)
    touched: set[dt.date] = set()
    refresh_plays(spark, raw_redelivery(spark, folder), root, AS_OF, Batch(), LOOKBACK_DAYS, on_commit=touched.update)
    return rolling_activity(summarise_days(spark, root, touched))
