"""Keeping the stored daily summaries in step with the stored plays."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.activity import daily_summaries
from gridiron.plans.storage import PARTITION_COLUMN, read_table, table_path

SUMMARIES = "daily_activity"


def summarise_days(spark: SparkSession, root: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Store the summaries of ``days`` (of all by default) anew, each in its own partition; return all.

    A day that has lost its plays keeps a summary without any. Only the plays of ``days`` are read.
    """
    path = table_path(root, SUMMARIES)
    plays = read_table(spark, table_path(root, "plays"))
    if days is None:
        fresh = daily_summaries(plays)
    else:
        days = sorted(set(days))
        listed = spark.createDataFrame([(d,) for d in days], f"{PARTITION_COLUMN} date")
        found = daily_summaries(plays.where(F.col(PARTITION_COLUMN).isin(days)))
        fresh = listed.join(found, PARTITION_COLUMN, "left").na.fill(0)
    writer = fresh.repartition(PARTITION_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION_COLUMN).parquet(path)
    return read_table(spark, path)
