"""Reading the delivered raw tables.

Each source is one table of text columns: ``play_by_play`` (every season file),
``play_by_play_redelivery`` (a later delivery of the current season), ``rosters``,
``game_feed`` and ``live_plays`` (messages of the live feed). A folder holds them as
``<name>.parquet``; landed tables from CSV files (see :mod:`gridiron.sources.landing`) read
the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAYS = "play_by_play"
REDELIVERY = "play_by_play_redelivery"
ROSTERS = "rosters"
GAME_FEED = "game_feed"
LIVE_PLAYS = "live_plays"


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table as delivered: every column text."""
    return spark.read.parquet(source_path(folder, name))


def raw_plays(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, PLAYS)


def raw_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, REDELIVERY)


def raw_rosters(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, ROSTERS)


def raw_game_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, GAME_FEED)


def delivery_signature(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Every raw file under the folder's sources with its size and modification time.

    Two equal signatures mean the same delivery, so tables built from one can be
    reused for the other.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    entries = []
    for name in (PLAYS, REDELIVERY, ROSTERS, GAME_FEED):
        path = jvm.org.apache.hadoop.fs.Path(source_path(folder, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append(f"{name}:absent")
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return tuple(sorted(entries))
