"""Where tables live and how they are written and read.

Tables are Parquet folders under a warehouse root, one sub-folder per layer
(``raw``, ``staging``, ``analysis``). Date-partitioned tables use Hive-style
``game_date=YYYY-MM-DD`` folders, so a date filter prunes whole folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STAGING_LAYER = "staging"
ANALYSIS_LAYER = "analysis"
RAW_LAYER = "raw"

# Layer of every table the build writes.
TABLE_LAYERS: dict[str, str] = {
    "stg_play_by_play": STAGING_LAYER,
    "stg_rosters": STAGING_LAYER,
    "plays": ANALYSIS_LAYER,
    "games": ANALYSIS_LAYER,
    "dates": ANALYSIS_LAYER,
    "teams": ANALYSIS_LAYER,
    "players": ANALYSIS_LAYER,
    "teams_players": ANALYSIS_LAYER,
    "xa_field_goals": ANALYSIS_LAYER,
    "xa_fourth_downs": ANALYSIS_LAYER,
}

# Tables stored in one folder per game day.
DATE_PARTITIONED = {"stg_play_by_play", "plays", "games", "xa_field_goals", "xa_fourth_downs"}
PARTITION_COLUMN = "game_date"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need scratch space or a place for their tables use this folder, so
    that every executor sees the same files. It must be set on the session.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str = "run") -> str:
    """A fresh, unique folder under the shared folder for one run's tables."""
    return f"{shared_folder(spark)}/gridiron-{purpose}-{uuid.uuid4().hex}"


def table_path(root: str, table: str) -> str:
    """Folder of a built table under a warehouse root, inside its layer."""
    layer = TABLE_LAYERS.get(table, ANALYSIS_LAYER)
    return f"{root.rstrip('/')}/{layer}/{table}"


# Partitions whose files a writing task keeps open at once.
OPEN_PARTITIONS = 32


@contextmanager
def open_partitions(spark: SparkSession, limit: int = OPEN_PARTITIONS) -> Iterator[None]:
    """Partitioned writes in this block don't sort a task's rows by partition first.

    A task keeps one file open per partition instead, and only sorts what is left once it
    has met more than ``limit`` partitions. Sorting whole plays spills several times their
    stored size.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, limit)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    rebalance: bool = True,
) -> None:
    """Write a table as Parquet, replacing what is there (``mode``).

    Partitioned writes ask adaptive execution to rebalance rows on the partition
    columns first: each folder gets few files, and a heavy day is split across
    tasks instead of landing in one. Rows read from a table with the same partitions
    lie together already and need no ``rebalance``.
    """
    writer_df = df
    if partition_by and rebalance:
        writer_df = df.hint("rebalance", *partition_by)
    writer = writer_df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_partitions(df.sparkSession):
        writer.save(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; with ``schema`` the partition column types are not guessed."""
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def store(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    table: str,
    columns: Sequence[str] | None = None,
    by_date: bool = True,
    rebalance: bool = True,
) -> DataFrame:
    """Write a built table to its layer under ``root`` and return it read back.

    Reading back cuts the lineage: later steps start from the stored files, which
    survive the loss of any executor. Without ``by_date`` a date-partitioned table is
    written as its rows come, which needs no shuffle.
    """
    path = table_path(root, table)
    partition_by = [PARTITION_COLUMN] if by_date and table in DATE_PARTITIONED else None
    schema = df.schema
    write_table(df, path, partition_by, rebalance=rebalance)
    stored = read_table(spark, path, schema)
    return stored.select(*(columns or schema.fieldNames()))
