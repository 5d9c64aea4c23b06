"""Keyed upsert into a date-partitioned Parquet table, resumable after a stop.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions it touches:

1. Batch keys must be unique (checked before anything is written).
2. Touched partitions are those of the batch rows plus those holding stored rows
   with a batch key (a key may move to another day).
3. The new content of every touched partition, stored rows without a batch key
   plus the batch, is written to a staging folder with a list of the touched
   partitions.
4. Touched partitions are replaced from staging in chunks, with dynamic partition
   overwrite; a partition left with no rows is overwritten by an empty file.

Replacing a partition from staging is idempotent, so a run stopped during step 4
is finished by running it again with the same batch id: the complete staging
folder is found and reused, and every touched partition is replaced again.
Nothing is deleted by the upsert except through Spark's partition overwrite.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridiron.operators.joins import join_bounded
from gridiron.plans.storage import PARTITION_COLUMN, read_table

# Batches with at most this many keys (about 50 MB of play keys) are broadcast to
# the stored side's tasks; larger batches are joined by shuffling both sides.
MAX_BROADCAST_KEYS = 1_000_000
# Partitions replaced per commit; each commit is one Spark job.
PARTITIONS_PER_COMMIT = 64


class DuplicateKeyError(ValueError):
    """The batch holds a key more than once; nothing was written."""


def require_unique_keys(batch: DataFrame, key: Sequence[str]) -> None:
    dup = batch.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch repeats key {[dup[0][k] for k in key]}; nothing written")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _child_folders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


def _partition_path(table_path: str, value: dt.date) -> str:
    return f"{table_path.rstrip('/')}/{PARTITION_COLUMN}={value.isoformat()}"


def stage_upsert(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    batch: DataFrame,
    key: Sequence[str],
    staging_root: str,
    batch_id: str,
) -> str:
    """Write the new content of every touched partition; return the staging folder.

    A complete staging folder already written for ``batch_id`` is reused as is.
    """
    base = f"{staging_root.rstrip('/')}/{batch_id}"
    for attempt in sorted(_child_folders(spark, base)):
        if path_exists(spark, f"{attempt}/rows/_SUCCESS") and path_exists(spark, f"{attempt}/touched/_SUCCESS"):
            return attempt
    attempt = f"{base}/attempt-{uuid.uuid4().hex}"
    stored = read_table(spark, table_path, schema)
    batch = batch.select(*schema.fieldNames())
    batch_keys = batch.select(*key).distinct()
    n_keys = batch_keys.count()
    moved_from = join_bounded(
        stored.select(*key, PARTITION_COLUMN), batch_keys, list(key), MAX_BROADCAST_KEYS, "left_semi"
    ).select(PARTITION_COLUMN)
    touched = batch.select(PARTITION_COLUMN).union(moved_from).distinct()
    touched.write.mode("overwrite").parquet(f"{attempt}/touched")
    touched_dates = [r[0] for r in spark.read.parquet(f"{attempt}/touched").collect()]
    kept = stored.where(F.col(PARTITION_COLUMN).isin(touched_dates))
    if n_keys <= MAX_BROADCAST_KEYS:
        kept = kept.join(F.broadcast(batch_keys), list(key), "left_anti")
    else:
        kept = kept.join(batch_keys, list(key), "left_anti")
    rows = kept.select(*schema.fieldNames()).unionByName(batch)
    rows.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(f"{attempt}/rows")
    return attempt


def replace_partitions(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    staging: str,
    partitions_per_commit: int = PARTITIONS_PER_COMMIT,
    on_commit: Callable[[list[dt.date]], None] | None = None,
) -> list[dt.date]:
    """Replace every touched partition of the table with its staged content."""
    touched = sorted(r[0] for r in spark.read.parquet(f"{staging}/touched").collect())
    staged = read_table(spark, f"{staging}/rows", schema)
    present = {r[0] for r in staged.select(PARTITION_COLUMN).distinct().collect()}
    data_schema = StructType([f for f in schema.fields if f.name != PARTITION_COLUMN])
    for start in range(0, len(touched), partitions_per_commit):
        chunk = touched[start:start + partitions_per_commit]
        filled = [d for d in chunk if d in present]
        if filled:
            (
                staged.where(F.col(PARTITION_COLUMN).isin(filled))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION_COLUMN)
                .parquet(table_path)
            )
        for day in chunk:
            if day not in present:
                spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(_partition_path(table_path, day))
        if on_commit is not None:
            on_commit(chunk)
    return touched


def upsert(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    batch: DataFrame,
    key: Sequence[str],
    staging_root: str,
    batch_id: str,
    unique_keys: bool = True,
    partitions_per_commit: int = PARTITIONS_PER_COMMIT,
    on_commit: Callable[[list[dt.date]], None] | None = None,
) -> DataFrame:
    """Upsert ``batch`` into the table by ``key``; return the table read back.

    Stored rows whose key is in the batch are all replaced by the batch's rows;
    other stored rows are left as they are and nothing else is deleted.
    """
    if unique_keys:
        require_unique_keys(batch, key)
    if not path_exists(spark, table_path):
        # First write of a new table: the batch is the whole table.
        batch.select(*schema.fieldNames()).hint("rebalance", PARTITION_COLUMN).write.mode(
            "overwrite"
        ).partitionBy(PARTITION_COLUMN).parquet(table_path)
        return read_table(spark, table_path, schema).select(*schema.fieldNames())
    staging = stage_upsert(spark, table_path, schema, batch, key, staging_root, batch_id)
    replace_partitions(spark, table_path, schema, staging, partitions_per_commit, on_commit)
    return read_table(spark, table_path, schema).select(*schema.fieldNames())
