"""Structured Streaming over delivered play files.

* Staging as files arrive: the same typing as the batch build, appended by the
  file sink, whose commit log makes every input row land exactly once across
  stops and restarts.
* Refresh as a stream: each micro-batch of re-delivered plays is staged and
  upserted by play key into the stored staged plays. The upsert's staging is
  keyed by the micro-batch id, so a replayed micro-batch finds its own staging
  and produces the same table.
* Scoreboard: a stateful aggregation per game keeps the running maxima; each
  micro-batch's changed games are upserted into the scoreboard table.
* Quality counters: a stateful aggregation per distinct raw row (by fingerprint)
  counts copies across micro-batches; each micro-batch's changed counts are
  appended with the batch id, and the counters are read as the latest count of
  every row.

All state lives in the checkpoint folder given by the caller, which must be a
shared folder so that a restarted query on any machine resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridiron.functions import franchise_code, int_or_zero, row_fingerprint
from gridiron.operators.staging import stage_plays
from gridiron.operators.tables import game_rollup
from gridiron.plans.storage import PARTITION_COLUMN, read_table
from gridiron.plans.upsert import upsert


def read_play_stream(spark: SparkSession, path: str, schema: StructType, max_bytes: str | None = None) -> DataFrame:
    """Raw plays of a table as its Parquet files arrive: one file or a folder of them.

    ``max_bytes`` (such as ``10g``) limits what one micro-batch takes in; by default it
    takes all that is there.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # A stream takes a single file only as the match of a pattern: here the path itself,
    # with its last letter as a set of one.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_staged_plays(raw_stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append typed, filtered plays to the staged table, partitioned by game day.

    Runs until the input present at start has been processed.
    """
    return (
        stage_plays(raw_stream)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(PARTITION_COLUMN)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_refresh_plays(
    raw_stream: DataFrame, table_path: str, checkpoint: str, current_season: int | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of re-delivered plays into the stored staged plays by play key.

    A key arriving twice within a micro-batch keeps one of its versions.
    """
    spark = raw_stream.sparkSession
    schema = read_table(spark, table_path).schema

    def apply(batch: DataFrame, epoch: int) -> None:
        staged = stage_plays(batch) if current_season is None else stage_plays(batch, [current_season])
        staged = staged.dropDuplicates(["play_key"])
        upsert(
            spark, table_path, schema, staged, ["play_key"], f"{checkpoint}/upserts",
            f"epoch-{epoch}", unique_keys=False,
        )

    return (
        raw_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )


SCOREBOARD_SCHEMA = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}}
        for n, t in [
            ("game_id", "string"), ("season_nbr", "long"), ("season_type_code", "string"),
            ("week_nbr", "long"), ("home_team_code", "string"), ("away_team_code", "string"),
            ("home_score", "long"), ("away_score", "long"), ("game_date", "date"),
        ]
    ],
})


def stream_game_scoreboard(raw_stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep one row per game with the latest date, teams and highest running scores."""
    spark = raw_stream.sparkSession
    games = game_rollup(stage_plays(raw_stream))

    def apply(changed: DataFrame, epoch: int) -> None:
        upsert(
            spark, table_path, SCOREBOARD_SCHEMA, changed, ["game_id"], f"{checkpoint}/upserts",
            f"epoch-{epoch}",
        )

    return (
        games.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )


def _row_counts(raw_stream: DataFrame) -> DataFrame:
    return raw_stream.select(
        "source_file",
        F.col("game_id"),
        int_or_zero("play_id").alias("play_id"),
        (franchise_code("posteam").isNull() | franchise_code("defteam").isNull()).alias("no_possession"),
        row_fingerprint(raw_stream.columns).alias("fp"),
    ).groupBy("source_file", "game_id", "play_id", "fp").agg(
        F.count(F.lit(1)).alias("copies"), F.max("no_possession").alias("no_possession")
    )


def stream_play_quality_counts(raw_stream: DataFrame, log_path: str, checkpoint: str) -> StreamingQuery:
    """Count copies of every distinct raw row across micro-batches; append changed counts."""

    def apply(changed: DataFrame, epoch: int) -> None:
        changed.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(log_path)

    return (
        _row_counts(raw_stream).writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def quality_counters(log: DataFrame) -> DataFrame:
    """Per source file: rows, rows without possession, repeated rows, conflicting keys.

    Reads the latest count of each distinct raw row from the appended log.
    """
    keys = ["source_file", "game_id", "play_id", "fp"]
    # Counts only grow, so a row's greatest logged count is its latest.
    latest = log.groupBy(*keys).agg(
        F.max("copies").alias("copies"), F.max("no_possession").alias("no_possession")
    )
    per_key = latest.groupBy("source_file", "game_id", "play_id").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(F.col("no_possession"), F.col("copies")).otherwise(0)).alias("no_poss"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_key.groupBy("source_file").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("no_poss").cast("long").alias("no_possession_rows"),
        F.sum("repeats").cast("long").alias("repeated_rows"),
        F.count_if(F.col("versions") >= 2).cast("long").alias("conflicting_keys"),
    )
