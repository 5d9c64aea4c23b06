"""Streaming jobs over the raw tables read as arriving files.

Each job streams a raw table's files from the folder, runs until everything
present has been processed, and returns the resulting table. Checkpoints and
tables go under ``root`` (a fresh folder in the cluster's shared folder by
default), so a stopped job restarted with the same ``root`` resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.jobs import sql_text as q
from gridiron.jobs.tables import build_staged_plays
from gridiron.operators.staging import STAGED_PLAY_SUMMARY
from gridiron.operators.tables import GAME_COLUMNS
from gridiron.plans.storage import new_workspace, read_table, table_path, write_table
from gridiron.sources.tables import LIVE_PLAYS, PLAYS, REDELIVERY, read_source, source_path
from gridiron.streaming import live
from gridiron.streaming import plays as S


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return S.read_play_stream(spark, source_path(folder, name), read_source(spark, folder, name).schema)


def stream_staged_plays(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage raw plays as they arrive, appending to the staged table."""
    root = root or new_workspace(spark, "stream")
    path = table_path(root, "stg_play_by_play")
    S.stream_staged_plays(_stream(spark, folder, PLAYS), path, f"{root}/_checkpoints/staged").awaitTermination()
    return read_table(spark, path).select(*STAGED_PLAY_SUMMARY)


def stream_refresh_plays(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert streamed re-delivered plays into the stored staged plays, micro-batch by micro-batch."""
    root = root or new_workspace(spark, "stream")
    build_staged_plays(spark, folder, root)
    path = table_path(root, "stg_play_by_play")
    S.stream_refresh_plays(_stream(spark, folder, REDELIVERY), path, f"{root}/_checkpoints/refresh").awaitTermination()
    return read_table(spark, path).select(*STAGED_PLAY_SUMMARY)


def stream_game_scoreboard(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """A live scoreboard per game from streamed plays."""
    root = root or new_workspace(spark, "stream")
    path = f"{root}/live/scoreboard"
    S.stream_game_scoreboard(_stream(spark, folder, PLAYS), path, f"{root}/_checkpoints/scoreboard").awaitTermination()
    return read_table(spark, path, S.SCOREBOARD_SCHEMA).select(*[c for c in GAME_COLUMNS])


def stream_play_quality_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running row, possession, repeat and conflict counters per season file."""
    root = root or new_workspace(spark, "stream")
    log = f"{root}/live/play_quality_log"
    S.stream_play_quality_counts(_stream(spark, folder, PLAYS), log, f"{root}/_checkpoints/quality").awaitTermination()
    return S.quality_counters(spark.read.parquet(log))


def stream_live_plays_once(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every message of the live feed once; late ones go to a table of their own."""
    root = root or new_workspace(spark, "stream")
    feed = _stream(spark, folder, LIVE_PLAYS)
    for query in live.stream_messages_once(feed, f"{root}/live/messages", f"{root}/live/late_messages", f"{root}/_checkpoints/live"):
        query.awaitTermination()
    return live.messages_once(read_table(spark, f"{root}/live/messages"))


def stream_drive_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every drive of the live feed, reported when it had ended.

    When all messages are in, a last heartbeat a day later closes the games still open.
    """
    root = root or new_workspace(spark, "stream")
    beats = f"{root}/live/heartbeats"
    write_table(spark.createDataFrame([], "received_at string"), beats)
    last = read_source(spark, folder, LIVE_PLAYS).agg(F.max(F.to_timestamp("received_at")).alias("t"))
    form = F.date_format(F.col("t") + F.expr("INTERVAL 1 DAY"), "yyyy-MM-dd'T'HH:mm:ssXXX").alias("received_at")
    for closing in (False, True):
        if closing:
            write_table(last.where("t IS NOT NULL").select(form), beats, mode="append")
        ticks = spark.readStream.schema("received_at string").parquet(beats)
        live.stream_ended_drives(_stream(spark, folder, LIVE_PLAYS), ticks, f"{root}/live/drives", f"{root}/_checkpoints/drives").awaitTermination()
    return live.drive_reports(read_table(spark, f"{root}/live/drives"))


# Reference SQL (DuckDB): the staged plays after every re-delivered key was upserted.
STREAM_REFRESH_SQL = f"""
    WITH old AS ({q.staged_plays_sql('play_by_play')}),
    new AS (SELECT * FROM ({q.staged_plays_sql('play_by_play_redelivery')})),
    stg AS (SELECT * FROM old WHERE play_key NOT IN (SELECT play_key FROM new)
            UNION ALL SELECT * FROM new)
    SELECT {q.STAGED_SUMMARY_SQL} FROM stg
"""
