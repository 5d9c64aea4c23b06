"""The live game-day feed as a stream: each play message once, and each drive as it ends.

Messages arrive in order of ``received_at``, often more than once, some corrected and some far
too late. One is late if it arrives more than ``on_time`` seconds after its play. State is kept
per game and holds only what messages on time can still touch; the arrival times move the clock.
All state lies in the checkpoint folder, so a stopped stream goes on where it was.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridiron.functions import franchise_code, int_or_zero

ON_TIME = 600
#: A game without messages for this many seconds is over; half-time is shorter.
QUIET = 3600
#: Arrival times may be out of order by this much.
DISORDER = "1 minute"

_seconds = lambda name: F.unix_timestamp(F.to_timestamp(name))


def _typed(raw: DataFrame) -> DataFrame:
    return raw.select(
        "game_id", "play_type",
        *(int_or_zero(c).alias(c) for c in ("play_id", "drive", "yards_gained", "message_id", "total_home_score", "total_away_score")),
        franchise_code("posteam").alias("off_team_code"),
        franchise_code("defteam").alias("def_team_code"),
        F.col("posteam").isNotNull().alias("has_offense"),
        _seconds("played_at").alias("played"),
        _seconds("received_at").alias("received"),
        F.to_timestamp("received_at").alias("clock"),
        # Messages with equal values in all other columns, as delivered, are one.
        F.sha2(F.to_json(F.struct(*sorted(set(raw.columns) - {"message_id", "received_at"})), {"ignoreNullFields": "false"}), 256).alias("digest"),
    )


def _append(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    sink = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return sink.outputMode("append").trigger(availableNow=True).start()


def late_messages(raw: DataFrame, on_time: int = ON_TIME) -> DataFrame:
    """Messages that arrived too late, as delivered."""
    return raw.where(_seconds("received_at") - _seconds("played_at") > on_time)


_MESSAGE = ["game_id", "play_id", "played", "received", "drive", "off_team_code", "def_team_code", "play_type", "yards_gained"]
_MESSAGE_SCHEMA = (
    "game_id string, play_id long, played long, received long, drive long, off_team_code string, "
    "def_team_code string, play_type string, yards_gained long, repeats long"
)


def _new_messages(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A game's messages not seen before, and one row that counts the repeats among the rest."""
    if state.hasTimedOut:
        state.remove()
        return
    clock = state.getCurrentWatermarkMs()
    seen = dict(zip(*state.get)) if state.exists else {}
    rows = pd.concat(frames).sort_values(["received", "message_id"], kind="stable")
    fresh = rows[~rows["digest"].isin(seen)].drop_duplicates("digest")
    seen |= {digest: until for digest, until in zip(fresh["digest"], fresh["until"].tolist())}
    # Any further copy of an older message would be late.
    seen = {digest: until for digest, until in seen.items() if until * 1000 >= clock}
    if seen:
        state.update((list(seen), list(seen.values())))
        state.setTimeoutTimestamp(max(clock, max(seen.values()) * 1000) + 1)
    elif state.exists:
        state.remove()
    yield fresh[_MESSAGE].assign(repeats=None)
    if len(rows) > len(fresh):
        yield pd.DataFrame([{**dict.fromkeys(_MESSAGE), "game_id": key[0], "repeats": len(rows) - len(fresh)}])


def stream_messages_once(raw: DataFrame, path: str, late_path: str, checkpoint: str, on_time: int = ON_TIME) -> list[StreamingQuery]:
    """Append each message on time to ``path`` once and late ones to ``late_path``, as files arrive."""
    messages = _typed(raw).where(F.col("received") - F.col("played") <= on_time).withColumn("until", F.col("played") + on_time)
    kept = messages.withWatermark("clock", DISORDER).groupBy("game_id").applyInPandasWithState(
        _new_messages, _MESSAGE_SCHEMA, "digests array<string>, until array<long>", "append", GroupStateTimeout.EventTimeTimeout
    )
    return [_append(kept, path, f"{checkpoint}/messages"), _append(late_messages(raw, on_time), late_path, f"{checkpoint}/late")]


def messages_once(stored: DataFrame) -> DataFrame:
    """The kept messages, with the times of the play and of their first arrival."""
    return stored.where("repeats IS NULL").select(
        "game_id", "play_id", F.timestamp_seconds("played").alias("played_at"), F.timestamp_seconds("received").alias("first_received_at"),
        "drive", "off_team_code", "def_team_code", "play_type", "yards_gained",
    )


def message_counts(stored: DataFrame, late: DataFrame) -> DataFrame:
    """One row: messages ``kept``, ``repeated`` (on time, but seen before) and ``late``."""
    counted = stored.agg(F.count_if(F.isnull("repeats")).alias("kept"), F.coalesce(F.sum("repeats"), F.lit(0)).alias("repeated"))
    return counted.crossJoin(late.agg(F.count(F.lit(1)).alias("late")))  # one row each


_DRIVE_SCHEMA = (
    "game_id string, drive long, off_team_code string, n_plays long, yards long, started long, ended long, "
    "home_score long, away_score long"
)
_PLAY = ["received", "message_id", "drive", "off_team_code", "play_type", "yards_gained", "played", "total_home_score", "total_away_score"]


def _ended_drives(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, on_time: int, quiet: int) -> Iterator[pd.DataFrame]:
    """A game's drives that no message on time can change any more."""
    if key[0] is None:
        return
    clock = state.getCurrentWatermarkMs() / 1000
    plays, reported = json.loads(state.get[0]) if state.exists else ({}, [])
    for frame in frames if not state.hasTimedOut else ():
        for play, *told in frame[["play_id", *_PLAY]].astype(object).where(frame.notna(), None).values.tolist():
            # Of a play's messages the one received last counts.
            if told[2] not in reported and told[:2] >= plays.get(str(play), [-1, -1])[:2]:
                plays[str(play)] = told
    drives: dict[int, list] = {}
    for told in plays.values():
        drives.setdefault(told[2], []).append(told)
    found, due = [], []
    for drive, own in drives.items():
        ended = max(p[6] for p in own)
        later = [p[6] for p in plays.values() if p[6] > ended]
        # A drive is over once another has begun, or with the game.
        over = (min(later) if later else ended + quiet) + on_time
        if over >= clock:
            due.append(over)
            continue
        found.append([
            key[0], drive, max((p[3] for p in own if p[3] is not None), default=None), len(own),
            sum(p[5] for p in own if p[4] in ("pass", "run")), min(p[6] for p in own), ended, max(p[7] for p in own), max(p[8] for p in own),
        ])
    gone = {row[1] for row in found}
    plays = {play: told for play, told in plays.items() if told[2] not in gone}
    if plays:
        state.update((json.dumps([plays, [*reported, *gone]]),))
        state.setTimeoutTimestamp(int(max(min(due), clock) * 1000) + 1000)
    elif state.exists:
        state.remove()
    yield pd.DataFrame(sorted(found, key=lambda row: row[5]), columns=[f.split()[0] for f in _DRIVE_SCHEMA.split(", ")])


def stream_ended_drives(
    raw: DataFrame, heartbeats: DataFrame, path: str, checkpoint: str, on_time: int = ON_TIME, quiet: int = QUIET
) -> StreamingQuery:
    """Append each drive to ``path`` once, when it has ended.

    A drive has ended when a later one has begun, or when its game has been quiet for ``quiet``
    seconds, and messages on time can no longer tell of its plays. ``heartbeats`` is a stream of
    ``received_at`` alone, in the feed's form: it moves the clock while the feed is silent, so that
    the last games' drives are reported too.
    """
    plays = _typed(raw).where((F.col("received") - F.col("played") <= on_time) & F.col("has_offense") & (F.col("drive") != 0))
    ticks = heartbeats.select(F.to_timestamp("received_at").alias("clock"))
    rows = plays.unionByName(ticks, allowMissingColumns=True).withWatermark("clock", DISORDER)
    ended = rows.groupBy("game_id").applyInPandasWithState(
        lambda key, frames, state: _ended_drives(key, frames, state, on_time, quiet),
        _DRIVE_SCHEMA, "open string", "append", GroupStateTimeout.EventTimeTimeout,
    )
    return _append(ended, path, checkpoint)


def drive_reports(stored: DataFrame) -> DataFrame:
    """Reported drives with their times as timestamps."""
    times = {"started": "started_at", "ended": "ended_at"}
    return stored.select(*(F.timestamp_seconds(c).alias(times[c]) if c in times else F.col(c) for c in stored.columns))
