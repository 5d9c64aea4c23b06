"""The live feed's streams against plain versions over the whole table, in one batch and in many."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from gridiron.functions import franchise_code
from gridiron.jobs import stream as J
from gridiron.plans.storage import new_workspace, read_table
from gridiron.streaming import live

UTC = dt.timezone.utc


def _number(text) -> int:
    try:
        return round(float(text))
    except (TypeError, ValueError):
        return 0


def _messages(folder: str) -> list[dict]:
    rows = pd.read_parquet(os.path.join(folder, "live_plays.parquet")).astype(object)
    rows = rows.where(rows.notna(), None).to_dict("records")
    time = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=None)
    return [{**r, "received": time(r["received_at"]), "played": time(r["played_at"])} for r in rows]


@pytest.fixture(scope="module")
def codes(spark, small_dir, odd_dir):
    """Franchise code of each delivered team code."""
    out = {None: None}
    for folder in (small_dir, odd_dir):
        feed = spark.read.parquet(f"{folder}/live_plays.parquet")
        teams = feed.select("posteam").union(feed.select("defteam")).distinct()
        out |= {r[0]: r[1] for r in teams.select("posteam", franchise_code("posteam")).collect()}
    return out


def _late(r: dict) -> bool:
    return r["received"] - r["played"] > dt.timedelta(minutes=10)


def _once(rows: list[dict], codes: dict) -> list[tuple]:
    first: dict[tuple, tuple] = {}
    for r in rows:
        if not _late(r):
            own = tuple(v for k, v in r.items() if k not in ("message_id", "received_at", "received"))
            kept = (r["game_id"], _number(r["play_id"]), r["played"], None, _number(r["drive"]), codes[r["posteam"]], codes[r["defteam"]], r["play_type"], _number(r["yards_gained"]))
            if own not in first or r["received"] < first[own][0]:
                first[own] = r["received"], kept
    return sorted(((*kept[:3], t, *kept[4:]) for t, kept in first.values()), key=str)


def _drives(rows: list[dict], codes: dict) -> list[tuple]:
    last: dict[tuple, tuple] = {}
    for r in rows:
        if not _late(r) and r["posteam"] is not None and _number(r["drive"]):
            key = (r["game_id"], _number(r["play_id"]))
            last[key] = max(last.get(key, ((dt.datetime.min, 0), {})), ((r["received"], _number(r["message_id"])), r), key=lambda x: x[0])
    drives: dict[tuple, list] = {}
    for _, r in last.values():
        drives.setdefault((r["game_id"], _number(r["drive"])), []).append(r)
    return sorted((
        *key, max(codes[r["posteam"]] for r in own), len(own), sum(_number(r["yards_gained"]) for r in own if r["play_type"] in ("pass", "run")),
        min(r["played"] for r in own), max(r["played"] for r in own),
        max(_number(r["total_home_score"]) for r in own), max(_number(r["total_away_score"]) for r in own),
    ) for key, own in drives.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_message_once_and_each_drive_once(spark, codes, scale):
    folder = data_dir(scale)
    rows, root = _messages(folder), new_workspace(spark, "test")
    assert sorted(map(tuple, J.stream_live_plays_once(spark, folder, root).collect()), key=str) == _once(rows, codes)
    counts = live.message_counts(read_table(spark, f"{root}/live/messages"), read_table(spark, f"{root}/live/late_messages")).first()
    late = sum(map(_late, rows))
    assert tuple(counts) == (len(_once(rows, codes)), len(rows) - late - len(_once(rows, codes)), late)
    assert sorted(map(tuple, J.stream_drive_reports(spark, folder).collect())) == _drives(rows, codes)


def test_stream_cut_into_batches_and_stopped(spark, small_dir, codes):
    """Files arrive one by one and the stream stops after each; nothing is lost, repeated or kept for long."""
    root = new_workspace(spark, "test")
    feed = spark.read.parquet(f"{small_dir}/live_plays.parquet").orderBy(F.col("message_id").cast("long")).limit(600).toPandas()
    rows = [r for r in _messages(small_dir) if r["message_id"] in set(feed["message_id"])]
    schema = spark.read.parquet(f"{small_dir}/live_plays.parquet").schema
    spark.createDataFrame([], "received_at string").write.parquet(f"{root}/beats")
    for part in [*(feed[i : i + 150] for i in range(0, 600, 150)), None]:
        if part is None:
            spark.createDataFrame([("2030-01-01T00:00:00Z",)], "received_at string").write.mode("append").parquet(f"{root}/beats")
        else:
            spark.createDataFrame(part.astype(object).where(part.notna(), None), schema).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        arriving = lambda: spark.readStream.schema(schema).parquet(f"{root}/feed")
        queries = live.stream_messages_once(arriving(), f"{root}/once", f"{root}/late", f"{root}/state/once")
        beats = spark.readStream.schema("received_at string").parquet(f"{root}/beats")
        for query in [*queries, live.stream_ended_drives(arriving(), beats, f"{root}/drives", f"{root}/state/drives")]:
            query.awaitTermination()
            held = query.lastProgress.stateOperators if query.lastProgress else []
            assert all(s.numRowsTotal <= 3 for s in held)  # games going on, not games seen
    assert sorted(map(tuple, live.messages_once(read_table(spark, f"{root}/once")).collect()), key=str) == _once(rows, codes)
    assert sorted(map(tuple, live.drive_reports(read_table(spark, f"{root}/drives")).collect())) == _drives(rows, codes)
