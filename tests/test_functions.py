from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridiron import functions as G


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, want",
    [("3.0", 3), (" 7 ", 7), ("1e2", 100), ("2.5", 3), ("-2.5", -3), (None, 0), ("", 0),
     ("NA", 0), ("NaN", 0), ("6-2", 0), ("short", 0), ("12.0", 12), ("40", 40)],
)
def test_int_or_zero(spark, text, want):
    assert _one(spark, G.int_or_zero("v"), text) == want


@pytest.mark.parametrize(
    "text, want", [("1.0", True), ("2", True), ("-1", True), ("0", False), ("0.4", False), ("True", False), (None, False)]
)
def test_numeric_flag(spark, text, want):
    assert _one(spark, G.numeric_flag("v"), text) is want


@pytest.mark.parametrize(
    "text, want",
    [("JAC", "JAX"), ("JAX", "JAX"), ("BAL", "BLT"), ("LA", "LAR/STL"), ("SL", "LAR/STL"), ("LAR", "LAR"),
     (" JAC", "JAC"), ("jac", "jac"), (" ", None), (None, None), ("ARZ", "ARI"), ("HST", "HOU")],
)
def test_franchise_code(spark, text, want):
    assert _one(spark, G.franchise_code("v"), text) == want


def test_surrogate_key(spark):
    df = spark.createDataFrame([("2023_01_JAC_OAK", 40), (None, 0)], "g string, p long")
    got = [r[0] for r in df.select(G.surrogate_key(["g", "p"])).collect()]
    assert got == ["e6ee7d4a7343e60ea4677f28fd742e14", "b403d68e803d93d79d683ebfa238b85f"]
    empty = df.where("g IS NULL").select(G.surrogate_key(["g", "p"], null_as_empty=True)).first()[0]
    assert empty == "f35e6e6dab145b6a7bb05238e3494a6b"


def test_row_fingerprint_separates_null_positions(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None), ("x", None)], "a string, b string")
    fps = [r[0] for r in df.select(G.row_fingerprint(["a", "b"])).collect()]
    assert fps[0] != fps[1] and fps[1] == fps[2]


def test_calendar_parts(spark):
    d = dt.date(2023, 9, 10)
    df = spark.createDataFrame([(d,)], "d date")
    row = df.select(
        G.iso_day_of_week("d"), G.day_name("d"), G.day_name_short("d"), F.month("d"),
        G.month_name("d"), G.month_name_short("d"),
    ).first()
    assert tuple(row) == (7, "Sunday", "Sun", 9, "September", "Sep")


def test_season_codes(spark):
    df = spark.createDataFrame([("REG", 2023, 1), (None, 2023, 1)], "t string, s long, w long")
    got = [tuple(r) for r in df.select(G.season_code("t", "s"), G.season_week_code("t", "s", "w")).collect()]
    assert got == [("REG2023", "REG20231"), (None, None)]


def test_compact_date_and_week(spark):
    assert _one(spark, G.compact_date("v"), "20230910") == dt.date(2023, 9, 10)
    assert _one(spark, G.compact_date("v"), "20231340") is None
    assert _one(spark, G.week_from_game_id("v"), "2023_01_JAC_OAK") == 1
    assert _one(spark, G.week_from_game_id("v"), "2023_x") == 0
    with pytest.raises(Exception):
        _one(spark, G.week_from_game_id("v"), "2023091000")


def test_game_date_is_strict(spark):
    assert _one(spark, G.game_date("v"), "2010-09-09 00:00:01") == dt.date(2010, 9, 9)
    with pytest.raises(Exception):
        _one(spark, G.game_date("v"), "not a date")


def test_lookback_cutoff(spark):
    assert G.cutoff_date(dt.date(2023, 10, 31)) == dt.date(2023, 10, 1)
    assert G.cutoff_date(dt.date(2023, 10, 31), 7, 2) == dt.date(2023, 10, 22)
    assert _one(spark, G.lookback_cutoff(dt.date(2023, 10, 31)), None) == dt.date(2023, 10, 1)


@pytest.mark.parametrize(
    "recorded, yardline, yards, h, v, hd, vd",
    [
        (20, 5, 20.0, 0.276312, 0.528074, 15.831515, 30.256437),
        (50, 5, 50.0, 0.121039, 0.229232, 6.935020, 13.134022),
        (0, 20, 37.0, 0.161111, 0.305448, 9.230953, 17.500861),
        (None, 20, 37.0, 0.161111, 0.305448, 9.230953, 17.500861),
        (None, 0, 17.0, 0.312985, 0.601455, 17.932727, 34.460816),
        (-5, 10, -5.0, 0.0, 0.0, 0.0, 0.0),
    ],
)
def test_kick_geometry(spark, recorded, yardline, yards, h, v, hd, vd):
    df = spark.createDataFrame([(recorded, yardline)], "d long, y long").select(G.kick_distance("d", "y").alias("k"))
    row = df.select(
        "k", G.kick_angle_horizontal("k").alias("h"), G.kick_angle_vertical("k").alias("v"),
    ).select("k", "h", "v", G.to_degrees("h").alias("hd"), G.to_degrees("v").alias("vd")).first()
    assert row.k == yards
    assert [round(x, 6) for x in (row.h, row.v, row.hd, row.vd)] == [h, v, hd, vd]


@pytest.mark.parametrize(
    "text, want", [("\tDEN\u00a0", "DEN"), ("\u2003a b\n", "a b"), ("\u00a0 \t", None), ("", None), (None, None), ("é", "é")]
)
def test_white_space_of_any_kind_is_trimmed(spark, text, want):
    assert _one(spark, G.nullif_blank("v"), text) == want
    assert _one(spark, G.franchise_code("v"), text) == want
    assert _one(spark, G.trimmed("v"), text) == (want if want or text is None else "")
