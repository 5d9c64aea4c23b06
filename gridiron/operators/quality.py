"""Declared data-quality checks on the built tables.

Checks run as Spark aggregations over the stored tables: not-NULL and season
range counts are one aggregation per table for all of its columns, uniqueness is
one grouped count per key column, and references are anti joins of child values
against distinct parent values. Every check reports its failures; none stops
the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns declared never NULL, per table.
NOT_NULL: dict[str, list[str]] = {
    "dates": [
        "game_date", "season_nbr", "season_type_code", "season_code", "season_start_date",
        "season_type_start_date", "week_nbr", "season_week_code", "day_of_week", "day_of_week_name",
        "day_of_week_name_short", "month_of_year", "month_name", "month_name_short",
    ],
    "games": [
        "game_id", "game_date", "season_nbr", "season_type_code", "home_team_code",
        "away_team_code", "home_score", "away_score",
    ],
    "players": ["player_id", "player_name"],
    "plays": ["play_key", "season_code", "season_nbr", "season_type_code", "game_date", "play_id", "game_id"],
    "teams": ["team_code"],
    "teams_players": ["team_player_key", "season_nbr", "player_id", "player_name", "team_code"],
    "xa_field_goals": ["play_key", "season_nbr", "kick_distance_yards", "kick_angle_horizontal", "kick_angle_vertical"],
    "xa_fourth_downs": ["play_key", "season_nbr", "yards_to_go", "fourth_down_attempts", "fourth_down_conversions"],
}

# Column declared unique, per table.
UNIQUE: dict[str, str] = {
    "dates": "game_date",
    "games": "game_id",
    "players": "player_id",
    "plays": "play_key",
    "teams": "team_code",
    "teams_players": "team_player_key",
    "xa_field_goals": "play_key",
    "xa_fourth_downs": "play_key",
}

# Tables whose season must lie between the first season on record and the current one.
SEASON_RANGE_TABLES = ["dates", "games", "plays", "xa_field_goals", "xa_fourth_downs"]
FIRST_RECORDED_SEASON = 1999
CURRENT_SEASON = 2023

# Declared references: (child table, child column, parent table, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("plays", "game_id", "games", "game_id"),
    ("plays", "home_team_code", "teams", "team_code"),
    ("plays", "away_team_code", "teams", "team_code"),
    ("plays", "off_team_code", "teams", "team_code"),
    ("plays", "def_team_code", "teams", "team_code"),
    ("games", "home_team_code", "teams", "team_code"),
    ("games", "away_team_code", "teams", "team_code"),
    ("teams_players", "player_id", "players", "player_id"),
    ("teams_players", "team_code", "teams", "team_code"),
]

# Smallest healthy row count, per table.
MIN_ROWS: dict[str, int] = {"xa_fourth_downs": 100}


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: Mapping[str, DataFrame], declared: Mapping[str, list[str]] = NOT_NULL) -> DataFrame:
    """NULL count for every declared column; one aggregation per table."""
    parts = []
    for table, cols in declared.items():
        wide = tables[table].agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        rows = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("failing_rows"))
            for c in cols
        ])).alias("r")
        parts.append(wide.select(rows).select("r.*"))
    spark = next(iter(tables.values())).sparkSession
    return _union(spark, parts, "table_name string, column_name string, failing_rows bigint")


def check_unique(tables: Mapping[str, DataFrame], declared: Mapping[str, str] = UNIQUE) -> DataFrame:
    """Repeated non-NULL values per declared unique column: how many values, how many rows."""
    parts = []
    for table, col in declared.items():
        repeated = (
            tables[table].where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
        )
        parts.append(repeated.agg(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.count(F.lit(1)).cast("long").alias("failing_values"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failing_rows"),
        ))
    spark = next(iter(tables.values())).sparkSession
    return _union(spark, parts, "table_name string, column_name string, failing_values bigint, failing_rows bigint")


def check_season_range(
    tables: Mapping[str, DataFrame],
    names: list[str] = SEASON_RANGE_TABLES,
    low: int = FIRST_RECORDED_SEASON,
    high: int = CURRENT_SEASON,
) -> DataFrame:
    """Rows whose non-NULL season lies outside [low, high]."""
    parts = []
    for table in names:
        s = F.col("season_nbr")
        parts.append(tables[table].agg(
            F.lit(table).alias("table_name"),
            F.count_if(s.isNotNull() & ((s < low) | (s > high))).cast("long").alias("failing_rows"),
        ))
    spark = next(iter(tables.values())).sparkSession
    return _union(spark, parts, "table_name string, failing_rows bigint")


def check_references(
    tables: Mapping[str, DataFrame], declared: list[tuple[str, str, str, str]] = REFERENCES
) -> DataFrame:
    """Child rows whose non-NULL key equals no parent value (exact match).

    Child values are counted per distinct value first (combined map-side), so a
    value carried by a large share of the rows, such as a busy franchise code,
    reaches the join as one row rather than as a hot partition.
    """
    parts = []
    counted: dict[str, DataFrame] = {}
    for child in dict.fromkeys(c for c, _, _, _ in declared):
        cols = list(dict.fromkeys(cc for c, cc, _, _ in declared if c == child))
        # One pass over the child table counts the values of all its key columns.
        stacked = tables[child].select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cols
        ])).alias("s")).select("s.k", "s.v")
        counted[child] = stacked.where(F.col("v").isNotNull()).groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    for child, ccol, parent, pcol in declared:
        values = counted[child].where(F.col("k") == ccol).select("v", "n")
        keys = tables[parent].select(F.col(pcol).cast("string").alias("v")).where(F.col("v").isNotNull()).distinct()
        orphans = values.join(keys, "v", "left_anti")
        parts.append(orphans.agg(
            F.lit(child).alias("child_table"),
            F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            F.lit(pcol).alias("parent_column"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failing_rows"),
        ))
    spark = next(iter(tables.values())).sparkSession
    return _union(
        spark, parts,
        "child_table string, child_column string, parent_table string, parent_column string, failing_rows bigint",
    )


def check_row_counts(tables: Mapping[str, DataFrame], minimums: Mapping[str, int] = MIN_ROWS) -> DataFrame:
    """1 for each table with fewer rows than its minimum, else 0."""
    parts = []
    for table, low in minimums.items():
        parts.append(tables[table].agg(
            F.lit(table).alias("table_name"),
            F.when(F.count(F.lit(1)) < low, 1).otherwise(0).cast("long").alias("failing"),
        ))
    spark = next(iter(tables.values())).sparkSession
    return _union(spark, parts, "table_name string, failing bigint")


def _table_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Not-NULL, season-range and row-count checks, one aggregation per table.

    Each table is read once for all of its column-level checks.
    """
    parts = []
    for table in dict.fromkeys([*NOT_NULL, *SEASON_RANGE_TABLES, *MIN_ROWS]):
        aggs, rows = [], []
        for i, c in enumerate(NOT_NULL.get(table, [])):
            aggs.append(F.count_if(F.col(c).isNull()).cast("long").alias(f"n{i}"))
            rows.append((c, "not_null", F.col(f"n{i}")))
        if table in SEASON_RANGE_TABLES:
            s = F.col("season_nbr")
            out_of_range = s.isNotNull() & ((s < FIRST_RECORDED_SEASON) | (s > CURRENT_SEASON))
            aggs.append(F.count_if(out_of_range).cast("long").alias("season_out"))
            rows.append(("season_nbr", "season_range", F.col("season_out")))
        if table in MIN_ROWS:
            aggs.append(F.count(F.lit(1)).alias("row_count"))
            rows.append(("*", "row_count", F.when(F.col("row_count") < MIN_ROWS[table], 1).otherwise(0)))
        wide = tables[table].agg(*aggs)
        parts.append(wide.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit(check).alias("check_name"), value.cast("long").alias("failing"))
            for col, check, value in rows
        ])).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared check as one row: table, column, check, failures, passed."""
    profiles = _table_profiles(tables)
    uq = check_unique(tables).select(
        "table_name", "column_name", F.lit("unique").alias("check_name"), F.col("failing_values").alias("failing")
    )
    rf = check_references(tables).select(
        F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"),
        F.lit("relationship").alias("check_name"), F.col("failing_rows").alias("failing"),
    )
    out = profiles.unionByName(uq).unionByName(rf)
    return out.withColumn("passed", F.col("failing") == 0)
