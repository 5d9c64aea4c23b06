"""Audits of the delivered data: repeats, conflicts, codes, unparsable numbers, quarantine.

None of these change the staged tables; they report or set aside rows so that
data problems are visible. Whole-row comparisons use a 128-bit row fingerprint,
so a shuffle carries the fingerprint and a few identifying columns, not full rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions import franchise_code, int_or_zero, is_decimal_text, row_fingerprint, surrogate_key, trimmed
from gridiron.operators.identity import is_malformed_id
from gridiron.operators.staging import PLAYER_ID_NAME_PAIRS, RAW_INTEGER_COLUMNS, STAGED_PLAY_COLUMNS

FP = "_row_fp"


def deduplicated_plays(staged: DataFrame) -> DataFrame:
    """Staged plays with each play key once.

    Identical copies collapse to that row; when copies differ, one of them is kept
    whole (Spark keeps all columns of the same input row).
    """
    return staged.dropDuplicates(["play_key"])


def duplicate_play_report(staged: DataFrame) -> DataFrame:
    """Play keys held by more than one staged row, with copies and distinct versions."""
    cols = [c for c in STAGED_PLAY_COLUMNS if c in staged.columns]
    return (
        staged.select("play_key", "game_id", "play_id", row_fingerprint(cols).alias(FP))
        .groupBy("play_key")
        .agg(
            F.max("game_id").alias("game_id"),
            F.max("play_id").alias("play_id"),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(FP).alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
    )


TEAM_COLUMNS = ["home_team", "away_team", "posteam", "defteam"]


def team_code_consolidation_counts(raw: DataFrame) -> DataFrame:
    """Rows per raw team-code text in each team column, with its franchise code."""
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("team_column"), F.col(c).alias("raw_code")) for c in TEAM_COLUMNS
    ])).alias("t")).select("t.team_column", "t.raw_code")
    return (
        stacked.where(F.col("raw_code").isNotNull())
        .groupBy("team_column", "raw_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("team_column", "raw_code", franchise_code("raw_code").alias("franchise_code"), "n_rows")
    )


def unparsable_numeric_audit(raw: DataFrame, columns: Sequence[str] = RAW_INTEGER_COLUMNS) -> DataFrame:
    """Per raw integer column, present values and present values that are not numbers.

    One pass computes both counts for every column; the result is then turned into
    one row per column.
    """
    aggs = []
    for c in columns:
        present = F.col(c).isNotNull()
        aggs.append(F.count(F.col(c)).alias(f"n__{c}"))
        aggs.append(F.count_if(present & ~is_decimal_text(c)).cast("long").alias(f"u__{c}"))
    wide = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("non_null_rows"),
                 F.col(f"u__{c}").alias("unparsable_rows"))
        for c in columns
    ])).alias("r")
    return wide.select(rows).select("r.column_name", "r.non_null_rows", "r.unparsable_rows")


def _expand(reasons: Column) -> Column:
    """Explode (reason, n) pairs into n rows per reason."""
    return F.explode(F.flatten(F.transform(
        F.filter(reasons, lambda r: r["n"] > 0),
        lambda r: F.array_repeat(r["reason"], r["n"].cast("int")),
    )))


def quarantine_play_rows(raw: DataFrame) -> DataFrame:
    """Raw plays set aside with a reason each: no possession, repeated row, conflicting key.

    A repeated row is every identical copy after the first; a conflicting key is
    every raw row of a play key whose raw rows are not all identical. Raw rows are
    shuffled once, by play key, carrying only a fingerprint and identifying
    columns; versions of a key are then counted within the same partitions.
    """
    play_id = int_or_zero("play_id")
    rows = raw.select(
        surrogate_key([F.col("game_id"), play_id]).alias("play_key"),
        F.col("game_id"),
        play_id.alias("play_id"),
        F.col("source_file"),
        (franchise_code("posteam").isNull() | franchise_code("defteam").isNull()).alias("no_possession"),
        row_fingerprint(raw.columns).alias(FP),
    )
    copies = (
        rows.repartition("play_key")
        .groupBy("play_key", FP)
        .agg(
            F.first("game_id").alias("game_id"),
            F.first("play_id").alias("play_id"),
            F.first("source_file").alias("source_file"),
            F.first("no_possession").alias("no_possession"),
            F.count(F.lit(1)).alias("copies"),
        )
        .withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("play_key")))
    )
    reasons = F.array(
        F.struct(F.lit("no_possession").alias("reason"),
                 F.when(F.col("no_possession"), F.col("copies")).otherwise(0).alias("n")),
        F.struct(F.lit("repeated_row").alias("reason"), (F.col("copies") - 1).alias("n")),
        F.struct(F.lit("conflicting_key").alias("reason"),
                 F.when(F.col("versions") > 1, F.col("copies")).otherwise(0).alias("n")),
    )
    return copies.select("play_key", "game_id", "play_id", "source_file", _expand(reasons).alias("reason"))


ROSTER_IDENTITY = ["season", "team", "gsis_id", "full_name"]


def quarantine_roster_rows(raw: DataFrame) -> DataFrame:
    """Roster rows set aside with a reason each.

    Reasons: ``null_id``, ``malformed_id`` (trimmed id not starting ``00-``),
    ``null_name`` (NULL or blank), ``bad_height`` (trimmed height not a number, or
    NULL), ``bad_weight`` (NULL or not a number) and ``repeated_row`` (every
    identical copy after the first).
    """
    one = F.lit(1)
    zero = F.lit(0)
    row_reasons = F.array(
        F.struct(F.lit("null_id").alias("reason"), F.when(F.col("gsis_id").isNull(), one).otherwise(zero).alias("n")),
        F.struct(F.lit("malformed_id").alias("reason"),
                 F.when(F.coalesce(is_malformed_id(trimmed("gsis_id")), F.lit(False)), one).otherwise(zero).alias("n")),
        F.struct(F.lit("null_name").alias("reason"),
                 F.when(F.coalesce(trimmed("full_name"), F.lit("")) == "", one).otherwise(zero).alias("n")),
        F.struct(F.lit("bad_height").alias("reason"),
                 F.when(F.coalesce(is_decimal_text("height"), F.lit(False)), zero).otherwise(one).alias("n")),
        F.struct(F.lit("bad_weight").alias("reason"),
                 F.when(F.coalesce(is_decimal_text("weight"), F.lit(False)), zero).otherwise(one).alias("n")),
    )
    per_row = raw.select(*ROSTER_IDENTITY, _expand(row_reasons).alias("reason"))
    repeats = (
        raw.select(*ROSTER_IDENTITY, row_fingerprint(raw.columns).alias(FP))
        .groupBy(FP, *ROSTER_IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*ROSTER_IDENTITY, F.explode(F.array_repeat(F.lit("repeated_row"), (F.col("copies") - 1).cast("int"))).alias("reason"))
    )
    return per_row.unionByName(repeats)


def player_name_variants(staged: DataFrame, pairs: Sequence[tuple[str, str]] = PLAYER_ID_NAME_PAIRS) -> DataFrame:
    """Distinct name spellings per player id across all participant roles.

    ``n_plays`` counts staged rows on which the id appears in any role, with or
    without a name, once per row. Ids that never have a name get no row.
    """
    ids = F.array(*[F.col(i) for i, _ in pairs])
    named = F.array(*[F.struct(F.col(i).alias("player_id"), F.col(n).alias("name")) for i, n in pairs])
    per_name = (
        staged.select(ids.alias("ids"), F.posexplode(named).alias("pos", "p"))
        .select("ids", "pos", "p.player_id", "p.name")
        .where(F.col("player_id").isNotNull())
        .groupBy("player_id", "name")
        # The first role that holds the id counts the row once.
        .agg(F.count_if(F.array_position("ids", F.col("player_id")) == F.col("pos") + 1).cast("long").alias("rows_first"))
    )
    return per_name.groupBy("player_id").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.count("name").alias("n_names"),
        F.sum("rows_first").cast("long").alias("n_plays"),
    ).where("n_names > 0")
