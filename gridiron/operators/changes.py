"""What a later delivery of plays changes against an earlier one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.operators.reports import FINGERPRINT
from gridiron.operators.staging import STAGED_PLAY_COLUMNS


def delivery_changes(old: DataFrame, new: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per play that ``new`` adds, withdraws or corrects, in the games it holds.

    Both inputs are staged plays with their fingerprints. A correction names the columns in
    which the play's values (over all its copies) differ. ``in_refresh_window`` tells whether
    a refresh from ``cutoff`` on picks the play up.

    Plays are first compared by fingerprint alone; only those that differ have their columns
    compared, so the work on values grows with the changes, not with the deliveries.
    """
    games = new.select("game_id").distinct()
    both = old.join(games, "game_id", "left_semi").withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    versions = both.groupBy("play_key", "game_id", "play_id", FINGERPRINT).agg(
        F.bool_or("is_new").alias("in_new"),
        F.bool_and("is_new").alias("only_new"),
        F.bool_or(F.col("is_new") & (F.col("game_date") >= F.lit(cutoff))).alias("in_refresh_window"),
    )
    plays = versions.groupBy("play_key", "game_id", "play_id").agg(
        F.bool_or("in_new").alias("in_new"),
        F.bool_or(~F.col("only_new")).alias("in_old"),
        F.bool_or(F.col("only_new") | ~F.col("in_new")).alias("differs"),
        F.coalesce(F.bool_or("in_refresh_window"), F.lit(False)).alias("in_refresh_window"),
    ).where("differs")

    # Values of the plays that both deliveries have in different versions.
    values = F.explode(F.array(*(
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in STAGED_PLAY_COLUMNS if c != "play_key"
    )))
    changed = (
        both.join(plays.where("in_new AND in_old").select("play_key"), "play_key", "left_semi")
        .select("play_key", "is_new", values.alias("v"))
        .groupBy("play_key", "v.column", "v.value")
        .agg(F.min("is_new").alias("low"), F.max("is_new").alias("high"))
        .where("low = high")
        .groupBy("play_key")
        .agg(F.array_sort(F.collect_set("column")).alias("changed_columns"))
    )
    status = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "withdrawn").otherwise("corrected")
    return (
        plays.join(changed, "play_key", "left")
        .where("NOT (in_new AND in_old) OR changed_columns IS NOT NULL")
        .select(
            "play_key", "game_id", "play_id", status.alias("status"),
            F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"), "in_refresh_window",
        )
    )
