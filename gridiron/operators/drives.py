"""Drives as sequences of plays: what a situation is worth, and which calls recur."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.plans.storage import read_table, write_table

DRIVE = ["game_id", "drive", "is_home_team"]
STATE = ["down", "distance", "yardline_band"]
SCORES = ["off_team_score", "def_team_score", "off_team_score_post", "def_team_score_post"]
MIN_SHARE = 0.01


def plays_of_drives(staged: DataFrame, *columns: str) -> DataFrame:
    """One row per play with its drive and ``columns``: of differing copies, each column's greatest value."""
    chosen = [c for c in dict.fromkeys((*DRIVE, *columns)) if c not in ("game_id", "play_id")]
    return staged.groupBy("game_id", "play_id").agg(*(F.max(c).alias(c) for c in chosen))


def expected_points(staged: DataFrame) -> DataFrame:
    """Points an offense can expect from a situation until its drive ends, per down, distance and field position.

    The plays of a drive are steps of a Markov chain that ends with the drive. Spark counts the
    steps between situations; the values then solve one linear system with a row per situation,
    of which there are a few hundred at most.
    """
    plays = plays_of_drives(staged, "down", "yards_to_go", "yardline_100", *SCORES)
    distance = F.when(F.col("yards_to_go") <= 3, "short").when(F.col("yards_to_go") <= 7, "medium").otherwise("long")
    points = F.col("off_team_score_post") - F.col("off_team_score") - F.col("def_team_score_post") + F.col("def_team_score")
    state = F.struct("down", distance.alias("distance"), (10 * F.floor(F.col("yardline_100") / 10)).alias("yardline_band")).alias("state")
    steps = plays.select(*DRIVE, "play_id", state, points.alias("points"))
    after = F.lead("state").over(Window.partitionBy(*DRIVE).orderBy("play_id")).alias("after")
    counted = steps.select("state", "points", after).groupBy("state", "after").agg(F.count(F.lit(1)).alias("n"), F.sum("points").alias("points")).collect()
    states = {s: i for i, s in enumerate(sorted({r["state"] for r in counted}))}
    moves, gains, plays_in = np.zeros((len(states),) * 2), np.zeros(len(states)), np.zeros(len(states))
    for row in counted:
        i = states[row["state"]]
        plays_in[i] += row["n"]
        gains[i] += row["points"]
        if row["after"] is not None:
            moves[i, states[row["after"]]] += row["n"]
    values = np.linalg.solve(np.diag(plays_in) - moves, gains) if states else gains
    rows = [(*s, int(plays_in[i]), float(values[i])) for s, i in states.items()]
    return staged.sparkSession.createDataFrame(rows, "down long, distance string, yardline_band long, n_plays long, expected_points double")


def recurring_calls(staged: DataFrame, folder: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Series of two or more play calls that at least ``min_share`` of the drives show in this order.

    Series grow call by call. For each drive and series found so far only the place where the
    series first ends is kept, and every different call after it makes a longer one. Those that too
    few drives show are dropped before the next level, since no longer series can be more frequent.
    ``folder``: a new shared folder for the levels.
    """
    spark = staged.sparkSession
    plays = plays_of_drives(staged, "play_type", "pass_location", "run_location").where(F.col("play_type").isin("pass", "run"))
    place = F.when(F.col("play_type") == "pass", F.col("pass_location")).otherwise(F.col("run_location"))
    call = F.concat_ws(" ", "play_type", place)
    drives = plays.groupBy(*DRIVE).agg(F.sort_array(F.collect_list(F.struct("play_id", call.alias("call"))))["call"].alias("left"))
    write_table(drives.select("left", F.array().cast("array<string>").alias("calls")), f"{folder}/0")
    grown, found, level = read_table(spark, f"{folder}/0"), [], 0
    total = grown.count()
    while True:
        level += 1
        step = grown.select("left", "calls", F.explode(F.array_distinct("left")).alias("call"))
        rest = F.slice("left", (F.array_position("left", F.col("call")) + 1).cast("int"), F.greatest(F.size("left"), F.lit(1)))
        write_table(step.select(rest.alias("left"), F.concat("calls", F.array("call")).alias("calls")), f"{folder}/{level}")
        grown = read_table(spark, f"{folder}/{level}")
        counts = grown.groupBy("calls").agg(F.count(F.lit(1)).alias("n_drives"), (F.count(F.lit(1)) / total).alias("share"))
        write_table(counts.where(F.col("share") >= min_share), f"{folder}/frequent-{level}")
        frequent = read_table(spark, f"{folder}/frequent-{level}")
        if level > 1:
            found.append(frequent)
        if frequent.isEmpty():
            break
        grown = grown.where(F.size("left") > 0).join(frequent, "calls", "left_semi")
    out = found[0] if found else frequent
    for more in found[1:]:
        out = out.union(more)
    return out
