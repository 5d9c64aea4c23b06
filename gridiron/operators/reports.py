"""Season, team, game and player reports.

Most reports read the *distinct* staged plays: a play delivered twice as identical
rows counts once, while differing copies of a play both count. Whole-row
deduplication groups on the play key and a 128-bit fingerprint of the row, so the
shuffle carries the key, the fingerprint and only the columns a report uses.
All reports are grouped aggregations with map-side partial aggregation; the
top-k reports use ``row_number`` filters that Spark trims per partition before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions import franchise_code, row_fingerprint
from gridiron.operators.staging import STAGED_PLAY_COLUMNS

FINGERPRINT = "_row_fp"


def with_fingerprint(staged: DataFrame) -> DataFrame:
    """Staged plays with a fingerprint of all staged columns, to be stored beside them."""
    return staged.withColumn(FINGERPRINT, row_fingerprint([c for c in STAGED_PLAY_COLUMNS if c in staged.columns]))


def distinct_plays(staged: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the staged plays (all by default), identical rows kept once.

    Rows are equal when every staged column is equal. Only the play key, the
    fingerprint of all staged columns and the chosen columns travel through the
    shuffle, and all of them are grouping keys of one hash aggregation. A stored
    fingerprint is used if the plays carry one.
    """
    if FINGERPRINT not in staged.columns:
        staged = with_fingerprint(staged)
    chosen = columns or [c for c in staged.columns if c != FINGERPRINT]
    keys = [F.col(c).alias(f"_key_{i}") for i, c in enumerate(("play_key", FINGERPRINT))]
    return staged.select(*keys, *chosen).distinct().select(*chosen)


def count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def sum_if(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; 0 when none do."""
    return F.coalesce(F.sum(F.when(cond, value).otherwise(F.lit(0))), F.lit(0)).cast("long")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def season_summary(
    plays: DataFrame, games: DataFrame, field_goals: DataFrame, fourth_downs: DataFrame
) -> DataFrame:
    """Games, plays, points and kicking and fourth-down rates per season and type.

    ``plays`` are the distinct staged plays; the other inputs are built tables.
    Only (season, type) pairs with a game get a row.
    """
    keys = ["season_nbr", "season_type_code"]
    g = games.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum(F.col("home_score") + F.col("away_score")).cast("long").alias("points"),
    )
    p = plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_plays"))
    fg = field_goals.groupBy(*keys).agg(
        F.sum("field_goals").alias("fg_attempts"), F.sum("successful_field_goals").alias("fg_made")
    )
    fd = fourth_downs.groupBy(*keys).agg(
        F.sum("fourth_down_attempts").alias("fourth_down_attempts"),
        F.sum("fourth_down_conversions").alias("fourth_down_conversions"),
    )
    out = g.join(p, keys, "left").join(fg, keys, "left").join(fd, keys, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        *keys,
        F.col("n_games").cast("long"),
        F.coalesce("n_plays", zero).cast("long").alias("n_plays"),
        F.col("points"),
        F.coalesce("fg_attempts", zero).cast("long").alias("fg_attempts"),
        F.coalesce("fg_made", zero).cast("long").alias("fg_made"),
        ratio(F.col("fg_made"), F.col("fg_attempts")).alias("fg_rate"),
        F.coalesce("fourth_down_attempts", zero).cast("long").alias("fourth_down_attempts"),
        F.coalesce("fourth_down_conversions", zero).cast("long").alias("fourth_down_conversions"),
        ratio(F.col("fourth_down_conversions"), F.col("fourth_down_attempts")).alias("fourth_down_rate"),
    )


def home_field_advantage(games: DataFrame) -> DataFrame:
    """Home win share and mean home margin per season and type."""
    margin = F.col("home_score") - F.col("away_score")
    return games.groupBy("season_nbr", "season_type_code").agg(
        F.count(F.lit(1)).alias("games"),
        count_if(margin > 0).alias("home_wins"),
        count_if(margin == 0).alias("ties"),
        (count_if(margin > 0) / F.count(F.lit(1))).cast("double").alias("home_win_share"),
        F.avg(margin).cast("double").alias("mean_home_margin"),
    )


def team_season_records(games: DataFrame) -> DataFrame:
    """Won-lost records and points for and against per team, season and type.

    Every game counts once for its home team and once for its away team.
    """
    sides = F.explode(F.array(
        F.struct(F.col("home_team_code").alias("team_code"), F.col("home_score").alias("own"),
                 F.col("away_score").alias("opp"), F.lit(True).alias("is_home")),
        F.struct(F.col("away_team_code").alias("team_code"), F.col("away_score").alias("own"),
                 F.col("home_score").alias("opp"), F.lit(False).alias("is_home")),
    )).alias("s")
    per_team = games.select("season_nbr", "season_type_code", sides).select(
        "season_nbr", "season_type_code", "s.*"
    )
    return per_team.groupBy("season_nbr", "season_type_code", "team_code").agg(
        F.count(F.lit(1)).alias("games"),
        count_if(F.col("own") > F.col("opp")).alias("wins"),
        count_if(F.col("own") < F.col("opp")).alias("losses"),
        count_if(F.col("own") == F.col("opp")).alias("ties"),
        F.sum("own").cast("long").alias("points_for"),
        F.sum("opp").cast("long").alias("points_against"),
        count_if(F.col("is_home")).alias("home_games"),
    )


def turnover_summary(plays: DataFrame) -> DataFrame:
    """Turnovers committed on offense and forced on defense, per team and season."""
    takeaway = (F.col("is_interception") | F.col("is_fumble_lost")).cast("long")
    zero = F.lit(0).cast("long")
    sides = F.explode(F.array(
        F.struct(F.col("off_team_code").alias("team_code"),
                 F.col("is_interception").cast("long").alias("ints"),
                 F.col("is_fumble_lost").cast("long").alias("fums"), zero.alias("takes")),
        F.struct(F.col("def_team_code").alias("team_code"), zero.alias("ints"),
                 zero.alias("fums"), takeaway.alias("takes")),
    )).alias("s")
    per_team = plays.select("season_nbr", sides).select("season_nbr", "s.*")
    out = per_team.groupBy("season_nbr", "team_code").agg(
        F.sum("ints").alias("interceptions_thrown"),
        F.sum("fums").alias("fumbles_lost"),
        F.sum("takes").alias("takeaways"),
    )
    return out.withColumn(
        "margin", F.col("takeaways") - F.col("interceptions_thrown") - F.col("fumbles_lost")
    )


def penalty_summary(plays: DataFrame) -> DataFrame:
    """Penalties and penalty yards per penalised franchise, season and penalty type."""
    return (
        plays.where(F.col("is_penalty"))
        .select("season_nbr", franchise_code("penalty_team").alias("team_code"), "penalty_type", "penalty_yards")
        .groupBy("season_nbr", "team_code", "penalty_type")
        .agg(F.count(F.lit(1)).alias("penalties"), F.sum("penalty_yards").cast("long").alias("penalty_yards"))
    )


DRIVE_KEYS = ["game_id", "drive", "off_team_code"]


def red_zone_efficiency(plays: DataFrame) -> DataFrame:
    """Share of drives reaching the opponent's 20 that end in a touchdown."""
    drives = plays.groupBy(*DRIVE_KEYS).agg(
        F.max("season_nbr").alias("season_nbr"),
        F.max(F.col("yardline_100").between(1, 20)).alias("red_zone"),
        F.max(F.col("is_pass_touchdown") | F.col("is_rush_touchdown")).alias("touchdown"),
    )
    return (
        drives.where(F.col("red_zone"))
        .groupBy("season_nbr", "off_team_code")
        .agg(
            F.count(F.lit(1)).alias("red_zone_drives"),
            count_if(F.col("touchdown")).alias("red_zone_touchdowns"),
        )
        .withColumn("rate", ratio(F.col("red_zone_touchdowns"), F.col("red_zone_drives")))
    )


def third_down_rates(plays: DataFrame) -> DataFrame:
    """Third-down conversion rate per offense and season."""
    attempt = F.col("is_third_down_converted") | F.col("is_third_down_failed")
    return (
        plays.where(attempt)
        .groupBy("season_nbr", "off_team_code")
        .agg(F.count(F.lit(1)).alias("attempts"), count_if(F.col("is_third_down_converted")).alias("conversions"))
        .withColumn("rate", ratio(F.col("conversions"), F.col("attempts")))
    )


def drive_summary(plays: DataFrame) -> DataFrame:
    """One row per drive: plays, scrimmage yards, start and end clock, how it ended."""
    scrimmage = F.col("is_pass_attempt") | F.col("is_rush_attempt")
    drives = plays.groupBy(*DRIVE_KEYS).agg(
        F.count(F.lit(1)).alias("n_plays"),
        sum_if(scrimmage, F.col("yards_gained")).alias("yards"),
        F.max("game_seconds_remaining").alias("start_seconds"),
        F.min("game_seconds_remaining").alias("end_seconds"),
        F.max("is_touchdown").alias("td"),
        F.max("is_field_goal_success").alias("fg"),
        F.max(F.col("is_interception") | F.col("is_fumble_lost")).alias("to"),
        F.max("is_punt_attempt").alias("punt"),
        F.max("is_field_goal_attempt").alias("fga"),
    )
    result = (
        F.when(F.col("td"), "touchdown")
        .when(F.col("fg"), "field_goal")
        .when(F.col("to"), "turnover")
        .when(F.col("punt"), "punt")
        .when(F.col("fga"), "missed_field_goal")
        .otherwise("other")
    )
    return drives.select(*DRIVE_KEYS, "n_plays", "yards", "start_seconds", "end_seconds", result.alias("result"))


def top_plays_by_yards(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest scrimmage gains of each season."""
    w = Window.partitionBy("season_nbr").orderBy(
        F.col("yards_gained").desc(), F.col("game_id").asc(), F.col("play_id").asc()
    )
    return (
        plays.where(F.col("is_pass_attempt") | F.col("is_rush_attempt"))
        .withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("season_nbr", "rank", "play_key", "game_id", "play_id", "off_team_code", "play_type", "yards_gained")
    )


def top_pass_connections(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` passer-receiver pairs with the most completions in each season."""
    pairs = (
        plays.where(
            F.col("is_complete_pass")
            & F.col("passer_player_id").isNotNull()
            & F.col("receiver_player_id").isNotNull()
        )
        .groupBy("season_nbr", "passer_player_id", "receiver_player_id")
        .agg(F.count(F.lit(1)).alias("completions"), F.sum("yards_gained").cast("long").alias("yards"))
    )
    w = Window.partitionBy("season_nbr").orderBy(
        F.col("completions").desc(), F.col("yards").desc(),
        F.col("passer_player_id").asc(), F.col("receiver_player_id").asc(),
    )
    return (
        pairs.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("season_nbr", "rank", "passer_player_id", "receiver_player_id", "completions", "yards")
    )


def player_season_passing(plays: DataFrame) -> DataFrame:
    complete = F.col("is_complete_pass")
    return (
        plays.where(F.col("passer_player_id").isNotNull())
        .groupBy("season_nbr", "passer_player_id")
        .agg(
            F.max("passer_player_name").alias("player_name"),
            count_if(F.col("is_pass_attempt") & ~F.col("is_sack")).alias("attempts"),
            count_if(complete).alias("completions"),
            sum_if(complete, F.col("yards_gained")).alias("passing_yards"),
            count_if(F.col("is_pass_touchdown")).alias("pass_touchdowns"),
            count_if(F.col("is_interception")).alias("interceptions"),
            count_if(F.col("is_sack")).alias("sacks"),
        )
    )


def player_season_receiving(plays: DataFrame) -> DataFrame:
    complete = F.col("is_complete_pass")
    return (
        plays.where(F.col("receiver_player_id").isNotNull())
        .groupBy("season_nbr", "receiver_player_id")
        .agg(
            F.max("receiver_player_name").alias("player_name"),
            count_if(F.col("is_pass_attempt")).alias("targets"),
            count_if(complete).alias("receptions"),
            sum_if(complete, F.col("yards_gained")).alias("receiving_yards"),
            count_if(F.col("is_pass_touchdown")).alias("receiving_touchdowns"),
        )
    )


def player_season_rushing(plays: DataFrame) -> DataFrame:
    return (
        plays.where(F.col("rusher_player_id").isNotNull() & F.col("is_rush_attempt"))
        .groupBy("season_nbr", "rusher_player_id")
        .agg(
            F.max("rusher_player_name").alias("player_name"),
            F.count(F.lit(1)).alias("carries"),
            F.sum("yards_gained").cast("long").alias("rushing_yards"),
            count_if(F.col("is_rush_touchdown")).alias("rushing_touchdowns"),
            count_if(F.col("is_fumble_lost")).alias("fumbles_lost"),
        )
    )


# Defensive credit columns, by statistic.
DEFENSIVE_GROUPS: dict[str, list[str]] = {
    "solo_tackles": ["solo_tackle_1_player_id", "solo_tackle_2_player_id"],
    "assisted_tackles": [
        "assist_tackle_1_player_id", "assist_tackle_2_player_id",
        "assist_tackle_3_player_id", "assist_tackle_4_player_id",
    ],
    "tackles_for_loss": ["tackle_for_loss_1_player_id", "tackle_for_loss_2_player_id"],
    "qb_hits": ["qb_hit_1_player_id", "qb_hit_2_player_id"],
    "interceptions": ["interception_player_id"],
}


def defensive_player_season(plays: DataFrame) -> DataFrame:
    """Tackles, tackles for loss, hits and interceptions per defender and season.

    Each play contributes at most once per statistic to a player, even when the
    player fills two slots of that statistic.
    """
    credits = F.array(*[
        F.struct(F.lit(stat).alias("stat"), F.col(c).alias("player_id"))
        for stat, cols in DEFENSIVE_GROUPS.items()
        for c in cols
    ])
    credited = F.array_distinct(F.filter(credits, lambda s: s["player_id"].isNotNull()))
    per_credit = plays.select("season_nbr", F.explode(credited).alias("c")).select(
        "season_nbr", "c.stat", "c.player_id"
    )
    return per_credit.groupBy("season_nbr", "player_id").agg(
        *[count_if(F.col("stat") == stat).alias(stat) for stat in DEFENSIVE_GROUPS]
    )


def kicker_season_field_goals(field_goals: DataFrame) -> DataFrame:
    """Attempts, makes, longest make and make rate per kicker and season."""
    made = F.col("successful_field_goals") == 1
    return (
        field_goals.groupBy("season_nbr", "kicker_player_id")
        .agg(
            F.sum("field_goals").alias("attempts"),
            F.sum("successful_field_goals").alias("made"),
            F.max(F.when(made, F.col("kick_distance_yards"))).alias("longest_made"),
        )
        .withColumn("make_rate", ratio(F.col("made"), F.col("attempts")))
    )


def field_goal_rates_by_distance(field_goals: DataFrame, band_yards: int = 10) -> DataFrame:
    """Make rate and mean kick angles per distance band."""
    band = (F.floor(F.col("kick_distance_yards") / band_yards) * band_yards).cast("long")
    return (
        field_goals.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.sum("field_goals").alias("attempts"),
            F.sum("successful_field_goals").alias("made"),
            F.avg("kick_angle_horizontal_degrees").alias("mean_horizontal_degrees"),
            F.avg("kick_angle_vertical_degrees").alias("mean_vertical_degrees"),
        )
        .select(
            "band", "attempts", "made", ratio(F.col("made"), F.col("attempts")).alias("make_rate"),
            "mean_horizontal_degrees", "mean_vertical_degrees",
        )
    )


def fourth_down_rates_by_distance(fourth_downs: DataFrame) -> DataFrame:
    """Conversion rate and mean gain per yards to go and play type."""
    return (
        fourth_downs.groupBy("yards_to_go", "play_type")
        .agg(
            F.sum("fourth_down_attempts").alias("attempts"),
            F.sum("fourth_down_conversions").alias("conversions"),
            F.avg("yards_gained").cast("double").alias("mean_yards_gained"),
        )
        .select(
            "yards_to_go", "play_type", "attempts", "conversions",
            ratio(F.col("conversions"), F.col("attempts")).alias("conversion_rate"), "mean_yards_gained",
        )
    )


def team_fourth_down_rates(fourth_downs: DataFrame) -> DataFrame:
    """Fourth-down attempts, conversions and games per offense and season."""
    return (
        fourth_downs.groupBy("season_nbr", "off_team_code")
        .agg(
            F.sum("fourth_down_attempts").alias("attempts"),
            F.sum("fourth_down_conversions").alias("conversions"),
            F.countDistinct("game_id").alias("games"),
        )
        .select(
            "season_nbr", "off_team_code", "attempts", "conversions",
            ratio(F.col("conversions"), F.col("attempts")).alias("conversion_rate"), "games",
        )
    )


def game_team_stats(plays: DataFrame) -> DataFrame:
    """Scrimmage plays, yards, first downs, turnovers and penalties per game and offense."""
    is_pass, is_rush = F.col("is_pass_attempt"), F.col("is_rush_attempt")
    out = plays.groupBy("game_id", "off_team_code").agg(
        count_if(is_pass | is_rush).alias("scrimmage_plays"),
        sum_if(is_pass, F.col("yards_gained")).alias("pass_yards"),
        sum_if(is_rush, F.col("yards_gained")).alias("rush_yards"),
        count_if(F.col("is_first_down_rush") | F.col("is_first_down_pass") | F.col("is_first_down_penalty")).alias("first_downs"),
        count_if(F.col("is_interception") | F.col("is_fumble_lost")).alias("turnovers"),
        count_if(F.col("is_penalty")).alias("penalties"),
    )
    return out.select(
        "game_id", "off_team_code", "scrimmage_plays", "pass_yards", "rush_yards",
        (F.col("pass_yards") + F.col("rush_yards")).alias("total_yards"),
        "first_downs", "turnovers", "penalties",
    )


# Roster position groups for head counts; any other position (or none) is "other".
POSITION_GROUPS: dict[str, list[str]] = {
    "qb": ["QB"],
    "rb": ["RB", "FB"],
    "wr": ["WR"],
    "te": ["TE"],
    "k": ["K"],
    "p": ["P"],
    "defense": ["DE", "DT", "LB", "OLB", "ILB", "CB", "SS", "FS", "NT"],
}


def roster_position_pivot(team_players: DataFrame) -> DataFrame:
    """Head count per season and team, one column per position group."""
    pos = F.col("position_code")
    known = [p for group in POSITION_GROUPS.values() for p in group]
    counts = [count_if(pos.isin(*group)).alias(name) for name, group in POSITION_GROUPS.items()]
    other = count_if(pos.isNull() | ~pos.isin(*known)).alias("other")
    return team_players.groupBy("season_nbr", "team_code").agg(
        *counts, other, F.count(F.lit(1)).alias("total")
    )


def player_career_spans(team_players: DataFrame) -> DataFrame:
    """First and last season, seasons played and teams per player."""
    return team_players.groupBy("player_id").agg(
        F.min("season_nbr").alias("first_season"),
        F.max("season_nbr").alias("last_season"),
        F.countDistinct("season_nbr").alias("n_seasons"),
        F.countDistinct("team_code").alias("n_teams"),
        F.array_sort(F.collect_set("team_code")).alias("teams"),
    )


def player_multi_team_seasons(team_players: DataFrame) -> DataFrame:
    """Players listed by two or more teams in one season."""
    return (
        team_players.groupBy("season_nbr", "player_id")
        .agg(
            F.max("player_name").alias("player_name"),
            F.countDistinct("team_code").alias("n_teams"),
            F.array_sort(F.collect_set("team_code")).alias("teams"),
        )
        .where(F.col("n_teams") >= 2)
        .select("season_nbr", "player_id", "player_name", "n_teams", "teams")
    )


def player_game_log(plays: DataFrame) -> DataFrame:
    """Per game and player: passing, rushing and receiving production.

    Each play credits its passer, rusher and receiver (when present) in one
    exploded row per role, so a single partially aggregated grouping by game and
    player produces the log.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    yards = F.col("yards_gained")
    complete = F.col("is_complete_pass")

    def credit(role: str, **measures: Column) -> Column:
        fields = {
            "pass_attempts": zero, "completions": zero, "passing_yards": zero, "passing_tds": zero,
            "carries": zero, "rushing_yards": zero, "rushing_tds": zero,
            "targets": zero, "receptions": zero, "receiving_yards": zero, "receiving_tds": zero,
        }
        fields.update(measures)
        return F.struct(
            F.col(f"{role}_player_id").alias("player_id"),
            F.col(f"{role}_player_name").alias("player_name"),
            *[c.cast("long").alias(name) for name, c in fields.items()],
        )

    def flag(cond: Column) -> Column:
        return F.when(cond, one).otherwise(zero)

    roles = F.array(
        credit(
            "passer",
            pass_attempts=flag(F.col("is_pass_attempt") & ~F.col("is_sack")),
            completions=flag(complete),
            passing_yards=F.when(complete, yards).otherwise(zero),
            passing_tds=flag(F.col("is_pass_touchdown")),
        ),
        credit(
            "rusher",
            carries=flag(F.col("is_rush_attempt")),
            rushing_yards=F.when(F.col("is_rush_attempt"), yards).otherwise(zero),
            rushing_tds=flag(F.col("is_rush_touchdown")),
        ),
        credit(
            "receiver",
            targets=flag(F.col("is_pass_attempt")),
            receptions=flag(complete),
            receiving_yards=F.when(complete, yards).otherwise(zero),
            receiving_tds=flag(F.col("is_pass_touchdown")),
        ),
    )
    credited = plays.select(
        "game_id", "season_nbr", "game_date",
        F.explode(F.filter(roles, lambda r: r["player_id"].isNotNull())).alias("r"),
    ).select("game_id", "season_nbr", "game_date", "r.*")
    measures = [
        "pass_attempts", "completions", "passing_yards", "passing_tds", "carries", "rushing_yards",
        "rushing_tds", "targets", "receptions", "receiving_yards", "receiving_tds",
    ]
    out = credited.groupBy("game_id", "player_id").agg(
        F.max("season_nbr").alias("season_nbr"),
        F.max("game_date").alias("game_date"),
        F.max("player_name").alias("player_name"),
        *[F.sum(m).cast("long").alias(m) for m in measures],
    )
    return out.withColumns({
        "scrimmage_yards": F.col("rushing_yards") + F.col("receiving_yards"),
        "touchdowns": F.col("passing_tds") + F.col("rushing_tds") + F.col("receiving_tds"),
    })
