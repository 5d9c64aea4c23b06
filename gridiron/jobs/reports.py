"""Report jobs over the raw sources: seasons, teams, games, players, kicking, fourth downs.

Each job takes a Spark session and the folder of raw tables and returns a
DataFrame. With ``root``, the root of a built warehouse, it reads the tables stored
there instead, as they now stand. Reports read distinct staged plays (identical deliveries count once)
or the built tables, as their docstrings say. Beside each job is a DuckDB
statement of what it returns, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.jobs import sql_text as q
from gridiron.jobs.quality import refreshed_warehouse
from gridiron.operators import progression, ratings, reports
from gridiron.plans.storage import read_table, write_table
from gridiron.plans.warehouse import Warehouse


def season_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Games, plays, points, field-goal and fourth-down rates per season and type."""
    w = Warehouse.of(spark, folder, root)
    return reports.season_summary(w.distinct_plays("season_nbr", "season_type_code"), w.games, w.field_goals, w.fourth_downs)


def home_field_advantage_by_season(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Home win share and mean home margin per season and type."""
    return reports.home_field_advantage(Warehouse.of(spark, folder, root).game_rollup)


def team_season_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Won-lost records and points for and against per team, season and type."""
    return reports.team_season_records(Warehouse.of(spark, folder, root).game_rollup)


def turnover_summary_team_season(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Turnovers committed and forced per team and season."""
    return reports.turnover_summary(Warehouse.of(spark, folder, root).distinct_plays(
        "season_nbr", "off_team_code", "def_team_code", "is_interception", "is_fumble_lost",
    ))


def penalty_summary_team_season(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Penalties and penalty yards per penalised team, season and penalty type."""
    return reports.penalty_summary(Warehouse.of(spark, folder, root).distinct_plays(
        "season_nbr", "penalty_type", "is_penalty", "penalty_team", "penalty_yards",
    ))


def red_zone_efficiency(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Touchdown share of red-zone drives per offense and season."""
    return reports.red_zone_efficiency(Warehouse.of(spark, folder, root).distinct_plays(
        "season_nbr", "game_id", "off_team_code", "yardline_100", "drive", "is_pass_touchdown",
        "is_rush_touchdown",
    ))


def third_down_conversion_rates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Third-down conversion rate per offense and season."""
    return reports.third_down_rates(Warehouse.of(spark, folder, root).distinct_plays(
        "season_nbr", "off_team_code", "is_third_down_converted", "is_third_down_failed",
    ))


def drive_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One row per drive with plays, yards, clock and result."""
    return reports.drive_summary(Warehouse.of(spark, folder, root).distinct_plays(
        "game_id", "off_team_code", "game_seconds_remaining", "drive", "yards_gained",
        "is_field_goal_success", "is_interception", "is_fumble_lost", "is_rush_attempt", "is_pass_attempt",
        "is_touchdown", "is_field_goal_attempt", "is_punt_attempt",
    ))


def top_plays_by_yards(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The ten longest scrimmage gains of each season."""
    return reports.top_plays_by_yards(Warehouse.of(spark, folder, root).distinct_plays(
        "play_key", "season_nbr", "play_id", "game_id", "off_team_code", "play_type", "yards_gained",
        "is_rush_attempt", "is_pass_attempt",
    ))


def top_pass_connections(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The ten passer-receiver pairs with the most completions in each season."""
    return reports.top_pass_connections(Warehouse.of(spark, folder, root).distinct_plays(
        "season_nbr", "yards_gained", "is_complete_pass", "passer_player_id", "receiver_player_id",
    ))


def player_season_passing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return reports.player_season_passing(Warehouse.of(spark, folder, root).distinct_plays(
        "season_nbr", "yards_gained", "is_interception", "is_pass_attempt", "is_sack", "is_pass_touchdown",
        "is_complete_pass", "passer_player_id", "passer_player_name",
    ))


def player_season_receiving(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return reports.player_season_receiving(Warehouse.of(spark, folder, root).distinct_plays(
        "season_nbr", "yards_gained", "is_pass_attempt", "is_pass_touchdown", "is_complete_pass",
        "receiver_player_id", "receiver_player_name",
    ))


def player_season_rushing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return reports.player_season_rushing(Warehouse.of(spark, folder, root).distinct_plays(
        "season_nbr", "yards_gained", "is_fumble_lost", "is_rush_attempt", "is_rush_touchdown",
        "rusher_player_id", "rusher_player_name",
    ))


def defensive_player_season(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return reports.defensive_player_season(Warehouse.of(spark, folder, root).distinct_plays(
        "season_nbr", "interception_player_id", "tackle_for_loss_1_player_id", "tackle_for_loss_2_player_id",
        "qb_hit_1_player_id", "qb_hit_2_player_id", "solo_tackle_1_player_id", "solo_tackle_2_player_id",
        "assist_tackle_1_player_id", "assist_tackle_2_player_id", "assist_tackle_3_player_id",
        "assist_tackle_4_player_id",
    ))


def game_team_stats(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Scrimmage plays, yards, first downs, turnovers and penalties per game and offense."""
    return reports.game_team_stats(Warehouse.of(spark, folder, root).distinct_plays(
        "game_id", "off_team_code", "yards_gained", "is_first_down_rush", "is_first_down_pass",
        "is_first_down_penalty", "is_interception", "is_penalty", "is_fumble_lost", "is_rush_attempt",
        "is_pass_attempt",
    ))


def kicker_season_field_goals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return reports.kicker_season_field_goals(Warehouse.of(spark, folder, root).field_goals)


def field_goal_rates_by_distance(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return reports.field_goal_rates_by_distance(Warehouse.of(spark, folder, root).field_goals)


def fourth_down_rates_by_distance(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return reports.fourth_down_rates_by_distance(Warehouse.of(spark, folder, root).fourth_downs)


def team_fourth_down_rates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return reports.team_fourth_down_rates(Warehouse.of(spark, folder, root).fourth_downs)


def roster_position_pivot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Roster head count per season and team by position group."""
    return reports.roster_position_pivot(Warehouse.of(spark, folder, root).team_players)


def player_career_spans(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return reports.player_career_spans(Warehouse.of(spark, folder, root).team_players)


def player_multi_team_seasons(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return reports.player_multi_team_seasons(Warehouse.of(spark, folder, root).team_players)


def scoring_plays(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every play after which a game's score changed."""
    return progression.scoring_plays(Warehouse.of(spark, folder, root).distinct_plays(*progression.SCORE_COLUMNS))


def lead_changes_per_game(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return progression.lead_changes(Warehouse.of(spark, folder, root).distinct_plays(*progression.SCORE_COLUMNS))


def quarter_scoring_pivot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Points per game and team in each quarter."""
    w = Warehouse.of(spark, folder, root)
    return progression.quarter_scoring_pivot(w.distinct_plays(*progression.SCORE_COLUMNS), w.game_rollup)


def team_ratings_least_squares(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-season team ratings that best explain regular-season margins."""
    return ratings.team_ratings_least_squares(Warehouse.of(spark, folder, root).games)


def elo_team_ratings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """End-of-season Elo ratings per team."""
    return ratings.elo_team_ratings(Warehouse.of(spark, folder, root).games)


# Reference SQL (DuckDB) for the jobs above.
SEASON_SUMMARY_SQL = q.with_tables("""
    SELECT g.season_nbr, g.season_type_code, g.n_games, COALESCE(p.n_plays, 0) AS n_plays, g.points,
        COALESCE(f.a, 0) AS fg_attempts, COALESCE(f.m, 0) AS fg_made,
        CASE WHEN f.a > 0 THEN f.m / f.a END AS fg_rate,
        COALESCE(d.a, 0) AS fourth_down_attempts, COALESCE(d.c, 0) AS fourth_down_conversions,
        CASE WHEN d.a > 0 THEN d.c / d.a END AS fourth_down_rate
    FROM (SELECT season_nbr, season_type_code, count(*) AS n_games,
                 sum(home_score + away_score) AS points FROM games GROUP BY 1, 2) g
    LEFT JOIN (SELECT season_nbr, season_type_code, count(*) AS n_plays FROM dstg GROUP BY 1, 2) p
        USING (season_nbr, season_type_code)
    LEFT JOIN (SELECT season_nbr, season_type_code, sum(field_goals) AS a,
                      sum(successful_field_goals) AS m FROM fg GROUP BY 1, 2) f
        USING (season_nbr, season_type_code)
    LEFT JOIN (SELECT season_nbr, season_type_code, sum(fourth_down_attempts) AS a,
                      sum(fourth_down_conversions) AS c FROM fd GROUP BY 1, 2) d
        USING (season_nbr, season_type_code)
""")

HOME_FIELD_ADVANTAGE_SQL = q.with_tables("""
    SELECT season_nbr, season_type_code, count(*) AS games,
        count(*) FILTER (WHERE home_score > away_score) AS home_wins,
        count(*) FILTER (WHERE home_score = away_score) AS ties,
        (count(*) FILTER (WHERE home_score > away_score)) / count(*) AS home_win_share,
        avg(home_score - away_score) AS mean_home_margin
    FROM games GROUP BY 1, 2
""")

TEAM_SEASON_RECORDS_SQL = q.with_tables("""
    , sides AS (
        SELECT season_nbr, season_type_code, home_team_code AS team_code, home_score AS own,
               away_score AS opp, true AS is_home FROM games
        UNION ALL
        SELECT season_nbr, season_type_code, away_team_code, away_score, home_score, false FROM games
    )
    SELECT season_nbr, season_type_code, team_code, count(*) AS games,
        count(*) FILTER (WHERE own > opp) AS wins, count(*) FILTER (WHERE own < opp) AS losses,
        count(*) FILTER (WHERE own = opp) AS ties, sum(own) AS points_for, sum(opp) AS points_against,
        count(*) FILTER (WHERE is_home) AS home_games
    FROM sides GROUP BY 1, 2, 3
""")

TURNOVER_SUMMARY_SQL = q.with_staged("""
    , sides AS (
        SELECT season_nbr, off_team_code AS team_code, CAST(is_interception AS INT) AS i,
               CAST(is_fumble_lost AS INT) AS f, 0 AS t FROM dstg
        UNION ALL
        SELECT season_nbr, def_team_code, 0, 0, CAST(is_interception OR is_fumble_lost AS INT) FROM dstg
    )
    SELECT season_nbr, team_code, sum(i) AS interceptions_thrown, sum(f) AS fumbles_lost,
        sum(t) AS takeaways, sum(t) - sum(i) - sum(f) AS margin
    FROM sides GROUP BY 1, 2
""")

PENALTY_SUMMARY_SQL = q.with_staged(f"""
    SELECT season_nbr, {q.code_sql('penalty_team')} AS team_code, penalty_type,
        count(*) AS penalties, sum(penalty_yards) AS penalty_yards
    FROM dstg WHERE is_penalty GROUP BY 1, 2, 3
""")

RED_ZONE_SQL = q.with_staged("""
    , drives AS (
        SELECT game_id, drive, off_team_code, max(season_nbr) AS season_nbr,
            bool_or(yardline_100 BETWEEN 1 AND 20) AS red,
            bool_or(is_pass_touchdown OR is_rush_touchdown) AS td
        FROM dstg GROUP BY 1, 2, 3
    )
    SELECT season_nbr, off_team_code, count(*) AS red_zone_drives,
        count(*) FILTER (WHERE td) AS red_zone_touchdowns,
        (count(*) FILTER (WHERE td)) / count(*) AS rate
    FROM drives WHERE red GROUP BY 1, 2
""")

THIRD_DOWN_SQL = q.with_staged("""
    SELECT season_nbr, off_team_code, count(*) AS attempts,
        count(*) FILTER (WHERE is_third_down_converted) AS conversions,
        (count(*) FILTER (WHERE is_third_down_converted)) / count(*) AS rate
    FROM dstg WHERE is_third_down_converted OR is_third_down_failed GROUP BY 1, 2
""")

DRIVE_SUMMARY_SQL = q.with_staged("""
    SELECT game_id, drive, off_team_code, count(*) AS n_plays,
        COALESCE(sum(CASE WHEN is_pass_attempt OR is_rush_attempt THEN yards_gained ELSE 0 END), 0) AS yards,
        max(game_seconds_remaining) AS start_seconds, min(game_seconds_remaining) AS end_seconds,
        CASE WHEN bool_or(is_touchdown) THEN 'touchdown'
             WHEN bool_or(is_field_goal_success) THEN 'field_goal'
             WHEN bool_or(is_interception OR is_fumble_lost) THEN 'turnover'
             WHEN bool_or(is_punt_attempt) THEN 'punt'
             WHEN bool_or(is_field_goal_attempt) THEN 'missed_field_goal'
             ELSE 'other' END AS result
    FROM dstg GROUP BY 1, 2, 3
""")

TOP_PLAYS_SQL = q.with_staged("""
    SELECT * FROM (
        SELECT season_nbr, row_number() OVER (PARTITION BY season_nbr
                   ORDER BY yards_gained DESC, game_id, play_id) AS rank,
            play_key, game_id, play_id, off_team_code, play_type, yards_gained
        FROM dstg WHERE is_pass_attempt OR is_rush_attempt
    ) WHERE rank <= 10
""")

TOP_PASS_CONNECTIONS_SQL = q.with_staged("""
    SELECT * FROM (
        SELECT season_nbr, row_number() OVER (PARTITION BY season_nbr
                   ORDER BY count(*) DESC, sum(yards_gained) DESC, passer_player_id, receiver_player_id) AS rank,
            passer_player_id, receiver_player_id, count(*) AS completions, sum(yards_gained) AS yards
        FROM dstg
        WHERE is_complete_pass AND passer_player_id IS NOT NULL AND receiver_player_id IS NOT NULL
        GROUP BY season_nbr, passer_player_id, receiver_player_id
    ) WHERE rank <= 10
""")

PASSING_SQL = q.with_staged("""
    SELECT season_nbr, passer_player_id, max(passer_player_name) AS player_name,
        count(*) FILTER (WHERE is_pass_attempt AND NOT is_sack) AS attempts,
        count(*) FILTER (WHERE is_complete_pass) AS completions,
        COALESCE(sum(yards_gained) FILTER (WHERE is_complete_pass), 0) AS passing_yards,
        count(*) FILTER (WHERE is_pass_touchdown) AS pass_touchdowns,
        count(*) FILTER (WHERE is_interception) AS interceptions,
        count(*) FILTER (WHERE is_sack) AS sacks
    FROM dstg WHERE passer_player_id IS NOT NULL GROUP BY 1, 2
""")

RECEIVING_SQL = q.with_staged("""
    SELECT season_nbr, receiver_player_id, max(receiver_player_name) AS player_name,
        count(*) FILTER (WHERE is_pass_attempt) AS targets,
        count(*) FILTER (WHERE is_complete_pass) AS receptions,
        COALESCE(sum(yards_gained) FILTER (WHERE is_complete_pass), 0) AS receiving_yards,
        count(*) FILTER (WHERE is_pass_touchdown) AS receiving_touchdowns
    FROM dstg WHERE receiver_player_id IS NOT NULL GROUP BY 1, 2
""")

RUSHING_SQL = q.with_staged("""
    SELECT season_nbr, rusher_player_id, max(rusher_player_name) AS player_name,
        count(*) AS carries, sum(yards_gained) AS rushing_yards,
        count(*) FILTER (WHERE is_rush_touchdown) AS rushing_touchdowns,
        count(*) FILTER (WHERE is_fumble_lost) AS fumbles_lost
    FROM dstg WHERE rusher_player_id IS NOT NULL AND is_rush_attempt GROUP BY 1, 2
""")

DEFENSIVE_SQL = q.with_staged("""
    , numbered AS (SELECT row_number() OVER () AS rid, * FROM dstg),
    credits AS (
        SELECT DISTINCT rid, season_nbr, stat, player_id FROM (
            SELECT rid, season_nbr, 'solo' AS stat, solo_tackle_1_player_id AS player_id FROM numbered
            UNION ALL SELECT rid, season_nbr, 'solo', solo_tackle_2_player_id FROM numbered
            UNION ALL SELECT rid, season_nbr, 'assist', assist_tackle_1_player_id FROM numbered
            UNION ALL SELECT rid, season_nbr, 'assist', assist_tackle_2_player_id FROM numbered
            UNION ALL SELECT rid, season_nbr, 'assist', assist_tackle_3_player_id FROM numbered
            UNION ALL SELECT rid, season_nbr, 'assist', assist_tackle_4_player_id FROM numbered
            UNION ALL SELECT rid, season_nbr, 'tfl', tackle_for_loss_1_player_id FROM numbered
            UNION ALL SELECT rid, season_nbr, 'tfl', tackle_for_loss_2_player_id FROM numbered
            UNION ALL SELECT rid, season_nbr, 'hit', qb_hit_1_player_id FROM numbered
            UNION ALL SELECT rid, season_nbr, 'hit', qb_hit_2_player_id FROM numbered
            UNION ALL SELECT rid, season_nbr, 'int', interception_player_id FROM numbered
        ) WHERE player_id IS NOT NULL
    )
    SELECT season_nbr, player_id,
        count(*) FILTER (WHERE stat = 'solo') AS solo_tackles,
        count(*) FILTER (WHERE stat = 'assist') AS assisted_tackles,
        count(*) FILTER (WHERE stat = 'tfl') AS tackles_for_loss,
        count(*) FILTER (WHERE stat = 'hit') AS qb_hits,
        count(*) FILTER (WHERE stat = 'int') AS interceptions
    FROM credits GROUP BY 1, 2
""")

GAME_TEAM_STATS_SQL = q.with_staged("""
    SELECT game_id, off_team_code,
        count(*) FILTER (WHERE is_pass_attempt OR is_rush_attempt) AS scrimmage_plays,
        COALESCE(sum(yards_gained) FILTER (WHERE is_pass_attempt), 0) AS pass_yards,
        COALESCE(sum(yards_gained) FILTER (WHERE is_rush_attempt), 0) AS rush_yards,
        COALESCE(sum(yards_gained) FILTER (WHERE is_pass_attempt), 0)
            + COALESCE(sum(yards_gained) FILTER (WHERE is_rush_attempt), 0) AS total_yards,
        count(*) FILTER (WHERE is_first_down_rush OR is_first_down_pass OR is_first_down_penalty) AS first_downs,
        count(*) FILTER (WHERE is_interception OR is_fumble_lost) AS turnovers,
        count(*) FILTER (WHERE is_penalty) AS penalties
    FROM dstg GROUP BY 1, 2
""")

KICKER_SQL = q.with_tables("""
    SELECT season_nbr, kicker_player_id, sum(field_goals) AS attempts,
        sum(successful_field_goals) AS made,
        max(kick_distance_yards) FILTER (WHERE successful_field_goals = 1) AS longest_made,
        sum(successful_field_goals) / sum(field_goals) AS make_rate
    FROM fg GROUP BY 1, 2
""")

FG_RATES_SQL = q.with_tables("""
    , fga AS (
        SELECT *, CASE WHEN kick_distance_yards > 0 THEN degrees(atan(29.25 / (kick_distance_yards * 3))
                       - atan(10.75 / (kick_distance_yards * 3))) ELSE 0 END AS h,
                  CASE WHEN kick_distance_yards > 0 THEN degrees(atan(35.0 / (kick_distance_yards * 3)))
                       ELSE 0 END AS v
        FROM fg
    )
    SELECT CAST(floor(kick_distance_yards / 10) * 10 AS BIGINT) AS band, sum(field_goals) AS attempts,
        sum(successful_field_goals) AS made, sum(successful_field_goals) / sum(field_goals) AS make_rate,
        avg(h) AS mean_horizontal_degrees, avg(v) AS mean_vertical_degrees
    FROM fga GROUP BY 1
""")

FD_RATES_SQL = q.with_tables("""
    SELECT yards_to_go, play_type, sum(fourth_down_attempts) AS attempts,
        sum(fourth_down_conversions) AS conversions,
        sum(fourth_down_conversions) / sum(fourth_down_attempts) AS conversion_rate,
        avg(yards_gained) AS mean_yards_gained
    FROM fd GROUP BY 1, 2
""")

TEAM_FD_RATES_SQL = q.with_tables("""
    SELECT season_nbr, off_team_code, sum(fourth_down_attempts) AS attempts,
        sum(fourth_down_conversions) AS conversions,
        sum(fourth_down_conversions) / sum(fourth_down_attempts) AS conversion_rate,
        count(DISTINCT game_id) AS games
    FROM fd GROUP BY 1, 2
""")

_SCORES_SQL = """
    , sc AS (
        SELECT game_id, play_id, max(total_home_score) AS ha, max(total_away_score) AS aa,
            max(home_team_code) AS htc, max(away_team_code) AS atc
        FROM dstg GROUP BY 1, 2
    ),
    seq AS (
        SELECT *, COALESCE(lag(ha) OVER w, 0) AS hb, COALESCE(lag(aa) OVER w, 0) AS ab
        FROM sc WINDOW w AS (PARTITION BY game_id ORDER BY play_id, ha, aa)
    )
"""

SCORING_PLAYS_SQL = q.with_staged(_SCORES_SQL + """
    SELECT game_id, play_id, hb AS home_before, ab AS away_before, ha AS home_after, aa AS away_after,
        (ha + aa) - (hb + ab) AS points,
        CASE WHEN ha > hb THEN htc WHEN aa > ab THEN atc END AS scoring_team_code
    FROM seq WHERE ha <> hb OR aa <> ab
""")

LEAD_CHANGES_SQL = q.with_staged(_SCORES_SQL + """
    , lead AS (
        SELECT game_id, play_id, ha, aa, sign(ha - aa) AS s,
            COALESCE(lag(sign(ha - aa)) OVER w, 0) AS prev_s,
            last_value(CASE WHEN ha <> aa THEN sign(ha - aa) END IGNORE NULLS) OVER (
                PARTITION BY game_id ORDER BY play_id, ha, aa
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_s
        FROM seq WINDOW w AS (PARTITION BY game_id ORDER BY play_id, ha, aa)
    )
    SELECT game_id,
        count(*) FILTER (WHERE s <> 0 AND last_s IS NOT NULL AND s <> last_s) AS lead_changes,
        count(*) FILTER (WHERE s = 0 AND prev_s <> 0) AS ties_after_start,
        arg_max(ha - aa, (play_id, ha, aa)) AS final_margin
    FROM lead GROUP BY 1
""")

QUARTER_PIVOT_SQL = q.with_tables(_SCORES_SQL + """
    , qt AS (SELECT game_id, play_id, max(quarter) AS quarter FROM dstg GROUP BY 1, 2),
    ch AS (
        SELECT s.game_id, q.quarter, s.ha - s.hb AS hr, s.aa - s.ab AS ar
        FROM seq s LEFT JOIN qt q USING (game_id, play_id) WHERE s.ha <> s.hb OR s.aa <> s.ab
    ),
    per_side AS (
        SELECT game_id, 'home' AS side, quarter, hr AS rise FROM ch
        UNION ALL SELECT game_id, 'away', quarter, ar FROM ch
    ),
    agg AS (
        SELECT game_id, side,
            sum(CASE WHEN quarter = 1 THEN rise ELSE 0 END) AS q1,
            sum(CASE WHEN quarter = 2 THEN rise ELSE 0 END) AS q2,
            sum(CASE WHEN quarter = 3 THEN rise ELSE 0 END) AS q3,
            sum(CASE WHEN quarter = 4 THEN rise ELSE 0 END) AS q4,
            sum(CASE WHEN quarter >= 5 THEN rise ELSE 0 END) AS overtime
        FROM per_side GROUP BY 1, 2
    ),
    teams AS (
        SELECT game_id, 'home' AS side, home_team_code AS team_code FROM games
        UNION ALL SELECT game_id, 'away', away_team_code FROM games
    )
    SELECT t.game_id, t.team_code, COALESCE(q1, 0) AS q1, COALESCE(q2, 0) AS q2,
        COALESCE(q3, 0) AS q3, COALESCE(q4, 0) AS q4, COALESCE(overtime, 0) AS overtime,
        COALESCE(q1, 0) + COALESCE(q2, 0) + COALESCE(q3, 0) + COALESCE(q4, 0) + COALESCE(overtime, 0) AS total
    FROM teams t LEFT JOIN agg a USING (game_id, side)
""")


def player_game_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per game and player: passing, rushing and receiving production."""
    return reports.player_game_log(Warehouse.of(spark, folder, root).distinct_plays(
        "season_nbr", "game_date", "game_id", "yards_gained", "is_rush_attempt", "is_pass_attempt",
        "is_sack", "is_pass_touchdown", "is_rush_touchdown", "is_complete_pass", "passer_player_id",
        "passer_player_name", "receiver_player_id", "receiver_player_name", "rusher_player_id",
        "rusher_player_name",
    ))


def publish_report_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write player, game and season report tables from the tables stored under ``root``.

    The reports go to ``reports/`` under the root; the season report is returned. Without a
    root, a warehouse is built and refreshed with the redelivery first.
    """
    root = root or refreshed_warehouse(spark, folder)
    published = (
        player_season_passing, player_season_rushing, player_season_receiving, game_team_stats, season_summary,
    )
    for report in published:
        write_table(report(spark, folder, root), f"{root}/reports/{report.__name__}")
    return read_table(spark, f"{root}/reports/{season_summary.__name__}")


PLAYER_GAME_LOG_SQL = q.with_staged("""
    , credits AS (
        SELECT game_id, season_nbr, game_date, passer_player_id AS player_id,
            passer_player_name AS player_name,
            CAST(is_pass_attempt AND NOT is_sack AS INT) AS pass_attempts,
            CAST(is_complete_pass AS INT) AS completions,
            CASE WHEN is_complete_pass THEN yards_gained ELSE 0 END AS passing_yards,
            CAST(is_pass_touchdown AS INT) AS passing_tds,
            0 AS carries, 0 AS rushing_yards, 0 AS rushing_tds,
            0 AS targets, 0 AS receptions, 0 AS receiving_yards, 0 AS receiving_tds
        FROM dstg WHERE passer_player_id IS NOT NULL
        UNION ALL
        SELECT game_id, season_nbr, game_date, rusher_player_id, rusher_player_name, 0, 0, 0, 0,
            CAST(is_rush_attempt AS INT), CASE WHEN is_rush_attempt THEN yards_gained ELSE 0 END,
            CAST(is_rush_touchdown AS INT), 0, 0, 0, 0
        FROM dstg WHERE rusher_player_id IS NOT NULL
        UNION ALL
        SELECT game_id, season_nbr, game_date, receiver_player_id, receiver_player_name, 0, 0, 0, 0,
            0, 0, 0, CAST(is_pass_attempt AS INT), CAST(is_complete_pass AS INT),
            CASE WHEN is_complete_pass THEN yards_gained ELSE 0 END, CAST(is_pass_touchdown AS INT)
        FROM dstg WHERE receiver_player_id IS NOT NULL
    )
    SELECT game_id, player_id, max(season_nbr) AS season_nbr, max(game_date) AS game_date,
        max(player_name) AS player_name,
        sum(pass_attempts) AS pass_attempts, sum(completions) AS completions,
        sum(passing_yards) AS passing_yards, sum(passing_tds) AS passing_tds,
        sum(carries) AS carries, sum(rushing_yards) AS rushing_yards, sum(rushing_tds) AS rushing_tds,
        sum(targets) AS targets, sum(receptions) AS receptions,
        sum(receiving_yards) AS receiving_yards, sum(receiving_tds) AS receiving_tds,
        sum(rushing_yards) + sum(receiving_yards) AS scrimmage_yards,
        sum(passing_tds) + sum(rushing_tds) + sum(receiving_tds) AS touchdowns
    FROM credits GROUP BY game_id, player_id
""")
