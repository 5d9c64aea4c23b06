"""Data audit, id repair and feed jobs over the raw sources.

Quarantine jobs write the rows they set aside to a table (``quarantine`` layer
under ``root``) and return it read back; the staged tables are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.functions import cutoff_date
from gridiron.jobs import sql_text as q
from gridiron.jobs.refresh import AS_OF, LOOKBACK_DAYS
from gridiron.operators import audits, feed
from gridiron.operators.changes import delivery_changes
from gridiron.operators.identity import malformed_identities, pass_pairs, repair_candidates, resolve_player_ids
from gridiron.operators.linkage import link_names
from gridiron.operators.reports import with_fingerprint
from gridiron.operators.staging import STAGED_PLAY_SUMMARY, stage_plays, stage_rosters_typed
from gridiron.plans.storage import new_workspace, read_table, write_table
from gridiron.plans.warehouse import Warehouse
from gridiron.sources.tables import raw_redelivery


def deduplicated_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Staged plays with each play key once."""
    return audits.deduplicated_plays(Warehouse.shared(spark, folder).staged.select(*STAGED_PLAY_SUMMARY))


def duplicate_play_report(spark: SparkSession, folder: str) -> DataFrame:
    """Play keys delivered more than once, with copies and distinct versions."""
    return audits.duplicate_play_report(Warehouse.shared(spark, folder).staged)


def team_code_consolidation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw team-code text maps to a franchise, with rows per team column."""
    return audits.team_code_consolidation_counts(Warehouse.shared(spark, folder).raw_plays)


def unparsable_numeric_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Present but unparsable values per raw integer column (they stage as 0)."""
    return audits.unparsable_numeric_audit(Warehouse.shared(spark, folder).raw_plays)


def _quarantine(spark: SparkSession, rows: DataFrame, name: str, root: str | None) -> DataFrame:
    path = f"{root or new_workspace(spark, 'quarantine')}/quarantine/{name}"
    write_table(rows, path)
    return read_table(spark, path, rows.schema)


def quarantine_play_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write raw plays set aside (no possession, repeated, conflicting key) with reasons."""
    rows = audits.quarantine_play_rows(Warehouse.shared(spark, folder).raw_plays)
    return _quarantine(spark, rows, "play_rows", root)


def quarantine_roster_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write roster rows with missing or malformed ids, names or sizes, with reasons."""
    rows = audits.quarantine_roster_rows(Warehouse.shared(spark, folder).raw_rosters)
    return _quarantine(spark, rows, "roster_rows", root)


def redelivery_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plays that the redelivery adds, withdraws or corrects, and whether a refresh picks them up."""
    path = f"{new_workspace(spark, 'redelivery')}/plays"
    write_table(with_fingerprint(stage_plays(raw_redelivery(spark, folder))), path)
    return delivery_changes(
        Warehouse.shared(spark, folder).fingerprinted, read_table(spark, path), cutoff_date(AS_OF, LOOKBACK_DAYS)
    )


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct name spellings per player id across participant columns."""
    return audits.player_name_variants(Warehouse.shared(spark, folder).staged)


def malformed_roster_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (name, team, position) of roster rows with a malformed id, with row counts."""
    return malformed_identities(stage_rosters_typed(Warehouse.shared(spark, folder).raw_rosters), with_counts=True)


def passer_receiver_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passer and receiver ids and names per home team and season, with play counts."""
    return pass_pairs(Warehouse.shared(spark, folder).staged, with_counts=True)


def player_id_repair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed ids from plays offered for malformed roster identities."""
    w = Warehouse.shared(spark, folder)
    return repair_candidates(pass_pairs(w.staged), malformed_identities(stage_rosters_typed(w.raw_rosters)))


def resolve_missing_player_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for roster rows that lack one, from the same person's other roster rows."""
    return resolve_player_ids(Warehouse.shared(spark, folder).raw_rosters)


def type_game_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The per-game feed, typed."""
    return feed.type_game_feed(Warehouse.shared(spark, folder).raw_game_feed)


def reconcile_feed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Feed final scores against scores rolled up from plays."""
    w = Warehouse.shared(spark, folder)
    return feed.reconcile_feed_scores(feed.type_game_feed(w.raw_game_feed), w.game_rollup, feed.game_links(w.raw_plays))


# Reference SQL (DuckDB) for the jobs above.
DUPLICATE_PLAY_REPORT_SQL = q.with_staged("""
    SELECT play_key, max(game_id) AS game_id, max(play_id) AS play_id, count(*) AS n_rows,
        count(DISTINCT stg) AS n_versions
    FROM stg GROUP BY play_key HAVING count(*) > 1
""")

TEAM_CODE_COUNTS_SQL = f"""
    WITH t AS (
        SELECT 'home_team' AS team_column, home_team AS raw_code FROM play_by_play
        UNION ALL SELECT 'away_team', away_team FROM play_by_play
        UNION ALL SELECT 'posteam', posteam FROM play_by_play
        UNION ALL SELECT 'defteam', defteam FROM play_by_play
    )
    SELECT team_column, raw_code, {q.code_sql('raw_code')} AS franchise_code, count(*) AS n_rows
    FROM t WHERE raw_code IS NOT NULL GROUP BY 1, 2
"""

MALFORMED_IDENTITIES_SQL = f"""
    WITH r AS ({q.typed_rosters_sql()})
    SELECT player_name, team_code, position_code, count(*) AS n_rows
    FROM r WHERE player_id NOT LIKE '00-%' GROUP BY 1, 2, 3
"""

PASS_PAIRS_SQL = q.with_staged("""
    SELECT passer_player_id, passer_player_name, receiver_player_id, receiver_player_name,
        home_team_code AS team_code, season_nbr, count(*) AS n_plays
    FROM stg GROUP BY 1, 2, 3, 4, 5, 6
""")


TYPE_GAME_FEED_SQL = f"""
    SELECT {q.int_sql('game_id')} AS game_id,
        TRY_CAST(TRY_STRPTIME(left(game_id, 8), '%Y%m%d') AS DATE) AS game_date,
        {q.int_sql('season')} AS season_nbr, upper(type) AS season_type_code,
        {q.int_sql('week')} AS week_nbr, home_team AS home_team_code, away_team AS away_team_code,
        {q.int_sql('home_score')} AS home_score, {q.int_sql('away_score')} AS away_score, game_url
    FROM game_feed
"""

RECONCILE_SQL = q.with_tables(f"""
    , f AS (SELECT DISTINCT game_id AS feed_game_id, home_score AS fh, away_score AS fa
            FROM ({TYPE_GAME_FEED_SQL})),
    l AS (SELECT DISTINCT {q.int_sql('old_game_id')} AS link_id, game_id FROM play_by_play),
    b AS (SELECT g.game_id, g.home_score AS bh, g.away_score AS ba, l.link_id
          FROM games g LEFT JOIN l USING (game_id))
    SELECT f.feed_game_id, b.game_id, f.fh AS feed_home_score, f.fa AS feed_away_score,
        b.bh AS built_home_score, b.ba AS built_away_score,
        CASE WHEN b.game_id IS NULL THEN 'missing_in_plays'
             WHEN f.feed_game_id IS NULL THEN 'missing_in_feed'
             WHEN f.fh = b.bh AND f.fa = b.ba THEN 'match' ELSE 'mismatch' END AS status
    FROM f FULL OUTER JOIN b ON f.feed_game_id = b.link_id
""")


def link_roster_names_to_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Player id in plays for every roster player, found by name, team and season."""
    warehouse = Warehouse.shared(spark, folder)
    return link_names(stage_rosters_typed(warehouse.raw_rosters), warehouse.staged)
