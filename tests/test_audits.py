from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from gridiron.jobs import audits as A
from gridiron.jobs import tables as T

CASES = [
    (A.duplicate_play_report, A.DUPLICATE_PLAY_REPORT_SQL),
    (A.team_code_consolidation_counts, A.TEAM_CODE_COUNTS_SQL),
    (A.malformed_roster_identities, A.MALFORMED_IDENTITIES_SQL),
    (A.passer_receiver_pairs, A.PASS_PAIRS_SQL),
    (A.type_game_feed, A.TYPE_GAME_FEED_SQL),
    (A.reconcile_feed_scores, A.RECONCILE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_deduplicated_plays_keep_one_whole_copy_per_key(spark, odd_dir):
    dedup = A.deduplicated_plays(spark, odd_dir)
    staged = T.staged_plays(spark, odd_dir).select(*dedup.columns)
    assert dedup.count() == dedup.select("play_key").distinct().count()
    assert dedup.select("play_key").distinct().count() == staged.select("play_key").distinct().count()
    # Every kept row is an unchanged staged row.
    assert dedup.subtract(staged).count() == 0


def test_unparsable_audit_counts_match_brute_force(spark, odd_dir):
    from gridiron.functions.numbers import DECIMAL_TEXT_PATTERN

    got = {r.column_name: (r.non_null_rows, r.unparsable_rows) for r in A.unparsable_numeric_audit(spark, odd_dir).collect()}
    con = duck(odd_dir)
    for col in ["yardline_100", "ydstogo", "play_id", "kick_distance", "pass_length", "penalty_yards"]:
        want = con.sql(
            f"SELECT count({col}), count(*) FILTER (WHERE {col} IS NOT NULL AND NOT "
            f"regexp_full_match(trim({col}), '{DECIMAL_TEXT_PATTERN[1:-1]}')) FROM play_by_play"
        ).fetchall()[0]
        assert got[col] == tuple(want), col
    assert "season" not in got


def test_quarantine_play_rows_match_brute_force(spark, odd_dir):
    got = A.quarantine_play_rows(spark, odd_dir)
    by_reason = {r.reason: r["count"] for r in got.groupBy("reason").count().collect()}
    con = duck(odd_dir)
    total, distinct = con.sql("SELECT count(*), count(DISTINCT play_by_play) FROM play_by_play").fetchall()[0]
    assert by_reason.get("repeated_row", 0) == total - distinct
    no_poss = con.sql(
        "SELECT count(*) FROM play_by_play WHERE NULLIF(TRIM(posteam), '') IS NULL OR NULLIF(TRIM(defteam), '') IS NULL"
    ).fetchall()[0][0]
    assert by_reason.get("no_possession", 0) == no_poss
    assert by_reason.get("conflicting_key", 0) > 0


def test_quarantine_roster_rows_reasons(spark, odd_dir):
    got = A.quarantine_roster_rows(spark, odd_dir)
    by_reason = {r.reason: r["count"] for r in got.groupBy("reason").count().collect()}
    con = duck(odd_dir)
    total, distinct, null_id = con.sql(
        "SELECT count(*), count(DISTINCT rosters), count(*) FILTER (WHERE gsis_id IS NULL) FROM rosters"
    ).fetchall()[0]
    assert by_reason.get("repeated_row", 0) == total - distinct
    assert by_reason.get("null_id", 0) == null_id
    assert by_reason.get("bad_height", 0) > 0


def test_player_name_variants_match_brute_force(spark, odd_dir):
    from gridiron.operators.staging import PLAYER_ID_NAME_PAIRS

    got = {r.player_id: (list(r.names), r.n_names, r.n_plays) for r in A.player_name_variants(spark, odd_dir).collect()}
    rows = T.staged_plays(spark, odd_dir).select(*[c for p in PLAYER_ID_NAME_PAIRS for c in p]).collect()
    names: dict[str, set] = {}
    plays: dict[str, int] = {}
    for r in rows:
        ids = set()
        for i, n in PLAYER_ID_NAME_PAIRS:
            if r[i] is not None:
                ids.add(r[i])
                if r[n] is not None:
                    names.setdefault(r[i], set()).add(r[n])
        for i in ids:
            plays[i] = plays.get(i, 0) + 1
    want = {k: (sorted(v), len(v), plays[k]) for k, v in names.items()}
    assert got == want


def test_name_variants_plan_has_no_function_run_element_by_element(spark, small_dir):
    from gridiron.operators.audits import player_name_variants
    from gridiron.operators.staging import stage_plays
    from gridiron.sources.tables import raw_plays

    plan = player_name_variants(stage_plays(raw_plays(spark, small_dir)))._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(" not in plan and "filter(" not in plan
