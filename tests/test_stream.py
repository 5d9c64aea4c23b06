from __future__ import annotations

from conftest import assert_same_rows, duck

from gridiron.jobs import stream as J
from gridiron.jobs import tables as T


def test_streamed_staging_equals_batch_staging(spark, odd_dir):
    assert_same_rows(J.stream_staged_plays(spark, odd_dir), T.STAGED_PLAYS_SQL, odd_dir)


def test_restart_neither_loses_nor_repeats_rows(spark, small_dir):
    from gridiron.plans.storage import new_workspace

    root = new_workspace(spark, "stream-test")
    first = J.stream_staged_plays(spark, small_dir, root).count()
    again = J.stream_staged_plays(spark, small_dir, root).count()
    assert first == again == T.staged_plays(spark, small_dir).count()


def test_scoreboard_equals_games_table(spark, odd_dir):
    board = J.stream_game_scoreboard(spark, odd_dir)
    assert_same_rows(board, T.GAMES_SQL, odd_dir)


def test_quality_counters_match_brute_force(spark, odd_dir):
    got = {r.source_file: tuple(r)[1:] for r in J.stream_play_quality_counts(spark, odd_dir).collect()}
    con = duck(odd_dir)
    want = {}
    for source, n, distinct, no_poss in con.sql(
        "SELECT source_file, count(*), count(DISTINCT play_by_play), "
        "count(*) FILTER (WHERE NULLIF(TRIM(posteam), '') IS NULL OR NULLIF(TRIM(defteam), '') IS NULL) "
        "FROM play_by_play GROUP BY 1"
    ).fetchall():
        want[source] = (n, no_poss, n - distinct)
    assert {k: v[:3] for k, v in got.items()} == want
    assert sum(v[3] for v in got.values()) > 0


def test_table_of_several_files_streams_in_several_batches(spark, small_dir):
    """A stop between two micro-batches and a play repeated across them change nothing."""
    from gridiron.plans.storage import new_workspace, read_table
    from gridiron.sources.tables import raw_plays
    from gridiron.streaming import plays as S

    folder, root = new_workspace(spark, "stream-source"), new_workspace(spark, "stream-test")
    raw = raw_plays(spark, small_dir)
    halves = [raw.where("pmod(hash(play_id), 2) = 0"), raw.where("pmod(hash(play_id), 2) = 1").union(raw.limit(50))]
    for half in halves:
        half.repartition(3).write.mode("append").parquet(f"{folder}/play_by_play.parquet")
        board = J.stream_game_scoreboard(spark, folder, root)
        counts = J.stream_play_quality_counts(spark, folder, root)
        staged = J.stream_staged_plays(spark, folder, root)
    whole = J.stream_game_scoreboard(spark, small_dir)
    assert sorted(map(tuple, board.collect())) == sorted(map(tuple, whole.collect()))
    assert sum(r.n_rows for r in counts.collect()) == raw.count() + 50
    assert staged.count() == T.staged_plays(spark, folder).count()

    # One file at a time, the smallest limit, gives the same rows.
    slow = S.read_play_stream(spark, f"{folder}/play_by_play.parquet", raw.schema, max_bytes="1")
    query = S.stream_staged_plays(slow, f"{root}/slow", f"{root}/slow-checkpoint")
    query.awaitTermination()
    assert len(query.recentProgress) > 1
    assert read_table(spark, f"{root}/slow").count() == staged.count()
