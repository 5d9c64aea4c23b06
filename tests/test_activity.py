"""Rolling activity against exact counts over the refreshed plays."""

from __future__ import annotations

import math
from collections import defaultdict

from gridiron.jobs import activity as J
from gridiron.operators.staging import PLAYER_ID_COLUMNS, STAGED_PLAY_COLUMNS
from gridiron.plans.storage import new_workspace, read_table, table_path
from gridiron.plans.summaries import SUMMARIES


def test_rolling_activity_after_a_refresh(spark, small_dir):
    root = new_workspace(spark, "test")
    found = {r.month_start: r for r in J.rolling_player_activity(spark, small_dir, root).collect()}
    plays = read_table(spark, table_path(root, "plays")).select(*STAGED_PLAY_COLUMNS).distinct()
    months = defaultdict(list)
    for r in plays.select("game_date", "yards_gained", "is_pass_attempt", "is_rush_attempt", *PLAYER_ID_COLUMNS).collect():
        months[r.game_date.replace(day=1)].append(r)
    assert found.keys() == months.keys()
    for month, r in found.items():
        age = lambda m: 12 * (month.year - m.year) + month.month - m.month
        year = [p for m, own in months.items() if 0 <= age(m) < 12 for p in own]
        players = {p[c] for p in year for c in PLAYER_ID_COLUMNS} - {None}
        yards = sorted(p.yards_gained for p in year if p.is_pass_attempt or p.is_rush_attempt)
        assert (r.n_plays, r.n_attempts) == (len(months[month]), len(yards))
        assert abs(r.approx_players - len(players)) <= 0.02 * len(players)
        for q, value in ((0.5, r.yards_p50), (0.9, r.yards_p90)):
            rank, slack = math.ceil(q * len(yards)), 0.01 * len(yards) + 1
            assert yards[max(int(rank - slack), 1) - 1] <= value <= yards[min(int(rank + slack), len(yards)) - 1]


def test_a_refresh_rewrites_only_touched_days(spark, small_dir):
    root = new_workspace(spark, "test")
    J.rolling_player_activity(spark, small_dir, root)
    stored = read_table(spark, table_path(root, SUMMARIES))
    written = stored.selectExpr("game_date", "_metadata.file_modification_time AS t").distinct().collect()
    old, new = (max((r.t for r in written if (r.game_date.isoformat() >= "2024-01-01") == late)) for late in (False, True))
    assert old < new and sum(r.t > old for r in written) < len(written) / 4
