"""Linking roster players to the player ids in plays by name, team and season.

The two sources write names differently: ``F.Lastname`` or in full, with or without accents,
hyphens and ``Jr.``. Pairs are formed only between a roster player and ids of the same season
whose team, surname and initial agree. How much each kind of agreement says about a true match
is learned from the pairs themselves by expectation-maximisation, without any known match.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions import trimmed
from gridiron.operators.staging import PLAYER_ID_NAME_PAIRS

# Latin letters with marks, and the plain letters they are made of.
_MARKED = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c) != c}
_SUFFIX = r"[\s,]+(jr|sr|ii|iii|iv|v)\.?$"

# Roles of players of the team in possession, and of the other team; the rest may be of either.
OFFENSE_ROLES = "passer receiver rusher lateral_receiver lateral_rusher kicker punter".split()
DEFENSE_ROLES = (
    "interception lateral_interception tackle_for_loss_1 tackle_for_loss_2 qb_hit_1 qb_hit_2 "
    "pass_defense_1 pass_defense_2 lateral_sack blocked"
).split()

# Which kind of role a player's position leads to expect.
POSITION_ROLES: dict[str, tuple[str, ...]] = {
    "passer": ("QB",),
    "runner": ("RB", "FB"),
    "receiver": ("WR", "TE"),
    "kicker": ("K", "P"),
    "defender": ("DE", "DT", "NT", "LB", "OLB", "ILB", "CB", "SS", "FS"),
}
_ROLE_KINDS = {
    "passer": "passer", "rusher": "runner", "lateral_rusher": "runner", "receiver": "receiver",
    "lateral_receiver": "receiver", "kicker": "kicker", "punter": "kicker", **dict.fromkeys(DEFENSE_ROLES, "defender"),
    **{f"{kind}_tackle_{n}": "defender" for kind in ("solo", "assist") for n in range(1, 5)},
}

IDENTITY = ["season_nbr", "team_code", "player_name"]
FEATURES = ["name_level", "side_level", "share_level", "role_level"]
# Levels of agreement.
DIFFERS, UNCLEAR, AGREES = range(3)
LEVELS = 3


def name_parts(name: Column) -> tuple[Column, Column]:
    """Given name (perhaps an initial) and surname: lower case, without accents, marks and suffix."""
    plain = F.lower(F.translate(trimmed(name), "".join(_MARKED), "".join(_MARKED.values())))
    words = F.split(F.regexp_replace(F.regexp_replace(plain, _SUFFIX, ""), r"^(\w)\.\s*", "$1 "), r"\s+")
    letters = lambda c: F.regexp_replace(c, r"[^\p{L}]", "")
    return letters(F.get(words, F.lit(0))), letters(F.element_at(words, -1))


def play_identities(staged: DataFrame) -> DataFrame:
    """One row per season, team and player id of a play with that team: what the plays tell of the player.

    ``side`` is the share of those plays in which the role is one of this team, half for roles of
    either team; ``share`` is the part of the player's plays that were with this team.
    """
    roles = []
    for column, name in PLAYER_ID_NAME_PAIRS:
        role = column.removesuffix("_player_id")
        offense = 1.0 if role in OFFENSE_ROLES else 0.0 if role in DEFENSE_ROLES else 0.5
        roles.append(F.when(F.col(column).isNotNull(), F.struct(
            F.col(column).alias("player_id"), F.col(name).alias("name"), F.lit(offense).alias("offense"), F.lit(_ROLE_KINDS.get(role)).alias("role")
        )))
    told = staged.select("season_nbr", "off_team_code", "def_team_code", F.explode(F.array_compact(F.array(*roles))).alias("r"))
    # Few rows are left per player before teams are told apart.
    told = told.groupBy("season_nbr", "off_team_code", "def_team_code", "r").agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(
        F.struct(F.col("off_team_code").alias("team_code"), F.col("r.offense").alias("side")),
        F.struct(F.col("def_team_code").alias("team_code"), (1 - F.col("r.offense")).alias("side")),
    )
    kinds = [F.sum(F.when(F.col("role") == kind, F.col("n")).otherwise(0)).alias(kind) for kind in POSITION_ROLES]
    per_team = (
        told.select("season_nbr", "n", "r.*", F.explode(sides).alias("t"))
        .groupBy("season_nbr", F.col("t.team_code").alias("team_code"), "player_id")
        .agg(F.max_by("name", F.struct(F.length("name"), "name")).alias("name"), F.sum("n").alias("n"), (F.sum(F.col("t.side") * F.col("n")) / F.sum("n")).alias("side"), *kinds)
    )
    own = Window.partitionBy("season_nbr", "player_id")  # one row per team met
    most = F.greatest(*POSITION_ROLES)
    role = F.when(most > 0, F.coalesce(*(F.when(F.col(kind) == most, F.lit(kind)) for kind in POSITION_ROLES)))
    return per_team.select(
        "season_nbr", "team_code", "player_id", "name", "side", role.alias("role"), (2 * F.col("n") / F.sum("n").over(own)).alias("share")
    )


def _pairs(identities: DataFrame, players: DataFrame) -> DataFrame:
    """Pairs that agree in season, team, surname and initial, with a level of agreement per feature."""
    keyed = lambda table, name, given: table.withColumns(dict(zip((given, "surname"), name_parts(F.col(name))))).withColumn("initial", F.left(given, F.lit(1)))
    expected = F.coalesce(*(F.when(F.exists("positions", lambda p: p.isin(*own)), F.lit(kind)) for kind, own in POSITION_ROLES.items()))
    pairs = keyed(identities.withColumn("expected", expected), "player_name", "given").join(
        keyed(players, "name", "told"), ["season_nbr", "team_code", "surname", "initial"]
    )
    short = (F.length("told") == 1) | (F.length("given") == 1)
    graded = lambda value, low, high: F.when(value >= high, AGREES).when(value > low, UNCLEAR).otherwise(DIFFERS)
    return pairs.select(
        *IDENTITY,
        "player_id",
        F.when(short, UNCLEAR).when(F.col("told") == F.col("given"), AGREES).otherwise(DIFFERS).alias("name_level"),
        graded(F.col("side"), 0.4, 0.6).alias("side_level"),
        graded(F.col("share"), 0.5, 0.95).alias("share_level"),
        F.when(F.col("role").isNull() | F.col("expected").isNull(), UNCLEAR).when(F.col("role") == F.col("expected"), AGREES).otherwise(DIFFERS).alias("role_level"),
    )


def learn_weights(counts: dict[tuple[int, ...], int], turns: int = 200) -> dict[tuple[int, ...], float]:
    """Odds of a match for every pattern of levels, from how many pairs show each.

    Features are taken to be independent among matches and among other pairs; one that can't
    tell says nothing. Each turn splits the pairs of every pattern by the odds so far, then
    counts anew how often both kinds agree.
    """
    width = len(next(iter(counts), FEATURES))
    prior, match, other = 0.5, [0.9] * width, [0.3] * width

    def odds(pattern: tuple[int, ...]) -> float:
        ratios = [m / o if level == AGREES else (1 - m) / (1 - o) for m, o, level in zip(match, other, pattern) if level != UNCLEAR]
        return prior / (1 - prior) * math.prod(ratios)

    for _ in range(turns if counts else 0):
        weights = {p: (n * odds(p) / (1 + odds(p)), n / (1 + odds(p))) for p, n in counts.items()}

        def agreeing(feature: int, kind: int, expected: float) -> float:
            """Share of pairs that agree, steadied by one pair that does as ``expected``."""
            told = [(p[feature] == AGREES, w[kind]) for p, w in weights.items() if p[feature] != UNCLEAR]
            return (sum(w for agrees, w in told if agrees) + expected) / (sum(w for _, w in told) + 1)

        match = [agreeing(f, 0, 0.9) for f in range(width)]
        other = [agreeing(f, 1, 0.3) for f in range(width)]
        prior = min(max(sum(w for w, _ in weights.values()) / sum(counts.values()), 0.01), 0.99)
    return {p: odds(p) for p in product(range(LEVELS), repeat=width)}


def roster_identities(typed_rosters: DataFrame) -> DataFrame:
    """Distinct season, team and name of roster rows, with the positions listed for each."""
    named = typed_rosters.where(F.coalesce(trimmed("player_name"), F.lit("")) != "")
    return named.groupBy(*IDENTITY).agg(F.collect_set("position_code").alias("positions"))


def link_names(typed_rosters: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per roster identity: the ``player_id`` likeliest to be the same person and its probability.

    All candidates of an identity, and none of them, compete for it. Both columns are NULL if
    none is likelier than not; ties go to the smaller id. Roster ids are not looked at.
    """
    identities = roster_identities(typed_rosters)
    pairs = _pairs(identities, play_identities(staged))
    patterns = pairs.groupBy(*FEATURES).count().collect()  # at most 3 ** 4 patterns
    odds = learn_weights({tuple(r[f] for f in FEATURES): r["count"] for r in patterns})
    code = sum((F.col(f) * LEVELS**i for i, f in enumerate(reversed(FEATURES))), F.lit(0))
    weight = F.get(F.array(*(F.lit(odds.get(p, 0.0)) for p in product(range(LEVELS), repeat=len(FEATURES)))), code)
    best = F.max_by(F.struct("player_id", "odds"), F.struct("odds", F.col("rank"))).alias("best")
    order = Window.partitionBy(*IDENTITY).orderBy(F.desc("player_id"))
    scored = pairs.withColumn("odds", weight).withColumn("rank", F.row_number().over(order)).groupBy(*IDENTITY).agg(best, F.sum("odds").alias("all"))
    probability = F.col("best.odds") / (1 + F.col("all"))
    likely = scored.where(probability > 0.5).select(*IDENTITY, F.col("best.player_id").alias("player_id"), probability.alias("match_probability"))
    return identities.join(likely, IDENTITY, "left").select(*IDENTITY, "player_id", "match_probability")
