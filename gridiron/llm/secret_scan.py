"""Finding secrets in texts with a trigram index, in DataFrame functions alone.

Every rule is a regular expression. From it follow the trigrams that a text must hold for
the rule to match at all, as a query of ands and ors. The index lists, for each such trigram,
the texts it stands in (postings). Bringing a text's postings together answers the queries,
and only the texts left are searched with the rule itself. A rule without any trigram that
must occur, such as a run of hex digits, is searched for in every text.

Letters are folded to lower case in the index and texts are named by digest, so that copies
share their postings' answer.
"""

from __future__ import annotations

import functools
import itertools
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.plans.storage import read_table, write_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern that Java and Python read alike, and the fewest characters
    that its ``group`` must have. A match that has fewer is dropped, but still passed over."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


ASSIGN = Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 2)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", r"[0-9a-f]{24,}")
#: Well-known formats of keys and tokens.
FORMATS = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@[A-Za-z0-9.-]+"),
]

#: A trigram, or ``("and", ...)`` or ``("or", ...)`` of queries; an "and" of nothing holds for every text.
Query = str | tuple
ALWAYS: Query = ("and",)
#: Most texts that a part of a pattern is spelled out as.
MOST_TEXTS = 40


def _join(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and ALWAYS in parts:
        return ALWAYS
    parts = list(dict.fromkeys(p for p in parts if p != ALWAYS))
    return parts[0] if len(parts) == 1 else (kind, *parts)


def _holds_one_of(texts: set[str]) -> Query:
    return _join("or", [_join("and", [t[i : i + 3] for i in range(len(t) - 2)]) for t in sorted(texts)])


def _part(kind: str, value: object) -> tuple[set[str] | None, Query]:
    """All texts that a part of a pattern matches, if they are few; else what they must hold."""
    if kind == "LITERAL":
        return {chr(value).lower() if value < 128 else chr(value)}, ALWAYS
    if kind == "AT":
        return {""}, ALWAYS
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "IN" and all(str(k) in ("LITERAL", "RANGE") for k, _ in value):
        codes = set(itertools.chain(*([v] if str(k) == "LITERAL" else range(v[0], v[1] + 1) for k, v in value)))
        if len(codes) <= MOST_TEXTS // 4:
            return set().union(*(_part("LITERAL", c)[0] for c in codes)), ALWAYS
    if kind == "BRANCH":
        ways = [_sequence(way) for way in value[1]]
        if all(texts is not None for texts, _ in ways):
            return set().union(*(texts for texts, _ in ways)), ALWAYS
        return None, _join("or", [query if texts is None else _holds_one_of(texts) for texts, query in ways])
    if kind.endswith("REPEAT"):
        texts, query = _sequence(value[2])
        if texts is not None and value[1] == 1:
            return texts | {""} if value[0] == 0 else texts, ALWAYS
        return None, ALWAYS if value[0] == 0 else query if texts is None else _holds_one_of(texts)
    return None, ALWAYS


def _sequence(parts: list) -> tuple[set[str] | None, Query]:
    run, found, whole = {""}, [], True
    for kind, value in parts:
        texts, query = _part(str(kind), value)
        if texts is not None and len(texts) * len(run) <= MOST_TEXTS:
            run = {a + b for a in run for b in texts}
        else:
            found += [_holds_one_of(run), query]
            run, whole = texts or {""}, False
    return (run, ALWAYS) if whole else (None, _join("and", [*found, _holds_one_of(run)]))


def trigram_query(pattern: str) -> Query:
    """Which trigrams, in lower case, every text that ``pattern`` matches must hold."""
    texts, query = _sequence(re._parser.parse(pattern))
    return query if texts is None else _holds_one_of(texts)


def _trigrams(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1:]))


def _answer(query: Query, found: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(found, query)
    return functools.reduce(operator.and_ if query[0] == "and" else operator.or_, (_answer(q, found) for q in query[1:]))


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def build_index(docs: DataFrame, folder: str, trigrams: set[str], text: str = "text") -> DataFrame:
    """Postings of ``trigrams``: one row per trigram and text that holds it (``trigram, digest``)."""
    lowered = docs.select(_digest(F.col(text)).alias("digest"), F.lower(text).alias("lowered"))
    found = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in sorted(trigrams))))
    write_table(lowered.select(F.explode(found).alias("trigram"), "digest"), folder)
    return read_table(docs.sparkSession, folder)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running_sums(numbers: Column, part: int = 1000) -> Column:
    """Sums of an array's first one, two, ... numbers; taken part by part, since adding to an array copies it."""
    add = lambda done, x: F.array_append(done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x)
    sums = lambda values: F.aggregate(values, F.array().cast("array<int>"), add)
    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(part))
    return _with(
        F.transform(starts, lambda i: sums(F.slice(numbers, i, part))),
        lambda parts: _with(
            sums(F.transform(parts, lambda own: F.element_at(own, -1))),
            lambda totals: F.flatten(F.transform(parts, lambda own, i: F.transform(own, lambda x: x + F.coalesce(F.get(totals, i - 1), F.lit(0))))),
        ),
    )


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Start, end and kind of the rule's matches, leftmost first and without overlap, in characters."""
    pattern = F.lit(rule.pattern)

    def placed(matches: Column) -> Column:
        groups = F.regexp_extract_all(text, pattern, F.lit(rule.group))
        # The text between matches and the matches take turns, so that their lengths add up to positions.
        between = F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches))
        steps = F.zip_with(between, matches, lambda b, m: F.length(b) + F.length(m))
        sizes = F.zip_with(matches, groups, lambda m, g: F.struct(F.length(m).alias("size"), (F.length(g) >= rule.least).alias("long")))
        span = lambda s, end: F.struct((end - s["size"]).alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.zip_with(sizes, _with(steps, lambda own: _running_sums(own)), lambda s, end: F.when(s["long"], span(s, end)))
        return F.when(F.size(matches) > 0, F.array_compact(spans))

    return _with(F.regexp_extract_all(text, pattern, F.lit(0)), placed)


def find_secrets(docs: DataFrame, rules: list[Rule], folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and ``spans``, an array of ``start, place, end, kind``.

    Positions count characters; ``end`` is exclusive. Matches of one rule don't overlap, those
    of different rules may. Spans are sorted by start, then by the rule's ``place`` in ``rules``.
    A null or empty text has none. ``folder``: a new shared folder, which keeps the index.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query != ALWAYS}
    rows = rows.withColumn("digest", _digest(F.col("text")))
    if indexed:
        postings = build_index(rows, f"{folder}/postings", set().union(*map(_trigrams, indexed.values())))
        held = postings.groupBy("digest").agg(F.collect_set("trigram").alias("held"))  # at most the rules' trigrams
        kinds = F.array_compact(F.array(*(F.when(_answer(query, F.col("held")), F.lit(kind)) for kind, query in indexed.items())))
        rows = rows.join(held.select("digest", kinds.alias("kinds")).where(F.size("kinds") > 0), "digest", "left")
    found = [
        F.when(F.array_contains("kinds", rule.kind), _spans(F.col("text"), rule, i)) if rule.kind in indexed else _spans(F.col("text"), rule, i)
        for i, rule in enumerate(rules)
    ]
    kind = "array<struct<start:int,place:int,end:int,kind:string>>"
    spans = F.array_sort(F.concat(*(F.coalesce(f.cast(kind), F.array().cast(kind)) for f in found)))
    return rows.select(F.col("key").alias(key), spans.alias("spans"))
