"""Word language model: interpolated modified Kneser-Ney over n-grams, stored as sorted hash arrays.

Spark counts n-grams in map tasks, from the longest ones down to single words, and merges them
per shard. Each merged shard is stored as a sorted array of hashes with small numbers beside it,
which later tasks map into memory. Per n-gram these are

- how often it occurs,
- its adjusted count: for the longest n-grams the same, for shorter ones how many different
  tokens precede it,
- of the n-grams one token longer that begin with it, the sum of their adjusted counts and how
  many have an adjusted count of one, two and more.

A shorter n-gram's numbers follow from the longer ones without another table: if each occurrence
of an n-gram that occurs r times adds 1 / r, all of them add up to one.

A text is lower-cased (A to Z) and cut at ASCII white space; an end mark follows its last word
and counts as a token, and start marks stand before its first. A null or empty text is the end
mark alone. Repeated rows count as often as they stand. Without training text every token has
probability 1.

N-grams are told apart by 40 bits of hash beyond those that choose the shard, so whatever the
size of the corpus, about one unseen n-gram in a million is taken for a seen one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.batches import map_texts, pieces
from gridiron.llm.hashing import combine, hash_words
from gridiron.llm.sorted_arrays import open_array, write_array

START, END = np.uint64(0), np.uint64(1)
ORDER = 3
#: Numbers kept per n-gram, in this order.
OCCURS, ADJUSTED, FOLLOWED, ONCE, TWICE, MORE = range(6)
_BITS = 40
_BLOB = "shard long, keys binary, rows binary, kinds binary"
#: N-grams a counting task holds before it passes them on.
_HELD = 500_000


@dataclass(frozen=True)
class Level:
    """What is known of all n-grams of one length: discounts for adjusted counts 0, 1, 2 and more,
    the sum of adjusted counts, different n-grams, and occurrences."""

    discounts: tuple[float, ...]
    adjusted: int
    kinds: int
    occurs: int
    unseen_mass: float


@dataclass(frozen=True)
class Model:
    """A trained model; ``levels[0]`` is that of single words."""

    folder: str
    shards: int
    levels: tuple[Level, ...]

    @property
    def order(self) -> int:
        return len(self.levels)


def _keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Hashes as numbers of which the lower 40 bits tell n-grams of a shard apart and the rest is the shard."""
    shard = ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    return (shard << np.uint64(_BITS)) | (hashes & np.uint64(2**_BITS - 1))


def _pack(values: np.ndarray) -> bytes:
    """Numbers as bytes with all first bytes together, then all second ones: mostly equal bytes, which compress well."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _kinds(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the different rows of ``numbers`` each row is, and those rows; most n-grams share a few."""
    mark = np.zeros(len(numbers), np.uint64)
    for column in numbers.T:
        mark = combine(mark, np.ascontiguousarray(column).view(np.uint64))
    which, different = pd.factorize(mark)
    first = np.empty(len(different), np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    return which, numbers[first]


def _sums(keys: np.ndarray, numbers: np.ndarray, row: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys and their ``numbers`` added up; ``row`` tells each key's row, if not its own place."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    row = order if row is None else row[order]
    return keys[first], np.stack([np.add.reduceat(column[row], first) for column in numbers.T], axis=1)


def _store(folder: str, keys: np.ndarray, numbers: np.ndarray) -> None:
    """One shard's keys as 32 and 8 bits, and which of the different rows of numbers each has."""
    row, kinds = _kinds(numbers)
    write_array(f"{folder}.high", (keys >> np.uint64(8)).astype(np.uint32))
    write_array(f"{folder}.low", keys.astype(np.uint8))
    write_array(f"{folder}.row", row.astype(np.min_scalar_type(len(kinds))))
    write_array(f"{folder}.kinds", kinds)


def _find(folder: str, keys: np.ndarray) -> np.ndarray:
    """Rows of numbers for sorted keys of any shards; zeros for unknown ones."""
    out = None
    shards = (keys >> np.uint64(_BITS)).astype(np.int64)
    edges = np.concatenate(([0], np.flatnonzero(np.diff(shards)) + 1, [len(keys)]))
    for start, end in zip(edges, edges[1:]):
        path = f"{folder}/{shards[start]}"
        high, low, row, kinds = (open_array(f"{path}.{kind}") for kind in ("high", "low", "row", "kinds"))
        if out is None:
            out = np.zeros((len(keys), kinds.shape[1]), np.int64)
        wanted = keys[start:end]
        top, rest = ((wanted >> np.uint64(8)) & np.uint64(2**32 - 1)).astype(np.uint32), wanted.astype(np.uint8)
        at, found = np.searchsorted(high, top), np.full(len(wanted), -1)
        open_rows = np.arange(len(wanted))
        while len(open_rows := open_rows[at[open_rows] < len(high)]) and len(open_rows := open_rows[high[at[open_rows]] == top[open_rows]]):
            same = low[at[open_rows]] == rest[open_rows]
            found[open_rows[same]] = at[open_rows[same]]
            open_rows = open_rows[~same]
            at[open_rows] += 1
        known = np.flatnonzero(found >= 0)
        out[start + known] = kinds[row[found[known]]]
    return out


class _Windows:
    """All n-grams of some texts, by the place where they end.

    ``ends`` lists the places of tokens; the place before a text's first token ends a run of
    start marks, so every n-gram up to the order stays inside its text.
    """

    def __init__(self, texts: list[bytes | None], order: int, shards: int):
        words, bounds = hash_words(texts, lower=True)
        self.lengths = np.diff(bounds) + 1
        tokens = np.insert(words, bounds[1:], END)
        begins = np.cumsum(self.lengths) - self.lengths
        self.grams = [np.insert(tokens, np.repeat(begins, order), START)]
        for _ in range(order - 1):
            longer = self.grams[0].copy()
            longer[1:] = combine(self.grams[-1][:-1], self.grams[0][1:])
            self.grams.append(longer)
        self.ends = np.arange(len(tokens)) + order * np.repeat(np.arange(1, len(texts) + 1), self.lengths)
        self.first = begins + order * np.arange(1, len(texts) + 1)
        self.shards = shards

    def numbers(self, folder: str, length: int, ends: np.ndarray) -> np.ndarray:
        """Stored numbers of the n-grams of a length that end at the given places."""
        kinds, back = np.unique(_keys(self.grams[length - 1][ends], self.shards), return_inverse=True)
        return _find(f"{folder}/{length}", kinds)[back]


def _start_key(length: int, shards: int) -> int:
    run = np.array([START])
    for _ in range(length - 1):
        run = combine(run, np.array([START]))
    return int(_keys(run, shards)[0])


def _counts(window: _Windows, folder: str, length: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and numbers that the texts add to the n-grams of a length."""
    ends, grams = window.ends, window.grams[length - 1]
    if length == order:
        return _sums(_keys(grams[ends], window.shards), np.ones((1, 1)), np.zeros(len(ends), np.int64))
    longer = window.numbers(folder, length + 1, ends)[:, : ADJUSTED + 1]
    row, kinds = _kinds(longer)
    occurs, adjusted = np.maximum(kinds[:, 0], 1), kinds[:, -1]
    ended, begun = np.zeros((len(kinds), 6)), np.zeros((len(kinds), 6))
    ended[:, OCCURS], ended[:, ADJUSTED] = 1, 1 / occurs
    begun[:, FOLLOWED] = adjusted / occurs
    begun[np.arange(len(kinds)), ONCE - 1 + np.clip(adjusted, 1, 3)] = 1 / occurs
    keys = _keys(np.concatenate((grams[ends], grams[ends - 1])), window.shards)
    return _sums(keys, np.concatenate((ended, begun)), np.concatenate((row, row + len(kinds))))


def _discounts(seen: np.ndarray) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts from how many items occur once, twice, three and four times."""
    n1, n2, n3, n4 = (max(float(n), 0.5) for n in seen)
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return (0.0, *(min(max(d, 0.1), i + 0.9) for i, d in enumerate(found)))


def _train_level(texts: DataFrame, folder: str, length: int, order: int, shards: int) -> Level:
    """Count and store the n-grams of a length; the longer ones are stored already."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> pa.RecordBatch:
            keys, numbers = _sums(*map(np.concatenate, zip(*held)))
            edges = np.searchsorted(keys, np.arange(shards + 1, dtype=np.uint64) << np.uint64(_BITS))
            own = np.flatnonzero(np.diff(edges))
            columns: list[list[bytes]] = [[], [], []]
            for shard in own.tolist():
                part = slice(edges[shard], edges[shard + 1])
                row, kinds = _kinds(numbers[part])
                steps = np.diff(keys[part], prepend=np.uint64(shard << _BITS))
                for column, value in zip(columns, (_pack(steps), _pack(row.astype(np.uint64)), kinds.tobytes())):
                    column.append(value)
            return pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], names=["shard", "keys", "rows", "kinds"])

        size = 0
        for _, piece in pieces(batches):
            held.append(_counts(_Windows(piece, order, shards), folder, length, order))
            size += len(held[-1][0])
            if size > 2 * _HELD:
                held = [_sums(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > _HELD:
                    yield out()
                    held, size = [], 0
        if held:
            yield out()

    def store(group: pd.DataFrame) -> pd.DataFrame:
        """Write one shard; return what it adds to the level's sums."""
        shard = int(group["shard"].iloc[0])
        keys = [np.cumsum(_unpack(k)) + np.uint64(shard << _BITS) for k in group["keys"]]
        kinds = [np.frombuffer(k, np.float64).reshape(-1, 1 if length == order else 6) for k in group["kinds"]]
        skipped = np.cumsum([0, *map(len, kinds)])
        row = [_unpack(r).astype(np.int64) + n for r, n in zip(group["rows"], skipped)]
        keys, numbers = _sums(np.concatenate(keys), np.concatenate(kinds), np.concatenate(row))
        numbers = np.rint(numbers).astype(np.int64)
        _store(f"{folder}/{length}/{shard}", keys, numbers)
        real = numbers[keys != _start_key(length, shards)] if length < order else numbers
        adjusted = real[:, min(ADJUSTED, real.shape[1] - 1)]
        seen = np.bincount(np.minimum(adjusted, 5), minlength=6)[1:5]
        return pd.DataFrame({"shard": [shard], "seen": [seen.tolist()], "adjusted": [int(adjusted.sum())], "kinds": [len(real)], "occurs": [int(real[:, OCCURS].sum())]})

    schema = "shard long, seen array<long>, adjusted long, kinds long, occurs long"
    rows = texts.mapInArrow(count, _BLOB).groupBy("shard").applyInPandas(store, schema).collect()  # one row per shard
    for shard in {*range(shards)} - {r.shard for r in rows}:
        _store(f"{folder}/{length}/{shard}", np.empty(0, np.uint64), np.empty((0, 1 if length == order else 6), np.int64))
    seen = np.sum([r.seen for r in rows] or [[0] * 4], axis=0)
    adjusted, kinds, occurs = (sum(r[c] for r in rows) for c in ("adjusted", "kinds", "occurs"))
    discounts = _discounts(seen)
    freed = discounts[1] * seen[0] + discounts[2] * seen[1] + discounts[3] * max(kinds - seen[0] - seen[1], 0)
    return Level(discounts, adjusted, kinds, occurs, freed / adjusted if adjusted else 1.0)


def train(docs: DataFrame, folder: str, text: str = "text", order: int = ORDER, shard_bytes: int = 16 << 20) -> Model:
    """Count the texts of ``docs`` and store the model in a new folder that all workers can read.

    ``order``: tokens in the longest n-grams, two at least. ``shard_bytes``: bytes of text per
    shard, which bounds the memory of a merging task.
    """
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes
    levels = [_train_level(texts, folder, length, order, shards) for length in range(order, 0, -1)]
    return Model(folder, shards, tuple(levels[::-1]))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and the text's log10 probability.

    Also ``n_tokens`` (words and end mark), ``n_known`` (tokens seen in training),
    ``perplexity`` per token, and ``base_score``: the log10 probability under single-word
    counts plus one, as a yardstick.
    """
    words = model.levels[0]

    def run(texts: list[bytes | None]) -> list[np.ndarray]:
        window = _Windows(texts, model.order, model.shards)
        ends = window.ends
        before = None
        for length, level in enumerate(model.levels, 1):
            # N-grams that end before a text's first token are contexts only.
            places = np.union1d(ends, window.first - 1) if length < model.order else ends
            numbers = window.numbers(model.folder, length, places)
            own = numbers[np.searchsorted(places, ends)]
            adjusted = own[:, min(ADJUSTED, own.shape[1] - 1)]
            left = np.maximum(adjusted - np.take(level.discounts, np.minimum(adjusted, 3)), 0)
            if length == 1:
                counts = own[:, OCCURS]
                chance = left / max(level.adjusted, 1) + level.unseen_mass / (level.kinds + 1)
            else:
                total = np.maximum(before[:, FOLLOWED], 1)
                rest = np.where(before[:, FOLLOWED] > 0, before[:, ONCE:] @ np.asarray(level.discounts[1:]) / total, 1.0)
                chance = left / total + rest * chance
            if length < model.order:
                before = numbers[np.searchsorted(places, ends - 1)]
        begins = np.cumsum(window.lengths) - window.lengths
        total = np.add.reduceat(np.log10(chance), begins)
        base = np.add.reduceat(np.log10((counts + 1) / (words.occurs + words.kinds + 1)), begins)
        known = np.add.reduceat((counts > 0).astype(np.int64), begins)
        return [window.lengths, known, base, total, 10 ** np.minimum(-total / window.lengths, 300)]

    return map_texts(docs, key, text, "n_tokens long, n_known long, base_score double, score double, perplexity double", run)
