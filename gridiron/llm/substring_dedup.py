"""Removing passages that repeat anywhere in the corpus, found level by level.

A window of words can only repeat if the shorter windows inside it repeat. Windows are
therefore looked at by doubling lengths: those that repeat at one length alone are
extended to twice that length, until the wanted length is reached or none survive. At the
first length only anchors are counted: of the short windows inside each window of the next
length, the one with the smallest hash. Equal windows have equal anchors, so none is missed.

Windows are compared by 64-bit hashes of their exact words and stay inside one text. Every
occurrence of a repeated passage is removed, in the same text or others, and repeated rows
repeat each other. Null, empty and short texts have no window and stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.batches import map_texts, pieces
from gridiron.llm.hashing import hash_words, sequence_hashes, word_spans
from gridiron.llm.sorted_arrays import BLOB, Tally, blobs, find, read_blobs, shard_of, totals, write_array


def doubling_lengths(window: int, shortest: int = 16) -> list[int]:
    """Window lengths to look at, each at most twice the one before, ending with ``window``."""
    lengths = [-(-window // 2), window]
    while -(-lengths[0] // 2) >= shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _sliding(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``span`` values."""
    have = 1
    while have < span:
        step = min(have, span - have)
        values = pick(values[: len(values) - step], values[step:])
        have += step
    return values


class _Search:
    """What is known so far: for each length done, the stored hashes that repeat."""

    def __init__(self, lengths: list[int], folder: str, shards: int, done: int):
        self.lengths, self.folder, self.shards, self.done = lengths, folder, shards, done

    def _repeats(self, level: int, hashes: np.ndarray) -> np.ndarray:
        kinds, back = np.unique(hashes, return_inverse=True)
        return (find(f"{self.folder}/{level}", kinds, shard_of(kinds, self.shards)) >= 0)[back]

    def open_windows(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows of the next length that may still repeat."""
        short, length = self.lengths[:2]
        if len(words) < length:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))  # words from here to the text's end
        hashes = sequence_hashes(words, short)
        span = length - short + 1
        anchors = np.where(left[: len(words) - length + 1] >= length, _sliding(np.minimum, hashes, span), 0)
        if not self.done:
            edge = np.zeros(span - 1, np.uint64)
            chosen = _sliding(np.maximum, np.concatenate((edge, anchors, edge)), span) == hashes
            starts = np.flatnonzero(chosen)
            return starts, hashes[starts]
        may = np.flatnonzero(anchors)
        starts = may[self._repeats(0, anchors[may])]
        hashes = sequence_hashes(words, length)
        for level in range(1, self.done):
            repeated = np.zeros(len(words), bool)
            repeated[starts[self._repeats(level, hashes[starts])]] = True
            if level + 1 == len(self.lengths):
                return np.flatnonzero(repeated), hashes
            length = self.lengths[level + 1]
            step = length - self.lengths[level]
            starts = np.flatnonzero(repeated[: max(len(words) - step, 0)] & repeated[step:] & (left[: max(len(words) - step, 0)] >= length))
            hashes = sequence_hashes(words, length)
        return starts, hashes[starts]

    def removed(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which words lie in a repeated window of the full length."""
        change = np.zeros(len(words) + 1, np.int32)
        if self.done == len(self.lengths):
            starts = self.open_windows(words, bounds)[0]
            change[starts] += 1
            change[starts + self.lengths[-1]] -= 1  # starts differ, so no index stands twice
        return np.cumsum(change[:-1]) > 0


def find_repeats(docs: DataFrame, folder: str, window: int, text: str = "text", shard_bytes: int = 12 << 20) -> _Search:
    """Store the hashes of all windows that occur more than once, level by level, in a new folder."""
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lengths, shards = doubling_lengths(window), 1 + size // shard_bytes
    for level in range(len(lengths)):
        search = _Search(lengths, folder, shards, level)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tally = Tally()
            for _, piece in pieces(batches):
                if tally.add(search.open_windows(*hash_words(piece))[1]):
                    keys, counts = tally.take()
                    yield blobs(shard_of(keys, shards), keys, np.minimum(counts, 2))
            keys, counts = tally.take()
            yield blobs(shard_of(keys, shards), keys, np.minimum(counts, 2))

        def store(group: pd.DataFrame) -> pd.DataFrame:
            keys, counts = totals(read_blobs(group["keys"]), read_blobs(group["counts"], np.int64))
            write_array(f"{folder}/{level}/{group['shard'].iloc[0]}.keys", keys[counts > 1])
            return pd.DataFrame({"shard": [group["shard"].iloc[0]], "repeated": [int((counts > 1).sum())]})

        stored = texts.mapInArrow(count, BLOB).groupBy("shard").applyInPandas(store, "shard long, repeated long").collect()
        for shard in {*range(shards)} - {r.shard for r in stored}:
            write_array(f"{folder}/{level}/{shard}.keys", np.empty(0, np.uint64))
        if not sum(r.repeated for r in stored):
            return search
    return _Search(lengths, folder, shards, len(lengths))


def remove_repeats(
    docs: DataFrame, folder: str, window: int = 35, key: str = "doc_id", text: str = "text", keep_space: bool = False
) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if a ``window`` of words that covers it also starts anywhere else.
    Kept words are joined by one space; with ``keep_space`` the white space after each kept
    word stays as it was. ``folder``: a new folder that all workers can read and write.
    """
    search = find_repeats(docs, folder, window, text)

    def run(texts: list[bytes | None]) -> list:
        words, bounds = hash_words(texts)
        removed = search.removed(words, bounds)
        sums = np.concatenate(([0], np.cumsum(removed)))
        n_removed = sums[bounds[1:]] - sums[bounds[:-1]]
        kept = []
        for t, first, last, n in zip(texts, bounds, bounds[1:], n_removed):
            if keep_space and (not n or t is None):
                kept.append(t)
            elif keep_space:
                starts, _ = word_spans(np.frombuffer(t, np.uint8))
                own = np.concatenate(([True], ~removed[first:last]))
                marks = np.flatnonzero(np.diff(own.astype(np.int8), append=0 if own[-1] else 1))
                edges = np.concatenate(([0], starts, [len(t)]))
                cuts = [0, *edges[marks + 1].tolist()]
                kept.append(b"".join(t[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            elif n:
                kept.append(b" ".join([w for w, r in zip(t.split(), removed[first:last].tolist()) if not r]))
            else:
                kept.append(b" ".join((t or b"").split()))
        return [np.diff(bounds), n_removed, pa.array(kept, pa.binary()).cast(pa.string())]

    return map_texts(docs, key, text, "n_words long, n_removed long, kept_text string", run)
