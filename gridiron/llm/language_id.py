"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of signs. Three neighbouring letters are bound into
one vector by multiplying theirs, each permuted by its place; a text is the sum of its bound
vectors, a language the sum of its training texts, each with the same weight, less what all languages
share. A text has the language whose profile lies closest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.batches import map_texts, pieces

DIMENSIONS = 1024
BLOCK_TEXTS = 256
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=65536)
def _letter_vector(code: int) -> np.ndarray:
    """Signs of one letter; the edge of a word (code 0) has its own."""
    return np.random.Generator(np.random.PCG64(code)).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _trigrams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the kind of each three neighbouring letters, and every kind's bound vector."""
    lowered = [(t or b"").decode().lower() + " " for t in texts]
    codes = np.frombuffer((" " + "".join(lowered)).encode("utf-32-le"), np.uint32)
    letter = _is_letter()[codes]
    at = np.flatnonzero(letter)
    if not len(at):
        return at, at, np.empty((0, DIMENSIONS), np.float32)
    used = np.flatnonzero(np.bincount(codes[at]))
    number = np.zeros(int(codes.max()) + 1, np.int64)
    number[used] = np.arange(1, len(used) + 1)
    # Letters by number, the edge of a word is 0; the middle of each three is a letter.
    small, n = number[codes], len(used) + 1
    grams = (small[at - 1] * n + small[at]) * n + small[at + 1]
    if n**3 <= 1 << 22:
        kinds = np.flatnonzero(np.bincount(grams, minlength=n**3))
        place = np.zeros(n**3, np.int64)
        place[kinds] = np.arange(len(kinds))
        back = place[grams]
    else:
        kinds, back = np.unique(grams, return_inverse=True)
    letters = np.stack([_letter_vector(0), *map(_letter_vector, used.tolist())])
    bound = np.roll(letters, 2, axis=1)[kinds // (n * n)] * np.roll(letters, 1, axis=1)[kinds // n % n] * letters[kinds % n]
    ends = np.cumsum([len(t) for t in lowered]) + 1
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, np.concatenate(([0], ends)))))
    return owner, back, bound


def _weighed(rows: np.ndarray, n_rows: int, back: np.ndarray, bound: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of bound vectors in each row."""
    out = np.zeros((n_rows, DIMENSIONS), np.float32)
    counts = np.bincount(rows * len(bound) + back, weights, n_rows * len(bound)).reshape(n_rows, -1)
    for g in range(0, len(bound), 16384):
        out += counts[:, g : g + 16384].astype(np.float32) @ bound[g : g + 16384].astype(np.float32)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Profiles:
    """Learned languages, in order, with one vector each; ``shared`` is common to all."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    shared: np.ndarray


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang") -> Profiles:
    """Profiles of all languages named in ``docs``; rows without a text or language add nothing."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch, texts in pieces(batches):
            names, row = np.unique(batch.column("language").to_pylist(), return_inverse=True)
            for start in range(0, len(texts), BLOCK_TEXTS):
                owner, back, bound = _trigrams(texts[start : start + BLOCK_TEXTS])
                if len(owner):
                    weights = 1 / np.bincount(owner)[owner]
                    found = _weighed(row[start + owner], len(names), back, bound, weights)
                    for name, vector in zip(names.tolist(), found):
                        sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["language", "vector"],
        )

    rows = docs.select(F.col(language).alias("language"), F.col(text).cast("binary").alias("text")).dropna()
    sums = (
        rows.mapInArrow(bundle, "language string, vector array<double>")
        .select("language", F.posexplode("vector"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("language")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda x: x["value"]).alias("vector"))
    )
    learned = sorted((r.language, r.vector) for r in sums.collect() if any(r.vector))  # one row per language
    vectors = np.array([v for _, v in learned]).reshape(-1, DIMENSIONS)
    vectors = _unit(vectors)
    shared = vectors.mean(axis=0) if len(learned) > 1 else np.zeros(DIMENSIONS)
    return Profiles(tuple(name for name, _ in learned), _unit(vectors - shared).astype(np.float32), shared.astype(np.float32))


def identify(docs: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``lang_pred`` and ``score``, the cosine from 0 to 1.

    A null text, one without a letter, or any text when no language was learned is ``und``
    with score 0. Equal cosines go to the first language in order.
    """

    def run(texts: list[bytes | None]) -> list:
        names, scores = [], []
        for start in range(0, len(texts), BLOCK_TEXTS):
            block = texts[start : start + BLOCK_TEXTS]
            owner, back, bound = _trigrams(block)
            blank = np.bincount(owner, minlength=len(block)) == 0
            if not profiles.languages or not len(owner):
                names += [UNKNOWN] * len(block)
                scores += [0.0] * len(block)
                continue
            cosines = _unit(_unit(_weighed(owner, len(block), back, bound)) - profiles.shared) @ profiles.vectors.T
            names += [UNKNOWN if b else profiles.languages[i] for i, b in zip(cosines.argmax(axis=1), blank)]
            scores += np.where(blank, 0.0, np.clip(cosines.max(axis=1), 0, 1)).tolist()
        return [names, pa.array(scores, pa.float64())]

    return map_texts(docs, key, text, "lang_pred string, score double", run)
