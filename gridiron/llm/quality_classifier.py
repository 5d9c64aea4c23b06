"""Quality classifier trained from two views of a document that teach each other.

One classifier sees the text, the other the page's metadata (source, language, length). Both
start from labelled documents. In each round, both judge every unlabelled document, and either
gives the other a sample of its confident judgements as further training rows. At the end both
are calibrated on labelled documents kept aside, combined, and score every document.

Only the rows that a model is fitted on are bounded samples, chosen by hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm.batches import map_texts

PAIR_BUCKETS = 256
META_BUCKETS = 64
STYLE = 8


def _text_features(text: bytes | None) -> np.ndarray:
    """Shares of hashed byte pairs, and measures of style; zeros for an empty text."""
    out = np.zeros(PAIR_BUCKETS + STYLE, np.float32)
    text = text or b""
    words = text.split()
    if not words:
        return out
    data = np.frombuffer(text, np.uint8)
    pairs = (data[:-1].astype(np.uint16) * np.uint16(31) + data[1:] * np.uint16(7)) % PAIR_BUCKETS
    out[:PAIR_BUCKETS] = np.sqrt(np.bincount(pairs, minlength=PAIR_BUCKETS) / len(data))
    kinds = np.bincount(_KIND[data], minlength=4) / len(data)
    lines = [line for line in text.split(b"\n") if line]
    style = (
        *kinds,
        len(set(words)) / len(words) ** 0.9,
        sum(a == b for a, b in zip(words, words[1:])) / len(words),
        min(len(text) / len(words), 50) / 10,
        len(set(lines)) / max(len(lines), 1),
    )
    out[PAIR_BUCKETS:] = style
    return out


#: Kind of each byte: 0 for the rest, 1 for symbols and punctuation, 2 for digits, 3 for capitals.
_KIND = np.array([3 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 1 if 33 <= b <= 126 and not chr(b).isalnum() else 0 for b in range(256)])


def _meta_features(source: str | None, language: str | None, length: int | None) -> np.ndarray:
    """Hashed source and language, and the size class of the length."""
    out = np.zeros(META_BUCKETS, np.float32)
    size = None if length is None else int(length).bit_length()
    for name in (f"source {source}", f"language {language}", f"size {size}"):
        out[xxhash.xxh32_intdigest(name) % META_BUCKETS] = 1
    return out


@dataclass(frozen=True)
class Linear:
    """Logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, strength: float = 1.0, steps: int = 25) -> Linear:
        """Newton steps on the penalised likelihood."""
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.column_stack((np.ones(len(x), np.float32), (x - mean) / scale))
        w, penalty = np.zeros(z.shape[1]), np.full(z.shape[1], strength)
        penalty[0] = 1e-3
        for _ in range(steps):
            slope, curve = -penalty * w, np.diag(penalty)
            for start in range(0, len(z), 2048):  # in blocks, so that only they are held in double precision
                block = z[start : start + 2048].astype(np.float64)
                p = _sigmoid(block @ w)
                slope += block.T @ (y[start : start + 2048] - p)
                curve += (block * (p * (1 - p) + 1e-6)[:, None]).T @ block
            step = np.linalg.solve(curve, slope)
            w += step * min(1, 5 / (np.abs(step).max() + 1e-9))
            if np.abs(step).max() < 1e-4:
                break
        return cls(mean, scale, w)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(((x - self.mean) / self.scale) @ self.weights[1:] + self.weights[0], -20, 20)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Classifier:
    """Both views' models, and the model that combines their calibrated judgements."""

    text: Linear | None
    meta: Linear | None
    combined: Linear | None
    share: float

    def scores(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        """Probability of good quality; the labelled share if there was nothing to learn from."""
        if self.combined is None:
            return np.full(len(text), self.share)
        return _sigmoid(self.combined.logit(np.column_stack((self.text.logit(text), self.meta.logit(meta)))))


#: Features and labels of rows that one view gives the other.
Lesson = tuple[np.ndarray, np.ndarray]


def co_train(
    text: np.ndarray, meta: np.ndarray, labels: np.ndarray, exchange: Callable[[Linear, Linear], tuple[Lesson, Lesson]], rounds: int
) -> Classifier:
    """Train both views on labelled rows and on each other's confident judgements.

    ``exchange`` takes the text's and the metadata's model and returns what each is to learn from the other.
    """
    aside = np.arange(len(labels)) % 4 == 0
    if min((np.bincount(labels[part], minlength=2).min() if len(labels) else 0) for part in (aside, ~aside)) < 3:
        return Classifier(None, None, None, float(labels.mean()) if len(labels) else 1.0)
    own = [(view[~aside], labels[~aside]) for view in (text, meta)]
    models = [Linear.fit(*rows) for rows in own]
    for _ in range(rounds):
        lessons = exchange(*models)
        models = [Linear.fit(*map(np.concatenate, zip(rows, lesson))) for rows, lesson in zip(own, lessons)]
    logits = np.column_stack((models[0].logit(text[aside]), models[1].logit(meta[aside])))
    return Classifier(*models, Linear.fit(logits, labels[aside]), float(labels.mean()))


def _both_views(texts: list[bytes | None], columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Features of some rows' texts, and of their metadata."""
    about = zip(*(c.to_pylist() for c in columns))
    return np.stack([_text_features(t) for t in texts]), np.stack([_meta_features(*values) for values in about])


def _as_lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))


def _as_rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


VIEWS = "text_view array<float>, meta_view array<float>"
#: Hashes of rows are cut to as many values; a sample is the rows below a limit.
PLACES = 1 << 32


def _meta_columns(source: str, language: str, length: str) -> dict[str, Column]:
    return {"source": F.col(source).cast("string"), "language": F.col(language).cast("string"), "length": F.col(length).cast("long")}


def _exchange(
    docs: DataFrame, known: DataFrame, meta: Sequence[str], most: int, confident: float
) -> Callable[[Linear, Linear], tuple[Lesson, Lesson]]:
    """What two models teach each other about the rows of ``docs`` that are not in ``known``.

    Both judge every row. At most about ``most`` confident judgements of each are passed on,
    the same share of all. Rows with equal text and metadata count once.
    """
    placed = docs.withColumn("place", F.pmod(F.xxhash64("text", *meta), F.lit(PLACES)))
    columns = {name: F.col(name) for name in (*meta, "place")}
    free = lambda rows: rows.join(known, F.col("id") == F.col("labelled"), "left_anti")

    def exchange(text_model: Linear, meta_model: Linear) -> tuple[Lesson, Lesson]:
        def judge(texts: list[bytes | None], *values: pa.Array) -> tuple:
            views = _both_views(texts, values[:-1])
            chances = [_sigmoid(m.logit(view)) for m, view in zip((text_model, meta_model), views)]
            return views, chances, [np.abs(c - 0.5) > confident - 0.5 for c in chances], values[-1]

        def sure(texts: list[bytes | None], *values: pa.Array) -> list:
            _, _, found, place = judge(texts, *values)
            return [*found, place]

        marked = free(map_texts(placed, "id", "text", "text_sure boolean, meta_sure boolean, place long", sure, **columns))
        counts = marked.agg(*(F.approx_count_distinct(F.when(F.col(c), F.col("place"))) for c in ("text_sure", "meta_sure"))).first()
        # A tenth below the limit, since the counts are approximate.
        limits = [int(PLACES * min(1.0, 0.9 * most / max(n, 1))) for n in counts]

        def passed_on(texts: list[bytes | None], *values: pa.Array) -> list:
            views, chances, found, place = judge(texts, *values)
            chosen = [f & (place.to_numpy() < limit) for f, limit in zip(found, limits)]
            rows = np.flatnonzero(chosen[0] | chosen[1])
            given = [np.where(c, np.round(p), -1).astype(np.int32)[rows] for c, p in zip(chosen, chances)]
            return [rows, place.take(pa.array(rows)), *given, *(_as_lists(view[rows]) for view in views)]

        schema = f"place long, by_text int, by_meta int, {VIEWS}"
        rows = free(map_texts(placed.where(F.col("place") < max(limits)), "id", "text", schema, passed_on, many=True, **columns))
        rows = rows.groupBy("place").agg(F.min(F.struct("by_text", "by_meta", "text_view", "meta_view")).alias("row"))
        sample = rows.select("place", "row.*").toArrow().sort_by("place")
        by_text, by_meta = sample["by_text"].to_numpy(), sample["by_meta"].to_numpy()
        text, about = _as_rows(sample["text_view"], PAIR_BUCKETS + STYLE), _as_rows(sample["meta_view"], META_BUCKETS)
        # Each view learns what the other is sure of.
        return (text[by_meta >= 0], by_meta[by_meta >= 0]), (about[by_text >= 0], by_text[by_text >= 0])

    return exchange


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    source: str = "source",
    language: str = "lang",
    length: str = "n_chars",
    max_labelled: int = 8000,
    max_taught: int = 8000,
    rounds: int = 3,
    confident: float = 0.95,
) -> Classifier:
    """Train on at most ``max_labelled`` labelled documents, and on judgements of all others.

    ``labels`` has the key and a ``label`` of 1 for good and 0 for bad; null labels and keys
    are left out. In each round, both views judge every document without a label. Of those
    judged with a probability of at least ``confident``, a view passes on ``max_taught`` at most.
    """
    meta = _meta_columns(source, language, length)
    known = labels.select(F.col(key).alias("labelled"), F.col(label).cast("int").alias("good")).dropna().where("good in (0, 1)")
    known = known.groupBy("labelled").agg(F.min("good").alias("good"))
    chosen = known.orderBy(F.xxhash64("labelled")).limit(max_labelled)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), *(c.alias(n) for n, c in meta.items()))
    labelled = rows.join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select(F.struct("id", "good").alias("row"), "text", *meta)
    views = map_texts(
        labelled, "row", "text", VIEWS, lambda texts, *values: [*map(_as_lists, _both_views(texts, values))], **{n: F.col(n) for n in meta}
    )
    once = views.groupBy("row").agg(F.min(F.struct("text_view", "meta_view")).alias("view"))  # a key's repeated rows count once
    sample = once.select("row.*", "view.*").toArrow().sort_by("id")
    text_view, meta_view = _as_rows(sample["text_view"], PAIR_BUCKETS + STYLE), _as_rows(sample["meta_view"], META_BUCKETS)
    exchange = _exchange(rows, known, list(meta), max_taught, confident)
    return co_train(text_view, meta_view, sample["good"].to_numpy().astype(np.int64), exchange, rounds)


def classify(
    docs: DataFrame,
    model: Classifier,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    language: str = "lang",
    length: str = "n_chars",
    least: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs``: its key, ``score`` (probability of good quality) and ``kept``.

    ``text_score`` and ``meta_score`` are the views' own judgements, null if there was nothing
    to learn from. Null metadata is a value of its own; a null text is empty. Rows with a
    score under ``least`` are not kept.
    """

    def run(texts: list[bytes | None], *columns: pa.Array) -> list:
        rows, about = _both_views(texts, columns)
        scores = model.scores(rows, about)
        own = [
            pa.nulls(len(texts), pa.float64()) if view is None else _sigmoid(view.logit(x).astype(np.float64))
            for view, x in ((model.text, rows), (model.meta, about))
        ]
        return [scores.astype(np.float64), *own, scores >= least]

    columns = "score double, text_score double, meta_score double, kept boolean"
    return map_texts(docs, key, text, columns, run, **_meta_columns(source, language, length))
