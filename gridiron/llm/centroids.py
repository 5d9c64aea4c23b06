"""K-means over a VA-file: exact rounds that read compressed vectors first.

Vectors are whole numbers per component and stored in blocks in a shared folder, each
block twice: in full, and as one few-bit cell per component whose edges are the block's own
quantiles. Per round and block, lookup tables turn cells into an interval of each centroid's
distance. Only vectors whose nearest interval overlaps another are fetched in full and
compared exactly; so are those that change cluster, to move them between the clusters' sums.
The result equals that of comparing every vector in full.

All distances to one vector share the vector's own squared length, which no centroid
changes. The intervals leave it out, which makes them far narrower.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm.sorted_arrays import open_array, write_array
from gridiron.plans.storage import read_table, write_table

#: Vectors in a block, the unit of storage.
BLOCK = 1 << 16
#: Larger components would make squared distances overflow a long.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Clusters:
    """``centroids``: one row each. ``rows``: a key, ``cluster`` and squared ``distance`` per vector."""

    centroids: np.ndarray
    rows: DataFrame


def usable(vectors: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """Rows whose vector has ``size`` components, none null, non-finite or too large to square."""
    bounded = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return vectors.where((F.size(vector) == size) & bounded)


def _whole_numbers(column: pa.Array, size: int, scale: int) -> np.ndarray:
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(-1, size).astype(np.int64)


def _exact(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    best, nearest = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int64)
    for c, centroid in enumerate(centroids):
        distance = ((vectors - centroid) ** 2).sum(axis=1)
        closer = distance < best
        best[closer], nearest[closer] = distance[closer], c
    return nearest, best


def _cells(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each component's cell, and per dimension the edges of the cells (inclusive at both ends)."""
    edges = np.quantile(vectors, np.linspace(0, 1, (1 << bits) + 1), axis=0, method="lower").T
    cells = np.empty(vectors.shape, np.uint8)
    for d, own in enumerate(edges):
        cells[:, d] = np.searchsorted(own[1:-1], vectors[:, d], side="left")
    return cells, np.ascontiguousarray(edges)


def _nearest(cells: np.ndarray, edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Nearest centroid by cells alone; -1 where the intervals of several overlap."""
    origin = centroids.sum(axis=0) // len(centroids)
    shift, low, high = centroids - origin, edges[:, :-1] - origin[:, None], edges[:, 1:] - origin[:, None]
    # Per dimension, cell and centroid c: c * c - 2 * x * c for x at both edges of the cell.
    ends = [(shift.T[:, None, :] ** 2) - 2 * x[:, :, None] * shift.T[:, None, :] for x in (low, high)]
    table = np.concatenate((np.minimum(*ends), np.maximum(*ends)), axis=2)
    out, k = np.empty(len(cells), np.int64), len(centroids)
    step = max(256, (1 << 17) // k)
    for start in range(0, len(cells), step):
        block = cells[start : start + step]
        bounds = np.zeros((len(block), 2 * k), np.int64)
        for d, own in enumerate(table):
            bounds += own[block[:, d]]
        least, most = bounds[:, :k], bounds[:, k:]
        best = most.argmin(axis=1)
        sure = (least <= most[np.arange(len(block)), best, None]).sum(axis=1) == 1
        out[start : start + step] = np.where(sure, best, -1)
    return out


def _store(vectors: DataFrame, folder: str, size: int, scale: int, bits: int) -> DataFrame:
    """Write the blocks; return one row per block. A repeated task's own blocks are new ones,
    and only those of the finished task are listed."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, last = [], 0, False
        while not last:
            batch = next(batches, None)
            last = batch is None
            if not last:
                held.append(_whole_numbers(batch.column("vector"), size, scale).astype(np.int32))
                n += len(held[-1])
            if n and (last or n >= BLOCK):
                block, values = uuid.uuid4().hex, np.concatenate(held)
                cells, edges = _cells(values, bits)
                for kind, array in (("vectors", values), ("cells", cells), ("edges", edges)):
                    write_array(f"{folder}/blocks/{block}.{kind}", array)
                yield pa.RecordBatch.from_pydict({"block": [block], "n": [n]})
                held, n = [], 0

    write_table(vectors.select("vector").mapInArrow(store, "block string, n long"), f"{folder}/list")
    listed = read_table(vectors.sparkSession, f"{folder}/list")
    return listed.repartition(max(1, min(listed.count(), 4 * vectors.sparkSession.sparkContext.defaultParallelism)))


def cluster(
    vectors: DataFrame,
    folder: str,
    order: Column,
    k: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    bits: int = 8,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Clusters:
    """Lloyd's k-means on ``floor(scale * component)``, in whole numbers throughout.

    The first centroids are the ``k`` vectors that come first by ``order``. Each round assigns
    every vector to its nearest centroid (squared Euclidean distance; ties: smaller number) and
    moves each centroid to the rounded-down mean of its vectors; one without vectors stays.
    Vectors are then assigned once more. Rows that :func:`usable` leaves out take no part;
    repeated rows count each time. With fewer than ``k`` vectors there are as many centroids,
    and none for an empty table. ``folder``: a new folder that all workers can read and write.
    """
    kept = usable(vectors, vector, size, scale).select(F.col(key).alias("key"), F.col(vector).alias("vector"), order.alias("order"))
    first = kept.orderBy(F.col("order").asc_nulls_last(), "vector").limit(k).select("vector").toArrow().column("vector")
    centroids = _whole_numbers(first.combine_chunks(), size, scale)
    blocks = _store(kept, folder, size, scale, bits) if len(centroids) else None
    sums, counts = np.zeros((len(centroids), size), object), np.zeros(len(centroids), object)
    for turn in range(rounds if len(centroids) else 0):

        def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Assign each block's vectors; return what the clusters' sums and counts change by."""
            change = np.zeros((len(centroids), size + 1), np.int64)
            for block in (b for frame in frames for b in frame["block"]):
                stored = lambda kind: open_array(f"{folder}/blocks/{block}.{kind}")
                full = stored("vectors")
                now = _nearest(stored("cells"), stored("edges"), centroids)
                unsure = np.flatnonzero(now < 0)
                now[unsure] = _exact(full[unsure].astype(np.int64), centroids)[0]
                before = open_array(f"{folder}/{turn - 1}/{block}") if turn else np.full(len(now), -1)
                moved = np.flatnonzero(now != before)
                values = full[moved].astype(np.int64)
                for c in range(len(centroids)):
                    to, away = now[moved] == c, before[moved] == c
                    change[c, :-1] += values[to].sum(axis=0) - values[away].sum(axis=0)
                    change[c, -1] += to.sum() - away.sum()
                write_array(f"{folder}/{turn}/{block}", now.astype(np.int32))
            c, d = np.nonzero(change)
            yield pd.DataFrame({"cluster": c, "dimension": d, "change": change[c, d]})

        changes = blocks.mapInPandas(assign, "cluster long, dimension long, change long")
        summed = changes.groupBy("cluster", "dimension").agg(F.sum(F.col("change").cast("decimal(38,0)")).alias("change")).collect()
        if not summed:  # no vector moved, so no centroid will
            break
        for row in summed:  # at most one per component of a centroid
            if row["dimension"] < size:
                sums[row["cluster"], row["dimension"]] += int(row["change"])
            else:
                counts[row["cluster"]] += int(row["change"])
        filled = counts > 0
        centroids = centroids.copy()
        centroids[filled] = (sums[filled] // counts[filled, None]).astype(np.int64)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _exact(_whole_numbers(batch.column("vector"), size, scale), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, found)], names=[key, "cluster", "distance"])

    kind = kept.schema["key"].dataType.simpleString()
    write_table(kept.select("key", "vector").mapInArrow(nearest, f"`{key}` {kind}, cluster long, distance long"), f"{folder}/rows")
    return Clusters(centroids, read_table(vectors.sparkSession, f"{folder}/rows"))
