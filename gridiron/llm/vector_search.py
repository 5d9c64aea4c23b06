"""Approximate nearest neighbours with a forest of sorted hash strings.

Each tree gives every vector a string of 64 bits, one per random hyperplane placed so that it
halves the vectors, and keeps the strings as a sorted array. A query descends in every tree to
the longest prefix it shares with any vector, and then ascends in all trees at once, one bit
at a time, until the vectors under the shared prefixes are enough. Those are compared exactly.

Equal vectors are indexed once, with as many of their smallest ids as a result can hold. The
arrays lie in the shared folder and are mapped into memory by the searching tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.llm.sorted_arrays import BLOB, blobs, open_array, read_blobs, shard_of, write_array
from gridiron.plans.storage import read_table, write_table

BITS = 64
SAMPLE_ROWS = 5000


@dataclass(frozen=True)
class Forest:
    """A stored index; ``halves`` is the middle of the sample's projections on each hyperplane."""

    folder: str
    trees: int
    shards: int
    dimensions: int
    vectors: int
    neighbours: int
    halves: np.ndarray

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One hash string per vector and tree."""
        above = vectors.astype(np.float32) @ _planes(self.dimensions, self.trees) > self.halves
        return np.packbits(above.reshape(len(vectors), self.trees, BITS), axis=2).view(">u8")[..., 0].astype(np.uint64)


@lru_cache(maxsize=2)
def _planes(dimensions: int, trees: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).standard_normal((dimensions, trees * BITS), np.float32)


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows ``id``, ``vector`` that have a key and a vector with finite numbers, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).dropna()
    return rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def build_forest(table: DataFrame, folder: str, key: str = "vec_id", vector: str = "embedding", trees: int = 32, neighbours: int = 10) -> Forest:
    """Index every usable vector of ``table`` in a new folder that all workers can read and write.

    The hyperplanes are placed by a sample of at most ``SAMPLE_ROWS`` vectors. All vectors must
    have the sample's most common length; others take no part. An index answers searches for
    up to ``neighbours`` neighbours.
    """
    rows = usable_vectors(table, key, vector)
    sample = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()]
    lengths = np.bincount([len(v) for v in sample]) if sample else np.zeros(1, int)
    dimensions = int(lengths.argmax())
    if not sample:
        return Forest(folder, trees, 1, 0, 0, neighbours, np.zeros(0, np.float32))
    fitting = np.array([v for v in sample if len(v) == dimensions], np.float32)
    halves = np.median(fitting @ _planes(dimensions, trees), axis=0)

    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = rows.where(F.size("vector") == dimensions).withColumn("place", first).where(F.col("place") <= neighbours + 1)
    write_table(members.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), f"{folder}/distinct")
    distinct = read_table(table.sparkSession, f"{folder}/distinct")
    count = distinct.count()
    shards = 1 + count // 1_000_000
    forest = Forest(folder, trees, shards, dimensions, count, neighbours, halves)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for i, frame in enumerate(batches):
            block = TaskContext.get().partitionId() << 12 | i
            vectors = np.array(frame["vector"].tolist(), np.float64)
            ids = np.full((len(frame), neighbours + 1), -1, np.int64)
            for row, own in zip(ids, frame["ids"]):
                row[: len(own)] = own
            write_array(f"{folder}/vectors/{block}", vectors)
            write_array(f"{folder}/ids/{block}", ids)
            strings = forest.strings(vectors)
            places = (np.uint64(block) << np.uint64(32)) + np.arange(len(frame), dtype=np.uint64)
            for tree in range(trees):
                keys = strings[:, tree]
                yield blobs(tree * shards + shard_of(keys, shards), keys, places.view(np.int64)).to_pandas()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        keys, places = read_blobs(group["keys"]), read_blobs(group["counts"], np.int64)
        order = np.lexsort((places, keys))
        shard = int(group["shard"].iloc[0])
        write_array(f"{folder}/trees/{shard}.keys", keys[order])
        write_array(f"{folder}/trees/{shard}.places", places[order])
        return pd.DataFrame({"shard": [shard]})

    stored = distinct.mapInPandas(store, BLOB).groupBy("shard").applyInPandas(merge, "shard long").collect()
    for shard in {*range(trees * shards)} - {r.shard for r in stored}:
        write_array(f"{folder}/trees/{shard}.keys", np.empty(0, np.uint64))
        write_array(f"{folder}/trees/{shard}.places", np.empty(0, np.int64))
    return forest


class _Tree:
    """Sorted strings of one tree over its shards."""

    def __init__(self, forest: Forest, tree: int):
        paths = [f"{forest.folder}/trees/{tree * forest.shards + s}" for s in range(forest.shards)]
        self.keys = [open_array(f"{p}.keys") for p in paths]
        self.places = [open_array(f"{p}.places") for p in paths]

    def _cut(self, shard: int, low: np.uint64, high: np.uint64) -> tuple[int, int]:
        keys = self.keys[shard]
        return int(np.searchsorted(keys, low)), int(np.searchsorted(keys, high, side="right"))

    def under(self, string: int, bits: int) -> list[tuple[int, int, int]]:
        """Shard, start and end of the strings that share the first ``bits`` bits."""
        rest = (1 << (BITS - bits)) - 1
        ends = np.array([string & ~rest, string | rest], np.uint64)
        first, last = shard_of(ends, len(self.keys))
        return [(s, *self._cut(s, *ends)) for s in range(first, last + 1)]

    def longest_prefix(self, string: int) -> int:
        """Bits shared with the closest string: a neighbour in sorted order."""
        low, high = 0, BITS
        while low < high:
            middle = (low + high + 1) // 2
            if any(end > start for _, start, end in self.under(string, middle)):
                low = middle
            else:
                high = middle - 1
        return low


def _candidates(trees: list[_Tree], strings: list[int], wanted: int) -> np.ndarray:
    """Places of the vectors met when all trees ascend together until ``wanted`` are found."""
    bits = max(tree.longest_prefix(s) for tree, s in zip(trees, strings))
    while True:
        ranges = [tree.under(s, bits) for tree, s in zip(trees, strings)]
        if not bits or sum(end - start for own in ranges for _, start, end in own) >= wanted:
            return np.unique(np.concatenate([t.places[s][a:b] for t, own in zip(trees, ranges) for s, a, b in own]))
        bits -= 1


def search(
    queries: DataFrame,
    forest: Forest,
    key: str = "vec_id",
    vector: str = "embedding",
    least_candidates: int = 2000,
    candidate_share: float = 0.7,
) -> DataFrame:
    """Nearest vectors found for each usable row of ``queries``, never the row's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance;
    equal distances go to the smaller id. The trees ascend until they hold
    ``least_candidates`` entries and ``candidate_share`` of the number of vectors, an entry
    counting once per tree. Vectors without any cluster structure need the large default
    share for nine in ten true neighbours; clustered ones do with far less.
    """

    def nearest(query: np.ndarray, own: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances, ids = np.empty(0), np.empty(0, np.int64)
        blocks = places >> 32
        for rows in np.split(places, np.flatnonzero(np.diff(blocks)) + 1):
            block, at = int(rows[0]) >> 32, rows & 0xFFFFFFFF
            found = np.sqrt(((open_array(f"{forest.folder}/vectors/{block}")[at] - query) ** 2).sum(axis=1))
            near = at[found <= np.partition(found, min(forest.neighbours, len(found) - 1))[min(forest.neighbours, len(found) - 1)]]
            own_ids = open_array(f"{forest.folder}/ids/{block}")[near]
            far = np.repeat(found[np.searchsorted(at, near)], own_ids.shape[1])
            use = (own_ids.ravel() >= 0) & (own_ids.ravel() != own)
            distances, ids = np.append(distances, far[use]), np.append(ids, own_ids.ravel()[use])
            best = np.lexsort((ids, distances))[: forest.neighbours]
            distances, ids = distances[best], ids[best]
        return distances, ids

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = [_Tree(forest, t) for t in range(forest.trees)]
        wanted = max(least_candidates, candidate_share * forest.vectors)
        for frame in batches:
            out = []
            vectors = np.array(frame["vector"].tolist(), np.float64).reshape(len(frame), -1)
            for own, query, strings in zip(frame["id"], vectors, forest.strings(vectors).tolist()):
                distances, ids = nearest(query, own, _candidates(trees, strings, wanted))
                out.append(pd.DataFrame({"query_id": own, "rank": np.arange(1, len(ids) + 1), "vec_id": ids, "score": distances}))
            if out:
                yield pd.concat(out)

    rows = usable_vectors(queries, key, vector).where((F.size("vector") == forest.dimensions) & F.lit(forest.vectors > 0))
    return rows.mapInPandas(run, "query_id long, rank int, vec_id long, score double")
