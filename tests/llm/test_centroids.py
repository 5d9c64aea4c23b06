"""K-means over compressed vectors against a plain version, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from gridiron.llm import centroids, jobs
from gridiron.plans.storage import new_workspace

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance double"


def _plain(rows: list[tuple[int, list[float]]]) -> dict[int, tuple]:
    """The job's columns per vec_id, with Python's whole numbers."""
    kept = {
        i: [math.floor(1024 * float(np.float32(x))) for x in v]
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    }
    first = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    middle = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))

    for _ in range(10):
        groups: dict[int, list] = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, own in groups.items():
            middle[n] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: nearest(v) for i, v in kept.items()}
    total = lambda n=None: sum(d for d, c in found.values() if n in (None, c))
    digest = lambda c: hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest()
    return {i: (c, d, total(c), total(), digest(c)) for i, (d, c) in found.items()}


def _job(spark, rows) -> dict[int, tuple]:
    folder = new_workspace(spark, "test")
    table = spark.createDataFrame([(*r, "clash", 0.5) for r in rows], SCHEMA)
    table.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    found = jobs.embedding_clusters(spark, folder)
    assert dict(found.dtypes) == {
        "vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint",
        "inertia": "bigint", "centroid_sha256": "string",
    }
    return {r.vec_id: tuple(r)[1:] for r in found.collect()}


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((400, 64)) * 0.1 + rng.integers(0, 3, (400, 1)) * 0.05
    vectors[:130] = vectors[0]  # a third of all vectors are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    whole = [0.5] * 63
    rows += [(1000, None), (1001, []), (1002, whole), (1003, [*whole, None]), (1004, [*whole, math.nan]), (1005, [*whole, math.inf])]
    rows += [(1006, [*whole, 0.5, 0.5]), (1007, [-3.0] * 64), (1008, [0.0] * 64)]
    want = _plain(rows)
    assert len(want) == 402
    assert _job(spark, rows) == want


@pytest.mark.parametrize("n", [0, 3])
def test_fewer_vectors_than_centroids(spark, n):
    rows = [(i, [float(i)] * 64) for i in range(n)] + [(99, [1.0])]
    found = _job(spark, rows)
    assert found == _plain(rows)
    assert {v[1] for v in found.values()} <= {0}


def test_cells_never_name_a_wrong_centroid():
    rng = np.random.default_rng(1)
    vectors = np.concatenate((rng.integers(-500, 500, (3000, 8)), np.zeros((1000, 8), np.int64)))
    for k in (1, 5):
        middle = vectors[rng.integers(0, 3000, k)]
        for bits in (1, 4, 8):
            found = centroids._nearest(*centroids._cells(vectors, bits), middle)
            sure = found >= 0
            assert (found[sure] == centroids._exact(vectors, middle)[0][sure]).all()
            assert sure.mean() > 0.7 or bits < 8


def test_repeated_and_unnamed_vectors_count_each_time(spark):
    rows = [(1, [0.0, 0.0])] * 3 + [(None, [0.25, 0.0]), (2, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = centroids.cluster(table, new_workspace(spark, "test"), table.vec_id, k=2, rounds=3, size=2, scale=4)
    # Both first centroids are the repeated vector. The first takes all that is equally near and
    # moves to (7, 7); the second then takes what lies near zero.
    assert found.centroids.tolist() == [[36, 36], [0, 0]]
    assert sorted(map(tuple, found.rows.collect()), key=str) == [(1, 1, 0)] * 3 + [(2, 0, 0), (None, 1, 1)]
