"""Sorted arrays of 64-bit keys in a shared folder, memory-mapped by the workers.

A table of keys too large to broadcast is written by Spark tasks as one sorted array
per shard and opened read-only by every later task, which touches only the pages its
lookups need. A file is written under a temporary name and then moved, so a repeated
or speculative task leaves the same complete file.
"""

from __future__ import annotations

import io
import re
import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

#: Schema of keys and counts on their way to the task that merges a shard.
BLOB = "shard long, keys binary, counts binary"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^(file:)?/+", "/", path)
    return fs.FileSystem.from_uri(path)


def write_array(path: str, values: np.ndarray) -> None:
    """Store an array as one file of the shared folder."""
    store, name = _file_system(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    unfinished = f"{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        head = io.BytesIO()
        np.lib.format.write_array_header_1_0(head, np.lib.format.header_data_from_array_1_0(values))
        out.write(head.getvalue())
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if values.size else b"")
    store.move(unfinished, name)


@lru_cache(maxsize=4096)
def open_array(path: str) -> np.ndarray:
    """A stored array, memory-mapped; one in an object store is first copied to an unnamed local file."""
    store, name = _file_system(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(name, mmap_mode="r")
    with store.open_input_stream(name) as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.seek(0)
        np.lib.format.read_magic(copy)
        shape, _, dtype = np.lib.format.read_array_header_1_0(copy)
        return np.memmap(copy, dtype, "r", copy.tell(), shape) if np.prod(shape) else np.empty(shape, dtype)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each key: equal slices of the 64-bit range, so shard order is key order."""
    return (((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def find(folder: str, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
    """Position of each key in its shard's array ``<shard>.keys``, or -1.

    ``keys`` should be sorted within a shard: neighbouring lookups then share pages.
    """
    found = np.full(len(keys), -1, np.int64)
    order = np.argsort(shards, kind="stable")
    cuts = np.flatnonzero(np.diff(shards[order])) + 1
    for rows in np.split(order, cuts) if len(keys) else []:
        stored = open_array(f"{folder}/{shards[rows[0]]}.keys")
        if len(stored):
            at = np.minimum(np.searchsorted(stored, keys[rows]), len(stored) - 1)
            found[rows] = np.where(stored[at] == keys[rows], at, -1)
    return found


def blobs(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per shard, with its keys and counts as bytes."""
    order = np.argsort(shards, kind="stable")
    rows = np.split(order, np.flatnonzero(np.diff(shards[order])) + 1) if len(keys) else []
    return pa.RecordBatch.from_arrays(
        [
            pa.array([int(shards[r[0]]) for r in rows], pa.int64()),
            pa.array([keys[r].tobytes() for r in rows], pa.binary()),
            pa.array([counts[r].astype(np.int64).tobytes() for r in rows], pa.binary()),
        ],
        names=["shard", "keys", "counts"],
    )


def read_blobs(column: pd.Series, dtype: type = np.uint64) -> np.ndarray:
    return np.concatenate([np.frombuffer(b, dtype) for b in column])


class Tally:
    """Distinct keys with summed counts, gathered batch by batch in bounded memory."""

    def __init__(self, limit: int = 2_000_000):
        self.limit, self.parts, self.size = limit, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> bool:
        """Take in keys; True once more than ``limit`` distinct keys are held."""
        self.parts.append(totals(keys, counts))
        self.size += len(self.parts[-1][0])
        if self.size > 2 * self.limit:
            self.parts = [self.merged()]
            self.size = len(self.parts[0][0])
            return self.size > self.limit
        return False

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys and their counts."""
        if not self.parts:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        return totals(*(np.concatenate(x) for x in zip(*self.parts)))

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The merged content; the tally is empty afterwards."""
        out = self.merged()
        self.parts, self.size = [], 0
        return out


def totals(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, with how often each occurs or the sum of its counts."""
    if counts is None:
        keys, counts = np.unique(keys, return_counts=True)
        return keys, counts.astype(np.int64)
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)
