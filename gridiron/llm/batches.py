"""Passing documents through Arrow batches: a key column of any type beside a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Batches cut into rows with about ``PIECE_BYTES`` of text, with the texts as bytes."""
    for batch in batches:
        texts = batch.column("text")
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 64
        block = np.cumsum(sizes) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()


def map_texts(
    docs: DataFrame,
    key: str,
    text: str,
    columns: str,
    run: Callable[..., list],
    many: bool = False,
    **more: Column,
) -> DataFrame:
    """Each row's key with the ``columns`` (a schema text) that ``run`` makes of its text.

    ``run`` gets the texts of some rows and, if ``more`` columns are given, those columns'
    values, and returns one array or list per output column. With ``many``, a text may make
    any number of rows, and ``run`` first returns the index of the text each row comes from.
    The key passes unread, so it may be a struct of all the row's columns.
    """
    made = StructType.fromDDL(columns)
    schema = StructType([docs.schema[key], *made.fields])
    names = list(more)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            values = run(texts, *(batch.column(name) for name in names))
            keys = batch.column("key")
            if many:
                keys, values = keys.take(_array(values[0])), values[1:]
            yield pa.RecordBatch.from_arrays([keys, *map(_array, values)], names=schema.names)

    chosen = docs.select(F.col(key).alias("key"), *(c.alias(n) for n, c in more.items()), F.col(text).cast("binary").alias("text"))
    return chosen.mapInArrow(mapped, schema)


def _array(values: list | np.ndarray | pa.Array) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
