"""Surrogate keys and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridiron.functions._col import as_col

# Text hashed in place of a NULL key part, unless NULLs are hashed as empty text.
NULL_KEY_PART = "_surrogate_key_null_"


def surrogate_key(parts: Sequence, null_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``.

    A NULL part is hashed as ``_surrogate_key_null_`` (or ``''`` when
    ``null_as_empty``), so a key is never NULL.
    """
    filler = F.lit("" if null_as_empty else NULL_KEY_PART)
    texts = [F.coalesce(as_col(p).cast("string"), filler) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def row_fingerprint(columns: Sequence[str]) -> Column:
    """A 128-bit fingerprint of whole rows, as a struct of two 64-bit hashes.

    Rows with equal values get equal fingerprints. Each column is hashed together
    with its NULL indicator, so ``(NULL, 'x')`` and ``('x', NULL)`` differ (Spark's
    hash skips NULL inputs). Grouping on the fingerprint instead of on every column
    lets whole-row deduplication shuffle 16 bytes per row instead of the full row.
    """
    inputs: list[Column] = []
    for name in columns:
        inputs.append(F.col(name).isNull())
        inputs.append(F.col(name))
    return F.struct(
        F.xxhash64(*inputs).alias("h1"),
        F.xxhash64(F.lit("gridiron-row"), *inputs).alias("h2"),
    )
