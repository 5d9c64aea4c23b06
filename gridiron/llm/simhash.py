"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

Every pair of different fingerprints within the radius is found exactly. Fingerprints are
dealt into tiles by the population counts of their four quarters. Two tiles are compared,
with exclusive-or and bit counts over whole arrays, only if those counts differ by the
radius at most in sum, since each differing bit changes one of them by one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.batches import map_texts
from gridiron.llm.components import connected_components
from gridiron.plans.storage import read_table, write_table

TILE = 2048


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row per row of ``docs``: its key and ``bits``, the 64-bit SimHash as a signed long.

    Words are cut at ASCII white space after lower-casing A to Z. A bit is set if it is set
    in over half the XXH64 hashes (seed 42) of the shingles, repeats included. A text with
    fewer words is one shingle; a null text or one without words has fingerprint 0.
    """

    def bits(text: bytes | None) -> int:
        words = (text or b"").lower().split()
        if not words:
            return 0
        n = min(shingle, len(words))
        parts = map(b" ".join, zip(*(words[i:] for i in range(n))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in parts), np.uint64, len(words) - n + 1)
        counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), 1 << 16):
            block = hashes[start : start + (1 << 16)]
            counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        return np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0]

    return map_texts(docs, key, text, "bits long", lambda texts: [np.fromiter(map(bits, texts), np.int64, len(texts))])


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest item linked with each of ``n`` items, over any number of links."""
    roots = np.arange(n)
    while True:
        low = roots.copy()
        np.minimum.at(low, left, roots[right])
        np.minimum.at(low, right, roots[left])
        low = low[low]
        if (low == roots).all():
            return roots
        roots = low


def _compare(tiles: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links that join all fingerprints of two tiles that are joined by pairs within the radius."""
    for frame in tiles:
        found = []
        for a, b in zip(frame["here"], frame["there"]):
            a, b = np.asarray(a).view(np.uint64), np.asarray(b).view(np.uint64)
            left, right = [], []
            for start in range(0, len(a), 256):
                near = np.bitwise_count(a[start : start + 256, None] ^ b[None, :]) <= radius
                i, j = np.nonzero(near)
                left.append(i + start)
                right.append(j)
            left, right = np.concatenate(left), np.concatenate(right)
            if len(left):
                both, at = np.unique(np.concatenate((a[left], b[right])), return_inverse=True)
                found.append(np.stack((both, both[_roots(len(both), at[: len(left)], at[len(left) :])])).view(np.int64))
        pairs = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        pairs = pairs[:, pairs[0] != pairs[1]]
        yield pd.DataFrame({"node": pairs[0], "root": pairs[1]})


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links between the different values of column ``bits`` that join all those within ``radius`` bits."""
    quarter = lambda i: F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(F.lit(0xFFFF)))
    cell = sum((quarter(i).cast("long") * 64**i for i in range(4)), F.lit(0))
    placed = distinct.select("bits", cell.alias("cell"))
    # At most 17 ** 4 cells, whatever the number of texts.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))
    tiles = (
        placed.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("bits"), "parts").alias("part"))
        .agg(F.collect_list("bits").alias("values"))
    )
    steps = [d for d in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d >= (0,) * 4]
    near = F.array(*(F.lit(sum(x * 64 ** (3 - i) for i, x in enumerate(d))) for d in steps))
    here = tiles.select(F.col("cell").alias("own"), F.col("part").alias("first"), F.col("values").alias("here"), F.explode(near).alias("step"))
    there = tiles.select("cell", "part", F.col("values").alias("there"))
    pairs = here.join(there, (F.col("own") + F.col("step") == F.col("cell")) & ((F.col("step") != 0) | (F.col("first") <= F.col("part"))))
    return pairs.select("here", "there").mapInPandas(lambda x: _compare(x, radius), "node long, root long")


def near_duplicates(
    docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """One row per row of ``docs``: its key, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts link if their fingerprints differ in ``radius`` bits at most; ``component_id`` is
    the smallest key reachable over links, the row's own included. Rows without a key take
    part and never name a component. ``folder``: a new folder in shared storage.
    """
    spark = docs.sparkSession
    write_table(fingerprints(docs, key, text, shingle), f"{folder}/fingerprints")
    prints = read_table(spark, f"{folder}/fingerprints")
    write_table(prints.groupBy("bits").agg(F.min(key).alias("first")), f"{folder}/classes")
    classes = read_table(spark, f"{folder}/classes")
    roots = connected_components(near_links(classes, radius), f"{folder}/links")
    joined = classes.join(roots, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    lowest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = joined.join(lowest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
