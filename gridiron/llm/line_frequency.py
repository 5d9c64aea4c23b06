"""Removing lines that many documents of a host share, such as menus and notices.

Lines are normalised and hashed; the different documents that hold each line are counted
per host. Lines that a large enough share or number of them hold are removed, and a document
that loses most of its words or has too few left is rejected. Documents with the same text
count once, so copies alone do not make a line common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.batches import map_texts, pieces
from gridiron.llm.hashing import combine, hash_words, sequence_hashes
from gridiron.llm.sorted_arrays import find, shard_of, write_array

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def _line_keys(text: bytes | None, host: str | None) -> list[int]:
    """Hash of each line with a word, within its host: lower case, single spaces, digits as one."""
    seed = xxhash.xxh64_intdigest((host or "").encode(), int(host is None))
    same = (text or b"").lower().translate(_ONE_DIGIT).split(b"\n")
    return [xxhash.xxh64_intdigest(b" ".join(words), seed) for line in same if (words := line.split())]


#: Lines of a large host are compared with its size in so many groups, so that none holds them all.
HOST_PARTS = 32
_ONE_DIGIT = bytes.maketrans(b"123456789", b"000000000")


def store_common_lines(
    docs: DataFrame,
    folder: str,
    text: str,
    host: str,
    max_documents: int,
    max_share: float,
    always_common: int,
    shard_bytes: int = 1 << 30,
) -> int:
    """Store the hashes of common lines in a new folder; return the number of shards."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches):
            rows = []
            for t, h in zip(texts, batch.column("host").to_pylist()):
                own = xxhash.xxh64_intdigest(h.encode()) if h is not None else 0
                document = xxhash.xxh64_intdigest(t or b"")
                rows += [(own, key, document) for key in {0, *_line_keys(t, h)}]  # key 0 counts the host's documents
            values = np.array(rows, np.uint64).reshape(-1, 3).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values[:, i]) for i in range(3)], names=["host", "line", "document"])

    rows = docs.select(F.col(host).cast("string").alias("host"), F.col(text).cast("binary").alias("text"))
    shards = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes
    held = rows.mapInArrow(lines, "host long, line long, document long").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    # A host's own count is its row with line 0. In smaller hosts, max_documents is already more than max_share.
    large = held.where((F.col("line") == 0) & (F.col("n") * max_share > max_documents))
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part")
    sizes = large.select("host", F.col("n").alias("documents"), parts)
    over = held.where((F.col("line") != 0) & (F.col("n") > max_documents)).withColumn("part", F.pmod("line", F.lit(HOST_PARTS)).cast("int"))
    share = F.coalesce(F.col("n") > max_share * F.col("documents"), F.lit(True))
    common = over.join(sizes, ["host", "part"], "left").where(share | (F.col("n") > always_common)).select("line")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield frame.assign(shard=shard_of(frame["line"].to_numpy().view(np.uint64), shards))

    def store(group: pd.DataFrame) -> pd.DataFrame:
        write_array(f"{folder}/{group['shard'].iloc[0]}.keys", np.unique(group["line"].to_numpy().view(np.uint64)))
        return group[["shard"]].head(1)

    stored = common.mapInPandas(deal, "line long, shard long").groupBy("shard").applyInPandas(store, "shard long").collect()
    for shard in {*range(shards)} - {r.shard for r in stored}:
        write_array(f"{folder}/{shard}.keys", np.empty(0, np.uint64))
    return shards


def _repeated_words(texts: list[bytes | None], length: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and of those in a window of words found again in the text."""
    words, bounds = hash_words(texts)
    sizes = np.diff(bounds)
    windows = sequence_hashes(words, length)
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = np.flatnonzero(owner[: len(windows)] == owner[length - 1 :]) if len(windows) else np.empty(0, np.int64)
    _, back, counts = np.unique(combine(windows[inside], owner[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    starts = inside[counts[back] > 1]
    covered = np.zeros(len(words), bool)
    for step in range(length):
        covered[starts + step] = True
    return sizes, np.bincount(owner[covered], minlength=len(texts))


def filter_common_lines(
    docs: DataFrame,
    folder: str,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_documents: int = 4,
    max_share: float = 0.02,
    always_common: int = 10_000,
    least_left: float = 0.5,
    least_words: int = 50,
) -> DataFrame:
    """One row per row of ``docs``: its key, counts over its whole text, and the verdict.

    - ``n_words``, ``word_chars``: words between ASCII white space, and their characters;
    - ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines equal to an earlier one;
    - ``n_repeat_words``: words in windows of three that occur again in the text;
    - ``base_failed``: under ``least_words`` words, or over half of them repeated;
    - ``n_common_words`` and ``clean_text``: words in common lines, and the text without those;
    - ``kept``: not ``base_failed``, and at least ``least_left`` of the words and ``least_words`` are left.

    A line is common if more than ``max_share`` of its host's documents hold it, and more than
    ``max_documents``, since a few may share a line by chance. In a very large host, more than
    ``always_common`` documents are enough, whatever their share.

    A null text is empty. Rows with a null host form one host. ``folder``: a new folder that
    all workers can read and write.
    """
    shards = store_common_lines(docs, folder, text, host, max_documents, max_share, always_common)

    def run(texts: list[bytes | None], hosts: pa.Array) -> list:
        n_words, repeated = _repeated_words(texts)
        keys = [_line_keys(t, h) for t, h in zip(texts, hosts.to_pylist())]
        kinds, back = np.unique(np.array([k for own in keys for k in own], np.uint64), return_inverse=True)
        common = iter((find(folder, kinds, shard_of(kinds, shards)) >= 0)[back].tolist())
        chars, symbols, again, lost, clean = [], [], [], [], []
        for t in texts:
            t = t or b""
            chars.append(len(t.translate(None, WHITE_SPACE).decode()))
            symbols.append(len(t) - len(t.translate(None, SYMBOLS)))
            lines = t.split(b"\n")
            filled = [bool(line.strip()) for line in lines]
            again.append(sum(filled) - len({line for line, f in zip(lines, filled) if f}))
            drop = [f and next(common) for f in filled]
            lost.append(sum(len(line.split()) for line, d in zip(lines, drop) if d))
            clean.append(b"\n".join([line for line, d in zip(lines, drop) if not d]) if any(drop) else t)
        failed = (n_words < least_words) | (100 * repeated > 50 * n_words)
        kept = ~failed & (n_words - np.array(lost) >= np.maximum(least_left * n_words, least_words))
        return [n_words, chars, symbols, again, repeated, failed, lost, pa.array(clean, pa.binary()).cast(pa.string()), kept]

    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, n_common_words long, clean_text string, kept boolean"
    )
    return map_texts(docs, key, text, columns, run, host=F.col(host).cast("string"))
