"""Byte-level BPE in time linear in a word's length.

The merges of BPE need not be replayed: a sequence of tokens is the BPE encoding of its bytes
exactly if every two neighbours are, as a pair, the encoding of their joined bytes. An
Aho-Corasick automaton over the vocabulary finds the longest token at every place of a word;
the encoder takes the longest that fits its left neighbour and backtracks from dead ends,
each place being given up at most once. Which neighbours fit is remembered.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.batches import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_ITEMS = 400_000


class ByteEncoder:
    """Encodes words by a vocabulary of byte strings with ranks; merges go by lowest rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.words: dict[str, bytes] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        reachable = {token: rank for token, rank in ranks.items() if self.merge(token) == [rank]}
        for token, rank in reachable.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        # The next shorter token that begins a token, to try when the longer one leads nowhere.
        self.shorter = {
            rank: next((reachable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in reachable), None)
            for token, rank in reachable.items()
        }

    def merge(self, data: bytes) -> list[int]:
        """Encoding by repeated merges, for the few bytes of one or two tokens."""
        rank_of, none = self.ranks.get, len(self.ranks) + 1
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank_of(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank_of(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank_of(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def fit(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are what their bytes encode to."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > MEMO_ITEMS:
                self.fits.clear()
            known = self.fits[left, right] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def encode_word(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        longest = [0] * len(data)
        for end, (n, rank) in self.automaton.iter(data.decode("latin-1")):
            longest[end - n + 1] = rank  # ends ascend, so the longest stays
        sizes, shorter, fits = self.sizes, self.shorter, self.fits
        found: list[int] = []
        dead = bytearray(len(data) + 1)
        at, token = 0, longest[0]
        while at < len(data):
            end = at + sizes[token]
            if not dead[end] and (not found or fits.get((found[-1], token)) or self.fit(found[-1], token)):
                found.append(token)
                at, token = end, longest[end] if end < len(data) else 0
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                dead[at] = 1
                token = found.pop()
                at -= sizes[token]
        return found

    def encode_split(self, text: str) -> bytes:
        """Ids of a text, each match of the split pattern on its own."""
        return array("I", [i for piece in _split(text) for i in self.encode_word(piece.encode())]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, little-endian and 4 bytes each.

        The split pattern always cuts before a single space or line break between other
        characters, so the parts between those are encoded once and remembered. A text
        with other white space beside a space or line break is encoded as a whole.
        """
        first, *parts = text.replace("\n", " \n").split(" ")
        words = self.words
        for part in set(parts).difference(words):
            whole = part if part[:1] == "\n" else f" {part}"
            if len(whole) < 2 or whole[1].isspace() or whole[-1].isspace():
                return self.encode_split(text)
            words[part] = self.encode_split(whole)
        if not first or first[-1].isspace():
            return self.encode_split(text)
        ids = self.encode_split(first) + b"".join(map(words.__getitem__, parts))
        if len(words) > MEMO_ITEMS:
            words.clear()
        return ids


_split = regex.compile(SPLIT_PATTERN).findall


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _encoder(path: str) -> ByteEncoder:
    return ByteEncoder(read_ranks(path))


@lru_cache(maxsize=1)
def _tokens(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_tokens`` and ``ids`` (little-endian, 4 bytes each).

    ``ranks``: vocabulary file that every worker can open. A null or empty text has no ids.
    """

    def run(texts: list[bytes | None]) -> list:
        encoder = _encoder(ranks)
        ids = [encoder.encode((t or b"").decode()) for t in texts]
        return [[len(i) // 4 for i in ids], pa.array(ids, pa.binary())]

    return map_texts(docs, key, text, "n_tokens long, ids binary", run)


def decode(encoded: DataFrame, ranks: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row per row of ``encoded``: its key and ``decoded``, the bytes its ids stand for."""

    def run(rows: list[bytes | None]) -> list:
        token = _tokens(ranks).__getitem__
        return [pa.array([b"".join(map(token, np.frombuffer(r or b"", "<u4").tolist())) for r in rows], pa.binary())]

    return map_texts(encoded, key, ids, "decoded binary", run)
