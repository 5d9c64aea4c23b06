"""Packing tokenised texts into sequences without padding and without mixing texts.

Each text's ids are cut into pieces whose lengths are powers of two, as many of the longest
length as fit and then the binary digits of the rest. A piece is a sequence of its own, so no
sequence crosses texts, and sequences of equal length fall into one bucket, from which
training takes its batches.
"""

from __future__ import annotations

import os
import string
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.batches import map_texts

MEMO_WORDS = 1_500_000
WORDS_AT_ONCE = 1000

PUNCTUATION = string.punctuation.encode()
OPENING = PUNCTUATION.replace(b"'", b"")  # an apostrophe may belong to the letters after it


def stays_letters(text: str) -> bool:
    """Whether normalising the text leaves nothing but letters (some become a letter and a mark)."""
    return unicodedata.normalize("NFC", text.lower()).isalpha()


class WordEncoder:
    """Ids, as bytes, of words; remembers what it has encoded.

    The tokenizer drops white space, so no token spans it and a word has the same ids wherever
    it stands. Nor may a token join letters with the ASCII punctuation around them, so a word in
    punctuation has the ids of its parts, and words that differ only in it are encoded once.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.memo: dict[bytes, bytes] = {}
        self.added = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(tokenizer.get_vocab_size(), bool)  # ids of tokens that end a word
        if suffix:
            self.ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Each text's ids, little-endian and 4 bytes each."""
        words = [(text or b"").split() for text in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        self.learn(set(chain.from_iterable(words)).difference(self.memo))
        ids_of = self.memo.__getitem__
        return [b"".join(map(ids_of, found)) for found in words]

    def learn(self, words: set[bytes]) -> None:
        composed, plain, other = [], set(), set()
        for word in words:
            body = word.lstrip(OPENING)
            letters = body.rstrip(PUNCTUATION)
            if not (letters.isalpha() or stays_letters(letters.decode())):
                other.add(word)
            elif len(letters) == len(word):
                plain.add(word)
            elif any(token in word for token in self.added):
                other.add(word)
            else:
                before, after = word[: len(word) - len(body)], body[len(letters) :]
                plain.add(letters)
                other.update((before, after))
                composed.append((word, before, letters, after))
        known = self.memo
        self.learn_plain(list(plain.difference(known)))
        self.learn_each(list(other.difference(known)))
        for word, before, letters, after in composed:
            known[word] = known[before] + known[letters] + known[after]

    def learn_plain(self, words: list[bytes]) -> None:
        """Words of letters only, many as one text: each reaches to the next token that ends a word."""
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast([b" ".join(some).decode()], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, "<u4")
            cuts = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(cuts) == len(some):
                data = ids.tobytes()
                self.memo.update(zip(some, [data[i:j] for i, j in zip([0, *cuts], cuts)]))
            else:  # no token ends a word in this vocabulary, or it splits some of these words
                self.learn_each(some)

    def learn_each(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        self.memo.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(words, found))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer in ``path``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return WordEncoder(Tokenizer.from_file(path))


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, longest first, none above ``longest``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: the key of its text and

    - ``start``, ``length``: the ids before it in its text, and its own number of ids;
    - ``ids``: the ids, little-endian and 4 bytes each; ``end_id`` closes every text;
    - ``doc_tokens``: ids of the whole text, ``end_id`` included;
    - ``sequence_id``, ``offset``: its sequence, and its place there, always 0. Sequences of
      equal length have neighbouring numbers.

    ``tokenizer``: file of a tokenizer that drops white space and splits letters from
    punctuation. ``longest`` is a power of two.
    A null or empty text is ``end_id`` alone; repeated rows are packed as often as they stand.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(texts: list[bytes | None]) -> list:
        rows, starts, lengths, ids, totals = [], [], [], [], []
        for i, encoded in enumerate(word_encoder(tokenizer).encode(texts)):
            encoded += end
            start = 0
            for length in binary_lengths(len(encoded) // 4, longest):
                rows.append(i)
                starts.append(start)
                lengths.append(length)
                ids.append(encoded[4 * start : 4 * (start + length)])
                totals.append(len(encoded) // 4)
                start += length
        return [pa.array(rows, pa.int64()), starts, lengths, pa.array(ids, pa.binary()), totals]

    pieces = map_texts(docs, key, text, "start long, length long, ids binary, doc_tokens long", run, many=True)
    bucket = F.length(F.bin("length")).cast("long")
    number = F.shiftleft(bucket, 57) + F.monotonically_increasing_id()
    return pieces.withColumns({"sequence_id": number, "offset": F.lit(0).cast("long")})


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store packed sequences in one folder per length, ready for batches of equal shape."""
    packed.write.partitionBy("length").parquet(path)
