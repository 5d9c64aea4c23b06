"""Operators on documents against brute force, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridiron.llm import (
    byte_bpe,
    jobs,
    language_id,
    language_model,
    line_frequency,
    packing,
    quality_classifier,
    simhash,
    substring_dedup,
)
from gridiron.plans.storage import new_workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["sun", "Moon", "étoile", "x1", "#tag", "river", "stone,", "and", "the", "of"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=50))
    texts += [f"before {i} {shared}\nafter {i}" for i in range(3)]
    texts += [texts[0], texts[0], None, "", " \n\t ", "one", "\u00a0漢字\x1c \u2003end", "a" * 5000, "go " * 3000, "line\nline\n\nline x"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "fr"][i % 3], ["a", "b", None][i % 3], len(t or ""), "k", 1, 0.5) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _lowered(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_the_formula(spark, docs, by_id, no_docs, order):
    training = docs.where("doc_id % 4 != 0")
    model = language_model.train(training, new_workspace(spark, "test"), order=order, shard_bytes=3000)
    rows = {r.doc_id: r for r in language_model.score(docs, model).collect()}

    start, end = 1, 0
    tokens = {i: [*_lowered(t), end] for i, t in by_id.items()}
    padded = {i: [start] * order + ws for i, ws in tokens.items()}
    occurs = {n: Counter(tuple(ws[j - n + 1 : j + 1]) for i, ws in padded.items() if i % 4 for j in range(order, len(ws))) for n in range(1, order + 1)}
    # How many different tokens precede an n-gram; for the longest ones, how often they occur.
    adjusted = {n: Counter(g[1:] for g in occurs[n + 1]) for n in range(1, order)} | {order: occurs[order]}

    def discounts(values):
        n = [max(sum(v == k for v in values), 0.5) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]

    cut = {n: discounts(list(adjusted[n].values())) for n in adjusted}
    total, freed = Counter(), Counter()
    for n, grams in adjusted.items():
        for g, c in grams.items():
            total[g[:-1]] += c
            freed[g[:-1]] += cut[n][min(c, 3)]
    types = len(occurs[1])

    def chance(gram):
        if not gram:
            return 1 / (types + 1)
        if not total[gram[:-1]]:
            return chance(gram[1:])
        c = adjusted[len(gram)][gram]
        return (c - cut[len(gram)][min(c, 3)] + freed[gram[:-1]] * chance(gram[1:])) / total[gram[:-1]]

    seen = sum(occurs[1].values())
    for i, ws in padded.items():
        own = [(w,) for w in tokens[i]]
        assert rows[i].n_tokens == len(own) and rows[i].n_known == sum(w in occurs[1] for w in own)
        assert rows[i].base_score == pytest.approx(sum(math.log10((occurs[1][w] + 1) / (seen + types + 1)) for w in own))
        assert rows[i].score == pytest.approx(sum(math.log10(chance(tuple(ws[j - order + 1 : j + 1]))) for j in range(order, len(ws))))
    # Over all words and one unknown word, probabilities add up to 1.
    for context in (("of", "the"), ("the", "unseen"), (start, start)):
        assert sum(chance((*context[3 - order :], w)) for (w,) in [*occurs[1], ("unseen",)]) == pytest.approx(1)

    nothing = language_model.train(no_docs, new_workspace(spark, "test"))
    assert {r.score for r in language_model.score(docs, nothing).collect()} == {0.0}
    assert language_model.score(no_docs, model).count() == 0


def test_repeated_passages_equal_brute_force(spark, docs, by_id, no_docs):
    for window in (5, 35, 70):
        words = {i: WORD.findall(t) for i, t in by_id.items()}
        seen = Counter(tuple(ws[k : k + window]) for ws in words.values() for k in range(len(ws) - window + 1))
        rows = substring_dedup.remove_repeats(docs, new_workspace(spark, "test"), window).collect()
        spaced = substring_dedup.remove_repeats(docs, new_workspace(spark, "test"), window, keep_space=True).collect()
        assert len(rows) == len(by_id)
        for row in rows:
            ws = words[row.doc_id]
            gone = {k + j for k in range(len(ws) - window + 1) if seen[tuple(ws[k : k + window])] > 1 for j in range(window)}
            kept = " ".join(w for k, w in enumerate(ws) if k not in gone)
            assert (row.n_words, row.n_removed, row.kept_text) == (len(ws), len(gone), kept)
        kept = {r.doc_id: r.kept_text for r in rows}
        assert all(" ".join(WORD.findall(r.kept_text or "")) == kept[r.doc_id] for r in spaced)
        assert all(r.n_removed or (r.kept_text or "") == by_id[r.doc_id] for r in spaced)
    assert substring_dedup.remove_repeats(no_docs, new_workspace(spark, "test")).count() == 0


def test_near_duplicate_groups_equal_brute_force(spark, no_docs):
    rng = random.Random(2)
    base = [" ".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(60)]
    # Near copies: one word of sixty differs.
    texts = base + [t[:40] + "z" + t[41:] for t in base[:30]] + [base[0], base[0], None, "", "A b", "a b", "A"]
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)] + [(None, base[1])], "doc_id long, text string")

    def bits(text):
        ws = _lowered(text or "")
        hashes = [xxhash.xxh64_intdigest(" ".join(ws[i : i + 3]).encode(), 42) for i in range(max(len(ws) - 2, min(len(ws), 1)))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for radius in (2, 6):
        rows = {r.doc_id: r for r in simhash.near_duplicates(docs, new_workspace(spark, "test"), radius=radius).collect()}
        prints = {100 - i: bits(t) for i, t in enumerate(texts)}
        assert {i: int(r.fingerprint, 16) for i, r in rows.items() if i is not None} == prints
        for i, own in prints.items():
            group, open_ends = {own}, [own]
            while open_ends:
                here = open_ends.pop()
                new = {p for p in prints.values() if (p ^ here).bit_count() <= radius} - group
                group |= new
                open_ends += new
            assert rows[i].component_id == min(k for k, p in prints.items() if p in group)
    assert simhash.near_duplicates(no_docs, new_workspace(spark, "test")).count() == 0


def test_common_lines_are_removed_per_host(spark, docs, by_id, no_docs):
    body = " ".join(f"w{i}" for i in range(60))
    notice = "All  rights reserved 2024"
    rows = [(i, f"{notice}\n{body} {'abcdefgh'[i]}", "h") for i in range(8)]
    rows += [(20 + i, f"{notice.upper().replace('4', '1')} \n{i} x y", "h") for i in range(3)]
    rows += [(30, f"{notice}\n{body} other", "g"), (31, f"{notice}\n{body} null host", None)]
    rows += [(40 + i, "same text of a copy\n" + body, "h") for i in range(20)]
    rows += [(70, "\n".join([" ".join(f"n{i}" for i in range(55)), notice]), "h")]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in line_frequency.filter_common_lines(made, new_workspace(spark, "test"), max_documents=5, max_share=0.1).collect()}
    assert found[0].clean_text == f"{body} a" and found[0].n_common_words == 4 and found[0].kept
    assert found[20].base_failed and not found[20].kept
    assert found[30].clean_text.startswith(notice) and found[31].clean_text.startswith(notice)
    assert found[40].n_common_words == 0 and found[40].kept  # copies count as one document

    depleted = [(i, "\n".join([body, f"only {i} here"]), "h") for i in range(9)]
    made = spark.createDataFrame(depleted, "doc_id long, text string, source string")
    kept = line_frequency.filter_common_lines(made, new_workspace(spark, "test"), max_documents=5).select("base_failed", "kept")
    assert {tuple(r) for r in kept.collect()} == {(False, False)}

    for row in line_frequency.filter_common_lines(docs, new_workspace(spark, "test")).collect():
        text = by_id[row.doc_id]
        words = WORD.findall(text)
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>") and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert line_frequency.filter_common_lines(no_docs, new_workspace(spark, "test")).count() == 0


def test_the_same_share_makes_lines_common_in_hosts_of_any_size(spark):
    words = lambda name, i: " ".join(f"{name}{'abcdefghij'[i // 100]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i % 10]}{k}" for k in "abcdefgh" * 8)
    own = lambda name, i: words(name, i) + " " + " ".join(f"w{'abcdefghij'[k % 10]}{'abcdefghij'[k // 10]}" for k in range(70))
    rows = []
    for name, size in (("small", 50), ("large", 800)):
        for i in range(size):
            lines = [own(name, i), *["home about contact"] * (i % 10 == 0), *["rare line"] * (i < size // 100)]
            rows.append((len(rows), "\n".join(lines), name, i))
    made = spark.createDataFrame(rows, "doc_id long, text string, source string, i int")
    found = {r.doc_id: r for r in line_frequency.filter_common_lines(made, new_workspace(spark, "test")).collect()}
    assert all(found[n].n_common_words == (3 if i % 10 == 0 else 0) for n, _, _, i in rows)
    assert all("home" not in r.clean_text for r in found.values())
    # Many documents are enough, though they are a small share of the host.
    found = line_frequency.filter_common_lines(made, new_workspace(spark, "test"), max_share=0.5, always_common=60)
    assert {(r.source, r.n) for r in found.join(made.select("doc_id", "source"), "doc_id").where("n_common_words > 0").groupBy("source").agg(F.count("*").alias("n")).collect()} == {("large", 80)}


def test_languages_of_held_out_texts(spark, docs, no_docs):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ßt"], "cc": ["ción", "que", "ado", "ñez"]}
    speak = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(40))
    rows = [(i, speak(lang), lang) for i in range(90) for lang in [sorted(syllables)[i % 3]]]
    made = spark.createDataFrame([*rows, (900, "12 34 !?", "aa"), (901, None, "bb"), (902, speak("aa"), None), (903, "漢字かな " * 50, None)], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(made.where("doc_id < 60 OR doc_id >= 900"))
    assert profiles.languages == ("aa", "bb", "cc")
    found = {r.doc_id: r for r in language_id.identify(made, profiles).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901)] == [("und", 0.0)] * 2
    assert found[902].lang_pred == "aa" and all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.learn_profiles(no_docs)
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(no_docs, profiles).count() == 0


def test_byte_bpe_equals_tiktoken(spark, docs, by_id):
    path = jobs.tokenizer_file(jobs.BYTE_BPE)
    ranks = byte_bpe.read_ranks(path)
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.ByteEncoder(ranks)
    rng = random.Random(3)
    letters = "aabbeetthh \n\t\r\x1c\x85\u00a0\u2003ÉßΣ漢😀'sll'tve12٣.,!-  \n"
    for _ in range(4000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode_ordinary(text), repr(text)
    encoded = byte_bpe.encode(docs, path)
    for row in encoded.collect():
        ids = reference.encode_ordinary(by_id[row.doc_id])
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(encoded, path).collect()} == by_id


def test_packing_keeps_every_id_once(docs, by_id, no_docs):
    path = jobs.tokenizer_file(jobs.WORD_BPE)
    tokenizer = Tokenizer.from_file(path)
    pieces = defaultdict(list)
    rows = packing.pack(docs, path, longest=256).collect()
    for row in rows:
        pieces[row.doc_id].append(row)
        assert row.length <= 256 and row.length.bit_count() == 1 and row.offset == 0 and len(row.ids) == 4 * row.length
    assert len({r.sequence_id for r in rows}) == len(rows)
    in_order = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert in_order == sorted(in_order)  # sequences of equal length are neighbours
    for doc, text in by_id.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        own = sorted(pieces[doc], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert packing.pack(no_docs, path).count() == 0


def test_words_in_punctuation_are_encoded_once():
    path = jobs.tokenizer_file(jobs.WORD_BPE)
    tokenizer = Tokenizer.from_file(path)
    encoder = packing.WordEncoder(tokenizer)
    rng = random.Random(5)
    letters = "aabZ'sStlLvreVEd.,-_<|>%(\"9\u00b2\u00e9\u0301\u0338\u00df\u03a3\u0130\u0958\u0915\u093c\u2167\ud55c\u1100\u1161 \t\n\x1c\u00a0 \u2026"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(4000)]  # made up
    texts += ["a<|endoftext|>b <|endoftext|>, <|EndOfText|> 'start ('ve can't. \u0130(", ""]
    for text, ids in zip(texts, encoder.encode([text.encode() for text in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)

    learned = []
    encoder = packing.WordEncoder(tokenizer)
    encoder.learn_plain = lambda words: learned.extend(words) or packing.WordEncoder.learn_plain(encoder, words)
    encoder.encode([b"down (down) down, down. down!", None, b"down; second down"])
    assert sorted(learned) == [b"down", b"second"]


def test_quality_classifier_on_held_out_documents(spark, no_docs):
    rng = random.Random(4)
    good = lambda: " ".join("".join(rng.choices("aeioumnrst", k=rng.randint(2, 8))) for _ in range(80))
    bad = lambda: " ".join("".join(rng.choices("#$%&xq|", k=5)) for _ in range(80))
    rows = [(i, bad() if i % 5 == 0 else good(), "en", "spam" if i % 5 == 0 else "news", 400) for i in range(600)]
    rows += [(1000, None, None, None, None), (1001, "", None, None, None), (1002, "word", "en", "news", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame(
        [*((i, int(i % 5 != 0)) for i in range(0, 300)), (1, 1), (None, 1), (2, None), (77777, 0)], "doc_id long, quality int"
    )
    model = quality_classifier.train(docs, labels)
    found = {r.doc_id: r for r in quality_classifier.classify(docs, model).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].kept != (i % 5 != 0) for i in range(300, 600)) <= 3
    copies = docs.where("doc_id IN (0, 400)").crossJoin(spark.range(1000)).drop("id")
    again = quality_classifier.train(docs.union(copies), labels)  # repeated rows teach nothing new
    assert np.allclose(again.combined.weights, model.combined.weights)
    unlabelled = quality_classifier.train(docs, labels.limit(0))
    assert {(r.score, r.kept) for r in quality_classifier.classify(docs, unlabelled).collect()} == {(1.0, True)}
    assert quality_classifier.classify(no_docs, model).count() == 0
    assert quality_classifier.train(no_docs, labels).combined is None


def test_documents_with_few_words_left_are_rejected(spark):
    menu = " ".join(f"menu{i}" for i in range(20))
    body = lambda i, n: " ".join(f"{'abcdefghij'[i]}{'klmnopqrst'[k % 10]}{'uvwxy'[k // 10]}" for k in range(n))
    rows = [(i, f"{menu}\n{body(i, 49 if i < 5 else 50)}", "a") for i in range(10)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in line_frequency.filter_common_lines(made, new_workspace(spark, "test")).collect()}
    assert all(not r.base_failed and r.n_common_words == 20 and r.kept == (i >= 5) for i, r in found.items())


def test_confident_judgements_come_from_all_documents_without_a_label(spark):
    made_up = [(i, f"{'#$% 12' if i % 3 == 0 else 'plain words'} {i}", "en", "spam" if i % 3 == 0 else "news", 10) for i in range(900)]
    rows = spark.createDataFrame([*made_up, *made_up[:90], (None, "plain words", "en", "news", 10)], "id long, text string, language string, source string, length long")
    known = spark.createDataFrame([(i,) for i in range(300)], "labelled long")
    texts, about = quality_classifier._both_views([r[1].encode() for r in made_up], [pa.array([r[k] for r in made_up]) for k in (3, 2, 4)])
    good = np.array([i % 3 != 0 for i in range(900)], np.int64)
    models = quality_classifier.Linear.fit(texts, good), quality_classifier.Linear.fit(about, good)
    learn = lambda most: quality_classifier._exchange(rows, known, ["source", "language", "length"], most, 0.9)(*models)
    for view, (given, labels) in zip((texts, about), learn(10_000)):
        assert len(labels) == 601 and labels.sum() == 401  # each without a label, once
        assert {tuple(x) for x in view[300:]} <= {tuple(x) for x in given}
    for given, labels in learn(100):
        assert 50 < len(labels) <= 120 and 0 < labels.sum() < len(labels)
    none = quality_classifier._exchange(rows.limit(0), known, ["source", "language", "length"], 10, 0.9)(*models)
    assert [x.shape for lesson in none for x in lesson] == [(0, texts.shape[1]), (0,), (0, about.shape[1]), (0,)]
