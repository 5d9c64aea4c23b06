"""Vector search, URL filter, link components and the whole pipeline, on small made-up rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from gridiron.llm import jobs, url_filter, vector_search
from gridiron.llm.components import connected_components
from gridiron.plans.storage import new_workspace, read_table, write_table


def test_vector_search_finds_true_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((900, 16)).astype(np.float32)
    vectors[300:600] = vectors[0]  # a third of all rows are equal
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([*rows, *((2000 + i, v, "x") for i, v in enumerate(odd))], "vec_id long, embedding array<float>, id string")
    forest = vector_search.build_forest(table, new_workspace(spark, "test"))
    found = vector_search.search(table.where("vec_id % 20 = 0"), forest, least_candidates=500).toPandas()
    assert set(found["query_id"]) == set(range(0, 900, 20)) and set(found["rank"]) == set(range(1, 11))
    hits = 0
    exact = vectors.astype(np.float64)
    for query, own in found.groupby("query_id"):
        distances = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(900), distances)) if i != query][:10]
        own = own.sort_values("rank")
        assert np.allclose(own["score"], distances[own["vec_id"]], atol=1e-12)
        assert sorted(zip(own["score"], own["vec_id"])) == list(zip(own["score"], own["vec_id"]))
        hits += len(set(order) & set(own["vec_id"]))
    assert hits >= 0.9 * 10 * found["query_id"].nunique()
    none = vector_search.build_forest(table.where("vec_id >= 2000 AND vec_id < 2006"), new_workspace(spark, "test"))
    assert vector_search.search(table, none).count() == 0


def test_few_vectors_return_all_others(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    forest = vector_search.build_forest(table, new_workspace(spark, "test"))
    found = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.search(table.where("vec_id = 1"), forest).collect())
    assert found == [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 2.0)]


def test_url_rules_and_learned_verdicts(spark):
    urls = {
        1: ("http://A.b.Example.NET/en/x?q=1", "a.b.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("https://example.net/de/1#top", "example.net", "/de/1", "net/", "block"),
        3: ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        4: ("http://example.net", "example.net", "", None, None),
        5: ("http://x.org/fr/a://b", "x.org", "/fr/a://b", "org/fr/", "allow"),
        6: (None, "", "", None, None),
        7: ("no scheme.net/", "", "", None, None),
        8: ("http://net/ä?x", "net", "/ä", "net/", "block"),
        9: ("http://m.example.com/de/9", "m.example.com", "/de/9", "example.com/de/", "block"),
    }
    rows = [(i, u[0], "clash") for i, u in urls.items()]
    rows += [(100 + i, f"http://spam.com/{i}{i}{i}{i}?a=1&b=2&c=3" if i % 2 else f"http://good.org/page/about/{'abc'[i % 3]}", "clash") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages, jobs.URL_RULES).collect()}
    assert len(found) == len(rows)
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or (verdict is None and found[i].verdict in ("allow", "block"))
    # Rules label every second of these hosts' URLs; the trees judge the rest alike.
    rules = {"spam.com/1": "block", "good.org/page/about/a": "allow"}
    found = {r.page_id: r for r in url_filter.filter_urls(pages, rules).collect()}
    judged = [found[100 + i] for i in range(200) if found[100 + i].rule is None]
    assert len(judged) > 50
    assert sum((r.host == "spam.com") == (r.verdict == "block") for r in judged) >= 0.9 * len(judged)
    assert {r.verdict for r in url_filter.filter_urls(pages, {"nowhere/": "block"}).collect()} == {"allow"}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_url_trees_judge_hosts_whose_rule_is_held_out(spark):
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnop"), rng.integers(4, 9)))
    odd = lambda host: f"http://{word()}.{host}/{rng.integers(10**9, 10**12)}?a=1&b=2&c={word()}"
    plain = lambda host: f"http://{word()}.{host}/{word()}/{word()}/{word()}"
    judge = lambda urls, rules: {
        r.page_id: r.verdict for r in url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    }
    # Each suffix has one rule: how a URL looks must decide, not its suffix. A tenth of the labelled URLs look otherwise.
    urls = [(plain if i % 10 == 0 else odd)("spam.com") for i in range(300)]
    urls += [(odd if i % 10 == 0 else plain)("good.org") for i in range(300)]
    urls += [plain("new1.com") for _ in range(50)] + [odd("new1.org") for _ in range(50)]
    found = judge(urls, {"spam.com/": "block", "good.org/": "allow"})
    assert sum(found[i] == ("allow" if i < 650 else "block") for i in range(600, 700)) >= 80
    # Many rules for a suffix agree: that decides for URLs that look alike.
    hosts = [f"{name}.{suffix}" for suffix in ("bad", "fit") for name in "abcdefgh"]
    rules = {f"{host}/": "block" if host.endswith("bad") else "allow" for host in hosts if host[0] != "h"}
    found = judge([plain(host) for host in hosts for _ in range(12)], rules)
    assert [found[i] for i in range(len(found))] == ["block"] * 96 + ["allow"] * 96


def test_url_features_equal_plain_python(spark):
    urls = ["http://a.b.com/x/1?q=1&r=2", "https://b.com/", "http://www.c.org/long/path/to/page.html#top", "http://d.org", "", None, "http://é.com/ß?=&z=1"]
    urls += [f"http://{'xyz'[i % 3]}.com/{'p/' * (i % 4)}{i * 7919}{['', '.HTML', '.php'][i % 3]}" for i in range(40)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id long, url string")
    host, path = url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))
    rows = pages.withColumns({"path": path, **url_filter.lexical_features(F.col("url"), host, path)})
    want, endings = {}, {}
    for i, url in enumerate(u or "" for u in urls):
        after = url.partition("://")[2]
        host = re.split("[/?#]", after)[0]
        path = re.split("[?#]", after[len(host) :])[0]
        entropy = -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
        digits = sum(c in "0123456789" for c in url) / max(len(url), 1)
        want[i] = len(url), len(host), path.count("/"), digits, entropy, len(re.findall("[?&][^=&#]+=", url))
        endings[i] = "/" if path.endswith("/") else os.path.splitext(path)[1].lower()
    shares = Counter(endings.values())
    assert len(shares) == 4
    for r in url_filter._path_suffix_share(rows).collect():
        own = [*want[r.id], shares[endings[r.id]] / len(urls)]
        assert np.allclose([r[c] for c in (*url_filter.LEXICAL, "path_suffix_share")], own), urls[r.id]


def test_connected_components_of_chains_stars_and_pairs(spark):
    chain = [(i, i + 1) for i in range(100, 164)]
    star = [(7, i) for i in range(1000, 1200)]
    links = [*chain, *star, (5, 5), (None, 3), (9, 8), (8, 9)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long"), new_workspace(spark, "test")).collect()}
    assert roots == {**{i: 100 for i in range(101, 165)}, **{i: 7 for i in range(1000, 1200)}, 9: 8}


def test_pipeline_stages_take_effect(spark):
    # All texts and labels are made up for the test.
    body = lambda i: " ".join(f"{'abcdefghij'[k % 10]}{'lmnop'[i * k % 5]}{k * i % 97}word" for k in range(80))
    junk = lambda i: " ".join(f"{'#$%&'[k * i % 4]}{k * i % 89}a{'!?'[k % 2]}" for k in range(80))
    passage = body(31)
    rows = [(i, f"{body(i)}\n{passage if i < 3 else ''}", "en", "news", None) for i in range(1, 30)]
    rows += [(50, body(5) + "\n", "en", "news", None), (60, "12 34", "en", "news", None), (61, None, None, None, None)]
    rows += [(62, "жшщ " * 100, None, "news", None), (63, "жшщ", None, "news", None)]  # long and short, unlike English
    rows += [(i, junk(i), "en", "spam", None) for i in range(101, 130)]
    rows += [(70, passage, "en", "news", None)]
    rows += rows[10:12]  # delivered twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    folder = new_workspace(spark, "test")
    docs.write.parquet(f"{folder}/documents.parquet")
    labelled = docs.where("doc_id < 26 OR doc_id BETWEEN 101 AND 125")
    labelled.selectExpr("doc_id", "CAST(doc_id < 100 AS int) AS quality", "0 AS toxic").write.parquet(f"{folder}/labels.parquet")
    left, kept = docs.withColumn("row", docs.doc_id), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        write_table(stage(spark, left, folder), f"{folder}/{name}")
        left = read_table(spark, f"{folder}/{name}")
        assert left.columns == [*docs.columns, "row"]
        kept[name] = {r.doc_id: r for r in left.collect()}
    good, spam = set(range(1, 30)), set(range(101, 130))
    assert set(kept["language identification"]) == good | spam | {50, 63, 70}
    assert set(kept["quality classifier"]) - {63} == good | {50, 70}
    assert set(kept["simhash near-duplicates"]) - {63} == good | {70}
    cut = kept["repeated passages"]
    assert set(cut) - {63} == good and left.where("doc_id != 63").count() == 29
    assert passage not in cut[1].text and cut[1].text.startswith(body(1)) and cut[1].n_chars == len(cut[1].text)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(cut)


def test_pipeline_on_empty_tables(spark):
    folder = new_workspace(spark, "test")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_documents_with_letters_stay_when_no_language_is_named(spark):
    rows = [(1, "some words", None), (2, "漢字", None), (3, "12 34 !?", None), (4, None, None), (5, "1\nй", None)]
    docs = spark.createDataFrame([(*r, "news", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 5}


def test_near_duplicates_are_told_by_row_and_not_by_id(spark):
    body = lambda i: " ".join(f"{'abcdefghij'[k % 10]}{k * i % 97}word{i}" for k in range(80))
    rows = [(None, body(1)), (None, body(2)), (7, body(3)), (7, body(4)), (9, body(3)), (None, body(4)), (3, body(5)), (3, body(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:4], rows[6]], key=str)
