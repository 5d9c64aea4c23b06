"""Jobs that apply each operator to a whole table of a folder.

Every job takes a session and the folder with the tables ``documents``, ``embeddings``,
``pages`` and ``labels``. Tokenizer files are looked for in the folder that the environment
variable ``TOKENIZER_DIR`` names, unless a folder is given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import (
    byte_bpe,
    centroids,
    language_id,
    language_model,
    line_frequency,
    packing,
    quality_classifier,
    secret_scan,
    simhash,
    substring_dedup,
    url_filter,
    vector_search,
)
from gridiron.plans.storage import new_workspace
from gridiron.sources.tables import read_source

BYTE_BPE = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
WINDOW_WORDS = 35
URL_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _slot(key: str, slots: int) -> Column:
    """Stable slot of a row, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % slots


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors found for every hundredth one."""
    embeddings = read_source(spark, folder, "embeddings")
    forest = vector_search.build_forest(embeddings, new_workspace(spark, "forest"))
    return vector_search.search(embeddings.where("vec_id % 100 = 0"), forest)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones."""
    documents = read_source(spark, folder, "documents")
    model = quality_classifier.train(documents, read_source(spark, folder, "labels"))
    return quality_classifier.classify(documents, model)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out of training."""
    documents = read_source(spark, folder, "documents")
    held_out = F.coalesce(_slot("doc_id", 7) == 2, F.lit(False))
    model = language_model.train(documents.where(~held_out), new_workspace(spark, "language-model"))
    return language_model.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.levels[0].occurs).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def common_line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Line and word counts of every document, and whether it survives the removal of common lines."""
    documents = read_source(spark, folder, "documents")
    return line_frequency.filter_common_lines(documents, new_workspace(spark, "lines")).drop("clean_text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_source(spark, folder, "documents"), new_workspace(spark, "simhash"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or by the model learned from the rules."""
    return url_filter.filter_urls(read_source(spark, folder, "pages"), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    documents = read_source(spark, folder, "documents")
    held_out = F.coalesce(_slot("doc_id", 4) == 2, F.lit(False))
    profiles = language_id.learn_profiles(documents.where(~held_out))
    return language_id.identify(documents, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, as digests."""
    ranks = tokenizer_file(BYTE_BPE, tokenizers)
    encoded = byte_bpe.encode(read_source(spark, folder, "documents"), ranks)
    row = F.struct("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"))
    decoded = byte_bpe.decode(encoded.select(row.alias("row"), "ids"), ranks, key="row")
    return decoded.select("row.*", F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document less the passages that repeat anywhere, as counts and a digest."""
    documents = read_source(spark, folder, "documents")
    kept = substring_dedup.remove_repeats(documents, new_workspace(spark, "passages"), WINDOW_WORDS)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4096, one row per piece."""
    packed = packing.pack(read_source(spark, folder, "documents"), tokenizer_file(WORD_BPE, tokenizers))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding after ten rounds of k-means with eight centroids."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = centroids.cluster(read_source(spark, folder, "embeddings"), new_workspace(spark, "clusters"), order)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    names = spark.createDataFrame(list(enumerate(digests)), "cluster long, centroid_sha256 string")
    sums = found.rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"))
    totals = sums.join(names, "cluster").crossJoin(sums.agg(F.sum("sum").alias("all")))  # one row per cluster
    return found.rows.join(F.broadcast(totals), "cluster").select(
        "vec_id",
        F.col("cluster").cast("int").alias("cluster"),
        "distance",
        F.col("sum").cast("long").alias("cluster_inertia"),
        F.col("all").cast("long").alias("inertia"),
        "centroid_sha256",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest and the places of all that was found."""
    base = [secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX]
    rules = [*base, *secret_scan.FORMATS]
    found = secret_scan.find_secrets(read_source(spark, folder, "documents"), rules, new_workspace(spark, "secrets"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda rule: F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["place"] < len(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
