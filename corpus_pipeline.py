"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns a DataFrame; between stages
the documents are stored as Parquet and read again. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import jobs, language_id, packing, quality_classifier, simhash, substring_dedup
from gridiron.plans.storage import new_workspace, read_table, write_table
from gridiron.sources.tables import read_source


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Every row as one struct ``row``, beside the columns operators read."""
    return docs.select(F.struct("*").alias("row"), "text", "source", "lang", "n_chars")


#: With fewer letters, the cosine with a language depends on chance too much to reject a text.
LEAST_LETTERS = 200
#: Longer texts in a learned language lie far above this cosine.
LEAST_COSINE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and longer ones unlike every language that was learned.

    If no document names its language, none can be learned; all with a letter are then kept.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(_whole_rows(docs), profiles, key="row")
    short = F.length(F.regexp_replace("row.text", r"\P{L}+", "")) < LEAST_LETTERS
    alike = F.when(F.col("score") >= LEAST_COSINE, True).otherwise(short)  # letters are counted only where they matter
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & alike).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier learned from ``labels`` rejects."""
    model = quality_classifier.train(docs, read_source(spark, folder, "labels"))
    return quality_classifier.classify(_whole_rows(docs), model, key="row").where("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Every row counts as a document of its own, also one without an id or with the id of another.
    """
    root = new_workspace(spark, "simhash")
    # Rows with an id come first. The number is stored, so that every later read finds the same.
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    write_table(docs.select(F.struct("*").alias("row"), place.alias("place")), f"{root}/rows")
    rows = read_table(spark, f"{root}/rows")
    groups = simhash.near_duplicates(rows.select("place", "row.text"), f"{root}/groups", key="place")
    first = groups.where("place.number = component_id.number").select("place.number")
    return rows.join(first, rows["place.number"] == first["number"], "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that still repeat out of the texts; ``n_chars`` follows.

    Documents of which nothing is left go.
    """
    cut = substring_dedup.remove_repeats(
        _whole_rows(docs), new_workspace(spark, "passages"), jobs.WINDOW_WORDS, key="row", keep_space=True
    )
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    cut = cut.where("n_removed = 0 OR n_removed < n_words")
    return cut.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return packing.pack(docs, jobs.tokenizer_file(jobs.WORD_BPE))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("simhash near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed sequences."""
    root = new_workspace(spark, "corpus")
    docs = read_source(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        write_table(stage(spark, docs, folder), path)
        docs = read_table(spark, path)
    return docs
