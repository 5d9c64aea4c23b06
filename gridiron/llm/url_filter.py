"""URL filter: block and allow rules, and boosted trees for URLs no rule covers.

The trees see lexical features alone: length, depth, share of digits, entropy, number of
parameters, how common the path's suffix (such as ``.html``) is among all URLs, and how many of
the other rules for the host's suffix block. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
LEXICAL = ["length", "host_length", "depth", "digit_ratio", "entropy", "parameters"]
FEATURES = [*LEXICAL, "path_suffix_share", "top_suffix_rate", "suffix_rate"]
#: With fewer other rules, the rate of a suffix mostly tells which rule was left out.
LEAST_RULES = 5
#: Path suffixes with less than this share of all URLs count as unique.
LEAST_SHARE = 1e-4


def url_host(url: Column) -> Column:
    """Host after the first ``://``, with A to Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """Longest rule that fits, or null. ``example.net/en/`` fits that host and its subdomains
    under the path ``/en/``."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        here = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(here & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers describing a URL's text; a null URL counts as empty."""
    url = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / length
    letters = F.array_distinct(F.split(url, ""))
    return {
        "length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "depth": (F.length(path) - F.length(F.replace(path, F.lit("/")))).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "entropy": F.aggregate(
            F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(F.greatest(share(c), F.lit(1e-9)))
        ),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
    }


def _suffix_rates(rows: DataFrame, labelled: DataFrame, suffix: str, rate: str, overall: float) -> DataFrame:
    """Add the share of blocking rules among those that decide URLs with the same suffix.

    A URL's own rule is left out, since it is what labels the URL. The share is drawn towards
    ``overall``, and equals it if fewer than ``LEAST_RULES`` other rules are left.
    """
    kinds = labelled.select(F.col(suffix).alias("known"), "rule", "label").distinct()
    counts = kinds.groupBy("known").agg(F.count("label").alias("n_rules"), F.sum("label").alias("n_blocking"))
    joined = rows.join(counts, rows[suffix] == counts["known"], "left")
    others = F.col("n_rules") - F.col("label").isNotNull().cast("int")
    blocking = F.col("n_blocking") - F.coalesce("label", F.lit(0.0))
    share = F.when(others >= LEAST_RULES, (blocking + overall) / (others + 1)).otherwise(overall)
    return joined.withColumn(rate, share).drop("known", "n_rules", "n_blocking")


def _path_suffix_share(rows: DataFrame) -> DataFrame:
    """Add the share of all URLs whose path ends alike: with the same file suffix, a slash, or neither."""
    rows = rows.withColumn("path_suffix", F.lower(F.regexp_extract("path", r"(\.[A-Za-z0-9]+|/)$", 1)))
    total = rows.agg(F.count(F.lit(1))).first()[0]
    shares = rows.groupBy(F.col("path_suffix").alias("known")).agg((F.count(F.lit(1)) / F.lit(total)).alias("share"))
    common = F.broadcast(shares.where(F.col("share") >= LEAST_SHARE))  # at most 1 / LEAST_SHARE rows
    joined = rows.join(common, rows["path_suffix"] == common["known"], "left")
    return joined.withColumn("path_suffix_share", F.coalesce("share", F.lit(0.0))).drop("known", "share", "path_suffix")


def filter_urls(
    pages: DataFrame,
    rules: dict[str, str],
    key: str = "page_id",
    url: str = "url",
    max_training_rows: int = 20_000,
    trees: int = 20,
) -> DataFrame:
    """One row per row of ``pages``: its key, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps each rule to ``block`` or ``allow``; the longest that fits decides. The URLs
    that rules decide are also the labelled URLs from which the trees learn to judge the rest,
    at most ``max_training_rows`` of them, chosen by a hash. If the rules decide no URL, or all
    alike, there is nothing to learn: the rest is then allowed. ``blocked_probability`` is the
    trees' own judgement, null where there is none.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))
    rows = rows.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    decided = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    rows = rows.withColumns(
        {
            "decided": decided,
            "label": (decided == BLOCK).cast("double"),
            "top_suffix": F.substring_index("host", ".", -1),
            "suffix": F.substring_index("host", ".", -2),
        }
    )
    labelled = rows.where("decided IS NOT NULL")
    classes = labelled.agg(F.count("label").alias("n"), F.count_if(F.col("label") == 1).alias("blocked")).first()
    if 0 < classes.blocked < classes.n:
        described = rows.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")))
        described = _path_suffix_share(described)
        overall = classes.blocked / classes.n
        described = _suffix_rates(described, labelled, "top_suffix", "top_suffix_rate", overall)
        described = _suffix_rates(described, labelled, "suffix", "suffix_rate", overall)
        sample = described.where("decided IS NOT NULL").orderBy(F.xxhash64("url"), "url").limit(max_training_rows)
        model = Pipeline(
            stages=[
                VectorAssembler(inputCols=FEATURES, outputCol="features"),
                GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=1, featuresCol="features", labelCol="label"),
            ]
        ).fit(sample.select("label", *FEATURES))
        scored = model.transform(described)
        rows = scored.withColumns({"blocked_probability": vector_to_array("probability")[1], "judged": F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)})
    else:
        rows = rows.withColumns({"blocked_probability": F.lit(None).cast("double"), "judged": F.lit(ALLOW)})
    return rows.select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("decided", "judged").alias("verdict"), "blocked_probability"
    )
