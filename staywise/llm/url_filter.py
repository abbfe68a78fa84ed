"""URL filter: explicit host rules, then boosted trees over lexical features of the URL.

Everything runs in built-in Spark functions and MLlib.  The trees learn from
labelled URLs; features are lengths, path depth, share of digits, character
entropy, parameter counts and how often hosts of the same suffix were blocked
in the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.tables import read_table, staged


class HostRule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: The site rules in force: block all of .net but one section, and the like.
SITE_RULES = (
    HostRule("block", "net", "/"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = (
    "url_length", "host_length", "path_length", "host_labels", "path_depth", "digit_share", "longest_number",
    "hyphens", "entropy", "n_parameters", "has_fragment", "is_secure", "suffix_block_rate", "suffix_rows",
)


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return df.withColumn("host", F.translate(host, UPPER, LOWER)).withColumn("path", path)


def matching_rule(rules: Sequence[HostRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits ``host`` and ``path``, null if none does."""
    if not rules:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    by_length = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [
        ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        for r in by_length
    ]
    name = F.coalesce(*[F.when(fit, F.lit(r.host + r.path)) for fit, r in zip(fits, by_length, strict=True)])
    verdict = F.coalesce(*[F.when(fit, F.lit(r.verdict)) for fit, r in zip(fits, by_length, strict=True)])
    return name, verdict


def with_lexical_features(df: DataFrame) -> DataFrame:
    """Add the lexical features and the host ``suffix`` (its last two labels)."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")),
        F.lit(0.0),
        lambda total, c: total
        + F.when(c == "", F.lit(0.0)).otherwise(
            -(F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
            * F.log2((F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
        ),
    )
    numbers = F.transform(F.regexp_extract_all(url, F.lit(r"(\d+)"), 1), lambda n: F.length(n))
    return df.withColumns(
        {
            "suffix": F.substring_index("host", ".", -2),
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "path_length": F.length("path").cast("double"),
            "host_labels": F.size(F.split("host", r"\.")).cast("double"),
            "path_depth": (F.length("path") - F.length(F.replace("path", F.lit("/")))).cast("double"),
            "digit_share": F.length(F.regexp_replace(url, r"\D", "")) / size,
            "longest_number": F.coalesce(F.array_max(numbers), F.lit(0)).cast("double"),
            "hyphens": (F.length(url) - F.length(F.replace(url, F.lit("-")))).cast("double"),
            "entropy": entropy,
            "n_parameters": F.when(query == "", F.lit(0)).otherwise(F.size(F.split(query, "&"))).cast("double"),
            "has_fragment": F.contains(url, F.lit("#")).cast("double"),
            "is_secure": url.startswith("https://").cast("double"),
        }
    )


def filter_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[HostRule] = SITE_RULES,
    threshold: float = 0.5,
    max_training_rows: int = 200_000,
    rounds: int = 20,
    depth: int = 4,
    smoothing: float = 20.0,
) -> DataFrame:
    """Judge every page URL: the longest fitting rule decides, else the trained trees.

    ``labelled`` holds ``url`` and ``blocked`` (0 or 1); rows with a null in
    either are left out.  The trees are fitted on a sample of at most about
    ``max_training_rows`` of them, chosen by a hash of the URL; the suffix
    statistics cover all of them.  If only one class is known, its verdict
    holds wherever no rule fits; without labels everything else is allowed.
    Returns ``page_id, host, path, rule, verdict, block_score`` per input row.
    """
    known = with_host_and_path(
        labelled.select("url", F.col("blocked").cast("double").alias("blocked")).dropna()
    )
    suffix = F.substring_index("host", ".", -2).alias("suffix")
    counts = known.agg(F.count("*").alias("n"), F.avg("blocked").alias("rate")).first()
    rate = counts["rate"] or 0.0
    stats = staged(
        known.groupBy(suffix).agg(
            F.count("*").cast("double").alias("suffix_rows"),
            ((F.sum("blocked") + smoothing * rate) / (F.count("*") + smoothing)).alias("suffix_block_rate"),
        ),
        "suffixes",
    )

    def featured(df: DataFrame) -> DataFrame:
        joined = with_lexical_features(df).join(stats, "suffix", "left")
        filled = joined.fillna({"suffix_rows": 0.0, "suffix_block_rate": rate})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(filled)

    name, verdict = matching_rule(rules)
    slim = with_host_and_path(pages.select("page_id", "url"))
    if 0.0 < rate < 1.0:
        share = min(1.0, max_training_rows / counts["n"])
        sample = known.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000))
        training = staged(featured(sample).select("features", "blocked"), "training")
        trees = GBTClassifier(labelCol="blocked", maxIter=rounds, maxDepth=depth, stepSize=0.2, seed=7)
        scored = trees.fit(training).transform(featured(slim))
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    else:
        scored = slim.withColumn("block_score", F.lit(float(rate)))
    learned = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", name.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "block_score"
    )


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """URLs whose document was labelled: blocked if it is toxic or of low quality.

    A page URL ends in the number of the document it shows, which the label table carries.
    """
    number = F.regexp_extract(F.coalesce("url", F.lit("")), r"/(\d{1,18})[^/]*/?$", 1)
    numbered = pages.select("url", number.try_cast("bigint").alias("doc_id"))
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    return numbered.join(labels.select("doc_id", bad.cast("int").alias("blocked")), "doc_id").select("url", "blocked")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page, learned from pages whose documents were labelled."""
    pages = read_table(spark, folder, "pages")
    return filter_urls(pages, labelled_urls(pages, read_table(spark, folder, "labels")))
