"""URL filter: fixed rules first, then boosted trees over the look of a URL.

URLs that a rule decides are the labelled examples.  Gradient-boosted trees
learn from lexical features of them (length, depth, digits, entropy,
parameters and how often a host suffix is blocked) and judge all other URLs.
A suffix with only one verdict among the examples counts as average: there the
rate would repeat the rule that labelled them and say nothing of other URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import bounded_sample, settle

#: (host, path prefix, verdict): a rule holds for its host and all subdomains.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
TRAINING_URLS = 10_000
TREES = 12
DEPTH = 4
#: Host suffixes with statistics, the most frequent first; others count as average.
SUFFIXES = 1_000
SMOOTHING = 5.0
FEATURES = [
    "url_length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "n_parameters", "n_hyphens",
    "has_fragment", "is_secure", "suffix_rate",
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> dict[str, Column]:
    """Host in lower case and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return {
        "host": F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER),
        "path": F.regexp_extract(url, parts, 2),
    }


def deciding_rule(host: Column, path: Column, rules=RULES) -> dict[str, Column]:
    """``rule`` and ``rule_verdict`` of the longest rule that fits, else NULL."""
    found = {"rule": F.lit(None).cast("string"), "rule_verdict": F.lit(None).cast("string")}
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = {
            "rule": F.when(fits, F.lit(rule_host + rule_path)).otherwise(found["rule"]),
            "rule_verdict": F.when(fits, F.lit(verdict)).otherwise(found["rule_verdict"]),
        }
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    size = F.char_length(text)
    share = lambda c: (size - F.char_length(F.replace(text, c, F.lit("")))) / size
    characters = F.array_distinct(F.split(text, ""))
    bits = F.transform(F.filter(characters, lambda c: c != ""), lambda c: -share(c) * F.log2(share(c)))
    return F.aggregate(bits, F.lit(0.0), lambda total, x: total + x)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that need only the URL itself, and ``suffix``, the last label of the host."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns(
        {
            "url_length": F.char_length(url).cast("double"),
            "host_length": F.char_length("host").cast("double"),
            "host_labels": count(F.col("host"), r"[^.]+"),
            "depth": count(F.col("path"), r"/[^/]"),
            "digit_ratio": count(url, "[0-9]") / F.greatest(F.lit(1), F.char_length(url)),
            "entropy": _entropy(url),
            "n_parameters": count(F.regexp_extract(url, r"\?([^#]*)", 1), r"[^&]+"),
            "n_hyphens": count(F.col("host"), "-"),
            "has_fragment": F.contains(url, F.lit("#")).cast("double"),
            "is_secure": F.startswith(F.lower(url), F.lit("https:")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def filter_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: the longest fitting rule decides, else the trees do.

    Returns the id, ``host``, ``path``, ``rule`` and ``verdict`` of each row.  NULL
    URLs count as empty.  If the rules decide no URL or give only one verdict,
    there is nothing to learn and all other URLs are allowed.
    """
    urls = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    urls = urls.withColumns(host_and_path(F.col("url")))
    urls = lexical_features(urls.withColumns(deciding_rule(F.col("host"), F.col("path"), rules)))
    blocked = (F.col("rule_verdict") == "block").cast("double")
    labelled = settle(
        bounded_sample(urls.filter("rule is not null"), TRAINING_URLS, id_col).withColumn("label", blocked), "labelled-urls"
    )
    if labelled.select("label").distinct().count() < 2:
        return urls.select(id_col, "host", "path", "rule", F.coalesce("rule_verdict", F.lit("allow")).alias("verdict"))
    average = labelled.agg(F.avg("label")).first()[0]
    suffixes = settle(
        labelled.groupBy("suffix").agg(
            F.count("*").alias("n"),
            ((F.sum("label") + SMOOTHING * average) / (F.count("*") + SMOOTHING)).alias("suffix_rate"),
            F.countDistinct("label").alias("verdicts"),
        ).filter("verdicts > 1").drop("verdicts").orderBy(F.desc("n"), "suffix").limit(SUFFIXES).drop("n"),
        "url-suffixes",
    )

    def assembled(rows: DataFrame) -> DataFrame:
        rated = rows.join(F.broadcast(suffixes), "suffix", "left").fillna(average, ["suffix_rate"])
        return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rated)

    trees = GBTClassifier(
        featuresCol="_features", labelCol="label", predictionCol="_blocked", maxIter=TREES, maxDepth=DEPTH, seed=7,
    ).fit(assembled(labelled).coalesce(4))
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return trees.transform(assembled(urls)).select(
        id_col, "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
