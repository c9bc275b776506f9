"""Mixing documents so that domains reach target shares of all tokens.

Documents carry no domain of their own.  A classifier learned from a labelled
table gives each document a probability for every domain.  A document's rate
says how often it should be used; projected gradient descent fits nonnegative
rates so that the expected tokens of each domain match the targets.  One round
is one aggregation over all documents, which returns one number per domain.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import bounded_sample, documents, settle

TRAINING_TEXTS = 5_000
WORD_BUCKETS = 2**14
ROUNDS = 40
#: Stop once every domain is this close to its target, as a share of all tokens.
CLOSE_ENOUGH = 1e-4

#: Share of all tokens that each domain of the labelled documents should get.
TARGET_WEIGHTS = {"clean": 0.93, "noisy": 0.05, "toxic": 0.02}


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}#$%&*|!]+"), lambda w: w != "")


def domain_memberships(
    docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id, ``tokens`` (words of the whole text) and ``membership`` (probability by domain) of each document.

    ``labelled`` has the ids of some documents and their ``domain``; of many
    rows about ``TRAINING_TEXTS`` are used.  Without labelled documents every
    domain is equally likely.
    """
    sample = bounded_sample(labelled.filter(F.col("domain").isin(domains)), TRAINING_TEXTS, id_col)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    examples = settle(
        docs.join(F.broadcast(sample.select(id_col, number.cast("double").alias("label"))), id_col)
        .select("label", _words(F.col(text_col)).alias("_words")),
        "labelled-texts",
    )
    texts = docs.select(id_col, _words(F.col(text_col)).alias("_words"))
    if examples.isEmpty():
        share = F.array(*[F.lit(1 / len(domains)) for _ in domains])
        return texts.select(id_col, F.size("_words").alias("tokens"), share.alias("membership"))
    steps = [
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_BUCKETS),
        Normalizer(inputCol="_counts", outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="label", probabilityCol="_probability", family="multinomial",
            regParam=1e-5, maxIter=60,
        ),
    ]
    found = vector_to_array("_probability")
    missing = F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(len(domains)) - F.size(found)))
    return (
        Pipeline(stages=steps).fit(examples).transform(texts)
        .select(id_col, F.size("_words").alias("tokens"), F.concat(found, missing).alias("membership"))
    )


def fit_rates(members: DataFrame, targets: list[float], whole: int | None = None) -> DataFrame:
    """Add ``rate`` >= 0 so that the expected tokens by domain come close to ``targets``.

    ``targets`` are shares of the total, which is that of all documents.  With
    ``whole``, the number of a domain, nothing has to be used twice: that domain
    is used once in full, and each other one gets its share beside it, or all of
    its tokens if they are fewer.  The squared misses are weighted by the size of the domain,
    which makes a full gradient step safe.  Documents without tokens get a rate
    like others of the same membership.
    """
    shares = [F.get("membership", F.lit(k)) for k in range(len(targets))]

    def totals(rate: Column) -> list[float]:
        sums = [F.sum(rate * F.col("tokens") * share) for share in shares]
        return [float(x or 0) for x in members.agg(*sums).first()]

    def after(steps: list[list[float]]) -> Column:
        """Rate of a document once all ``steps`` (one number per domain) are taken, none of them below 0."""
        if not steps:
            return F.lit(1.0)
        return F.aggregate(
            F.lit(steps),
            F.lit(1.0),
            lambda rate, step: F.greatest(F.lit(0.0), rate - reduce(add, [F.get(step, F.lit(k)) * x for k, x in enumerate(shares)])),
        )

    supply = totals(after([]))
    scale = sum(supply) / sum(targets)
    wanted, got, steps = [scale * t for t in targets], supply, []
    if whole is not None:
        wanted = [min(s, t * supply[whole] / targets[whole]) for s, t in zip(supply, targets)]
    while len(steps) < ROUNDS and max(abs(g - w) for g, w in zip(got, wanted)) > CLOSE_ENOUGH * sum(wanted):
        steps.append([(g - w) / max(s, 1e-9) for g, w, s in zip(got, wanted, supply)])
        got = totals(after(steps))
    return members.withColumn("rate", after(steps))


def mix(
    docs: DataFrame, labelled: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text",
    whole: str | None = None,
) -> DataFrame:
    """Rate of every document for the target ``weights`` (domain -> share of tokens, above 0 in all).

    Returns the id, ``tokens``, ``membership`` (domain -> probability) and
    ``rate``.  ``whole`` names a domain to use once in full (see
    :func:`fit_rates`).  NULL texts have no tokens.  Rows that repeat an id are rated one
    by one, and an empty table gives an empty result.
    """
    domains = sorted(weights)
    members = settle(domain_memberships(docs, labelled, domains, id_col, text_col), "memberships")
    names = F.array(*map(F.lit, domains))
    return fit_rates(members, [weights[x] for x in domains], None if whole is None else domains.index(whole)).withColumn(
        "membership", F.map_from_arrays(names, "membership")
    )


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``domain`` of each labelled document: toxic, else clean or noisy by its quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "noisy")
    return labels.select("doc_id", domain.alias("domain")).filter("doc_id is not null").groupBy("doc_id").agg(
        F.min("domain").alias("domain")
    )


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of every document for the target weights of clean, noisy and toxic text."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return mix(documents(spark, data_dir), labelled_domains(labels), TARGET_WEIGHTS)
