"""Near copies: a similarity join on word n-grams.

Each text is the set of its distinct n-grams.  Two texts link if the Jaccard
similarity of their sets reaches a threshold.  N-grams are ordered from rare to
common; two similar sets must then share an n-gram among the first few of each
(their prefixes), so only texts that meet there are candidates.  Length,
position and suffix filters thin them out and every remaining pair is verified
once against the full sets.

The result needs connected groups, not all pairs.  Texts with equal sets count
as one.  Of the texts that meet at an n-gram each is first compared with one of
them, the head, which has the fewest n-grams of its own; then only texts that
are still in different groups are compared.  By then it is known which n-grams
of a prefix no other prefix holds.  Similar texts cannot share those, which
rules out most texts that are just too different from a large group.  The work
for a large group of near copies thus follows its size and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.components import connected_components
from tripmart.llm.tables import bound_batches, discard, documents, look_up, portions, settle

#: N-grams are counted in so many classes; a class above the average holds common ones.
CLASSES = 2**16
#: Up to so many ids of texts to read again or to leave out are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Characters of text whose n-grams a task returns at once.
PORTION = 2_000_000

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def _hashes(text: str | None, words_per_ngram: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams; a shorter text is one n-gram."""
    from xxhash import xxh3_64_intdigest

    # bytes.lower and bytes.split know ASCII only: A-Z and the white space 09-0D and 20.
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(words_per_ngram, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = (total ^ (total >> np.uint64(31))) * _MIX[k % 4] + hashes[k : len(hashes) - size + 1 + k]
    total = (total ^ (total >> np.uint64(29))) * _MIX[1]
    return np.unique(total ^ (total >> np.uint64(32)))


def _class_counts(docs: DataFrame, text_col: str, words_per_ngram: int) -> np.ndarray:
    """Number of texts' n-grams in each class of hashes, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, (_hashes(text, words_per_ngram) >> np.uint64(48)).astype(np.int64), 1)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"class": found, "n": counts[found]})

    rows = (
        docs.select(F.col(text_col).alias("text")).mapInPandas(count, "class int, n long")
        .groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    )
    counts = np.zeros(CLASSES, dtype=np.int64)
    counts[rows["class"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy()
    return counts


def _odd_parts(hashes: np.ndarray) -> bytes:
    """One bit for each part of the hash range: whether an odd number of the hashes lie there.

    There are about as many parts as hashes, and a power of two of them, so that
    the bits of a larger set can be folded to those of a smaller one.
    """
    parts = max(64, 1 << (len(hashes) - 1).bit_length()) if len(hashes) else 64
    counts = np.bincount((hashes & np.uint64(parts - 1)).astype(np.int64), minlength=parts)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _signature(ranks, words_per_ngram: int, percent: int | None):
    """UDF: set size, 128-bit fingerprint, odd parts, and n-grams from rare to common.

    With ``percent`` only the prefix that similar sets must share is returned,
    else the whole set.
    """

    @F.pandas_udf("n int, f1 long, f2 long, odd binary, grams array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rank = ranks.value
        low = np.uint64(2**48 - 1)
        for texts in (part for batch in batches for part in portions(batch, PORTION)):
            rows = []
            for text in texts:
                found = _hashes(text, words_per_ngram)
                n = len(found)
                print_ = [int(((found ^ (found >> np.uint64(s))) * _MIX[s % 4]).sum(dtype=np.uint64).view(np.int64)) for s in (30, 27)]
                grams = np.sort(rank[(found >> np.uint64(48)).astype(np.int64)] << np.uint64(48) | found & low)
                if percent is not None and n:
                    grams = grams[: n - -(-percent * n // 100) + 1]
                rows.append((n, *print_, _odd_parts(found) if percent is not None else None, grams.view(np.int64)))
            yield pd.DataFrame(rows, columns=["n", "f1", "f2", "odd", "grams"])

    return sign


def _may_link(n1: Column, before1: Column, rest1: Column, n2: Column, before2: Column, rest2: Column, percent: int) -> Column:
    """Length and position filters for two sets that share an n-gram.

    ``before`` is how many n-grams ahead of it in the order they might share,
    ``rest`` how many follow, itself included.
    """
    size = (F.least(n1, n2) * 100) >= (F.greatest(n1, n2) * percent)
    shared = F.least(before1, before2) + F.least(rest1, rest2)
    return size & (100 * shared >= percent * (n1 + n2 - shared))


def _in_prefix_order(met: DataFrame) -> DataFrame:
    """Add to each n-gram of a prefix how many ``before`` it other prefixes hold too, and the ``last`` of these."""
    order = Window.partitionBy("node").orderBy("at")
    return met.withColumns({"before": F.row_number().over(order) - 1, "last": F.lag("gram").over(order)})


def _meetings(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs (``x``, ``nx``, ``y``, ``ny``) of texts in different groups that meet at an n-gram and may link.

    At least one of them is ``apart`` from the n-gram's head, and neither is the
    head, with which all were compared before.  Texts that share the ``last``
    n-gram as well have met there and are not paired again.
    """
    names = {"node": "x", "n": "nx", "before": "before_x", "rest": "rest_x", "last": "last_x", "component": "component_x"}
    postings = postings.withColumn("rest", F.col("n") - F.col("at"))
    apart = postings.filter("apart").select("gram", *(F.col(c).alias(x) for c, x in names.items()))
    may_link = _may_link(*map(F.col, ("nx", "before_x", "rest_x", "n", "before", "rest")), percent)
    once = F.expr("(not apart or x < node) and not coalesce(last_x = last, false)")
    across = apart.join(postings.filter("node <> head_node"), "gram").filter((F.col("component_x") != F.col("component")) & once & may_link)
    return across.select("x", "nx", F.col("node").alias("y"), F.col("n").alias("ny"))


@F.pandas_udf(T.LongType())
def _surely_apart(first: pd.Series, second: pd.Series) -> pd.Series:
    """Least number of n-grams that only one of two sets holds: parts that are odd in one of them hold at least one."""
    found = []
    for one, other in zip(first, second):
        few, many = sorted((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)), key=len)
        folded = np.bitwise_xor.reduce(many.reshape(-1, len(few)), axis=0)
        found.append(int(np.bitwise_count(few ^ folded).sum()))
    return pd.Series(found, dtype="int64")


def find_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_ngram: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of texts connected by links of at least ``percent`` % Jaccard similarity.

    Returns one row per input row: its id, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest id that its links reach, itself included).
    NULL texts and texts without words have an empty set and no links.  Rows
    that repeat an id are compared one by one.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    order = np.argsort(_class_counts(docs, text_col, words_per_ngram), kind="stable")
    rank = np.empty(CLASSES, dtype=np.uint64)
    rank[order] = np.arange(CLASSES, dtype=np.uint64)
    ranks = spark.sparkContext.broadcast(rank)

    prefix = _signature(ranks, words_per_ngram, percent)
    signed = settle(
        docs.select(F.col(id_col).alias("id"), prefix(F.col(text_col)).alias("s"))
        .select(F.monotonically_increasing_id().alias("row"), "id", "s.*"),
        "signatures",
    )
    same = ["n", "f1", "f2"]
    sets = signed.filter("n > 0").groupBy(*same).agg(F.min("row").alias("node"), F.min(F.struct("row", "id"))["id"].alias("reader"))
    members = settle(look_up(signed.select("row", "id", *same), sets, same, "left"), "members")
    copies = members.filter("row <> node").select("row")
    copies = F.broadcast(copies) if copies.count() <= BROADCAST_IDS else copies
    postings = signed.join(copies, "row", "left_anti").select(
        F.col("row").alias("node"), "n", F.posexplode("grams").alias("at", "gram")
    )
    # Stored before the postings are dealt out again, so that only one shuffle of them takes disk at a time.
    heads = postings.groupBy("gram").agg(F.min(F.struct("at", "n", "node")).alias("head"), F.count("*").alias("met"))
    heads = settle(heads.filter("met > 1").drop("met"), "heads")
    met = settle(look_up(postings, heads, ["gram"]).withColumn("head_node", F.col("head.node")), "postings")
    discard(heads)

    # Declared so that no filter on its result moves ahead of the join that selects the texts to read.
    whole = _signature(ranks, words_per_ngram, None).asNondeterministic()

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs ``a`` < ``b`` whose full sets are similar enough."""
        pairs = settle(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "pairs")
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        wanted = settle(members.filter("row = node").join(nodes, "node", "left_semi").select("node", "id", *same), "wanted")
        ids = wanted.select(F.col("id").alias(id_col)).distinct()
        read = docs.join(F.broadcast(ids) if wanted.count() <= BROADCAST_IDS else ids, id_col, "left_semi")
        full = settle(
            read.select(whole(F.col(text_col)).alias("s")).select("s.*").join(wanted.drop("id"), same)
            .dropDuplicates(["node"]).select("node", "n", "grams"),
            "sets",
        )
        first = full.select(F.col("node").alias("a"), F.col("n").alias("n1"), F.col("grams").alias("g1"))
        second = full.select(F.col("node").alias("b"), F.col("n").alias("n2"), F.col("grams").alias("g2"))
        both = pairs.join(first, "a").join(second, "b").withColumn("shared", F.size(F.array_intersect("g1", "g2")))
        enough = 100 * F.col("shared") >= percent * (F.col("n1") + F.col("n2") - F.col("shared"))
        links = settle(both.filter(enough).select("a", "b"), "links")
        discard(pairs, wanted, full)
        return links

    def not_too_odd(pairs: DataFrame) -> DataFrame:
        """The distinct pairs (``x``, ``nx``, ``y``, ``ny``) that pass the suffix filter."""
        odd_x, odd_y = (signed.select(F.col("row").alias(c), F.col("odd").alias(f"odd_{c}")) for c in "xy")
        fits = (100 + percent) * _surely_apart("odd_x", "odd_y") <= (100 - percent) * (F.col("nx") + F.col("ny"))
        return pairs.distinct().join(odd_x, "x").join(odd_y, "y").filter(fits).select("x", "y")

    n, at, head_n, head_at = map(F.col, ("n", "at", "head.n", "head.at"))
    to_head = met.filter("node <> head_node").filter(_may_link(n, at, n - at, head_n, head_at, head_n - head_at, percent))
    to_head = not_too_odd(to_head.select(F.col("node").alias("x"), n.alias("nx"), F.col("head_node").alias("y"), head_n.alias("ny")))
    links = verified(to_head)
    groups = connected_components(links)

    # What is left: texts that meet at an n-gram but are in another group than its head.
    own = look_up(_in_prefix_order(met), groups, ["node"], "left").withColumn("component", F.coalesce("component", "node"))
    head_groups = groups.select(F.col("node").alias("head_node"), F.col("component").alias("head_component"))
    own = settle(
        look_up(own, head_groups, ["head_node"], "left")
        .withColumn("apart", F.col("component") != F.coalesce("head_component", "head_node"))
        .select("gram", "node", "n", "at", "before", "last", "component", "head_node", "apart"),
        "grouped-postings",
    )
    more = verified(not_too_odd(_meetings(own, percent)))
    discard(signed, met, own)
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = settle(look_up(members, groups, ["node"], "left").withColumn("component", F.coalesce("component", "node", "row")), "groups")
    discard(members)
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return look_up(named, smallest, ["component"]).select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), "component_id"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: four-word shingles, 85 % similarity."""
    return find_similar(documents(spark, data_dir), words_per_ngram=4, percent=85)
