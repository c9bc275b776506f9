"""Ranked lexical search: the documents with the highest term scores for each query text.

A score is an inner product: the query has a weight per term, the document an
impact per term.  Each task puts the impacts of its documents into a ball tree, in
which every node knows the centroid of its documents and a radius around it that
holds them all.  No document of a node can score higher with a query than the
centroid does plus radius times query length.  Nodes are opened in the order
of these bounds, and a node is left out for every query whose twentieth best
score so far lies above its bound.  At the leaves scores are exact integers.

Queries are a stated set.  They are taken in blocks of bounded size, each searched
against all documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.best_rows import BestRows
from tripmart.llm.tables import bound_batches, documents, settle
from tripmart.llm.words import word_slices

TOP = 20
LEAF_DOCUMENTS = 64
#: Weights (queries times terms) that one block of queries may have.
BLOCK_WEIGHTS = 2**22
#: Bytes that separate terms become spaces; A to Z become a to z.
TERM_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text, in slices: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return word_slices(text and text.translate(TERM_BYTES))


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list[dict[bytes, int]]]]:
    """Ids and term counts of the queries, in blocks of at most ``BLOCK_WEIGHTS`` weights or one query."""
    ids, counts, known = [], [], set()
    for row in queries.select(id_col, F.col(text_col).cast("binary")).toLocalIterator():
        own: dict[bytes, int] = {}
        for words in terms(row[1]):
            for word in words:
                own[word] = own.get(word, 0) + 1
        if ids and len(known | own.keys()) * (len(ids) + 1) > BLOCK_WEIGHTS:
            yield ids, counts
            ids, counts, known = [], [], set()
        ids.append(row[0])
        counts.append(own)
        known |= own.keys()
    if ids:
        yield ids, counts


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """For every document ``n`` (all its terms) and the numbers and counts of its terms in ``vocabulary``; stored."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for text in batch.column(1).to_pylist():
                length, found = 0, []
                for words in terms(text):
                    length += len(words)
                    found += [vocabulary[word] for word in words if word in vocabulary]
                number, times = np.unique(np.array(found, np.int32), return_counts=True)
                lengths.append(length)
                numbers.append(number)
                counts.append(times)
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return settle(texts.mapInArrow(count_partition, "id long, n long, terms array<int>, counts array<long>"), "term-counts")


class BallTree:
    """Sparse vectors under nodes with a centroid and a radius."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, scale: np.ndarray):
        """``starts`` has the first entry of each vector and the end; ``scale`` stretches the axes for the bounds."""
        self.starts, self.terms, self.impacts, self.scale = starts, terms, impacts, scale
        self.stretched = impacts * scale[terms]
        self.squares = self.sums(np.arange(len(starts) - 1), self.stretched**2)

    def entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the members' entries, and where each member's entries begin."""
        sizes = self.starts[members + 1] - self.starts[members]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[members] - begins, sizes) + np.arange(sizes.sum()), begins

    def sums(self, members: np.ndarray, values: np.ndarray) -> np.ndarray:
        at, begins = self.entries(members)
        return np.add.reduceat(values[at], begins) if len(at) else np.zeros(len(members))

    def towards(self, members: np.ndarray, point: np.ndarray) -> np.ndarray:
        at, begins = self.entries(members)
        return np.add.reduceat(self.stretched[at] * point[self.terms[at]], begins)

    def ball(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centroid of the members and their distances to it."""
        at, _ = self.entries(members)
        centroid = np.bincount(self.terms[at], self.stretched[at], len(self.scale)) / len(members)
        square = self.squares[members] - 2 * self.towards(members, centroid) + centroid @ centroid
        return centroid, np.sqrt(np.maximum(0, square))

    def halves(self, members: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Members nearer to one and to the other of two that lie far apart, in equal numbers."""

        def point(member: int) -> np.ndarray:
            own = slice(self.starts[member], self.starts[member + 1])
            return np.bincount(self.terms[own], self.stretched[own], len(self.scale))

        one = members[int(distances.argmax())]
        other = members[int((self.squares[members] - 2 * self.towards(members, point(one))).argmax())]
        order = np.argsort(self.towards(members, point(one) - point(other)), kind="stable")
        return members[order[: len(order) // 2]], members[order[len(order) // 2 :]]


def search_batch(tree: BallTree, ids: np.ndarray, weights: np.ndarray, best: BestRows) -> None:
    """Search the documents of one tree for all queries; ``weights`` has a row per term and a column per query."""
    with np.errstate(divide="ignore", invalid="ignore"):
        stretched = np.where(tree.scale[:, None] > 0, weights / tree.scale[:, None], 0)
    lengths = np.sqrt((stretched**2).sum(0))
    order, queue = count(), []

    def add(members: np.ndarray, queries: np.ndarray) -> None:
        centroid, distances = tree.ball(members)
        inside = np.flatnonzero(centroid)
        bounds = centroid[inside] @ stretched[np.ix_(inside, queries)] + lengths[queries] * distances.max()
        bounds = bounds * (1 + 1e-9) + 1  # never below the true bound, whatever was rounded
        heapq.heappush(queue, (-bounds.max(), next(order), members, distances, queries, bounds))

    if len(ids):
        add(np.arange(len(ids)), np.arange(weights.shape[1]))
    while queue:
        _, _, members, distances, queries, bounds = heapq.heappop(queue)
        queries = queries[bounds >= np.maximum(1, best.least(queries))]
        if not len(queries):
            continue
        if len(members) > LEAF_DOCUMENTS:
            for half in tree.halves(members, distances):
                add(half, queries)
            continue
        members = members[np.argsort(ids[members], kind="stable")]
        at, begins = tree.entries(members)
        inside, column = np.unique(tree.terms[at], return_inverse=True)
        impacts = np.zeros((len(members), len(inside)))
        impacts[np.repeat(np.arange(len(members)), np.diff(begins, append=len(at))), column] = tree.impacts[at]
        scores = (impacts @ weights[np.ix_(inside, queries)]).T.astype(np.int64)  # whole numbers below 2**53, so exact
        best.take(queries, scores, scores > 0, ids[members])


def rank(
    docs: DataFrame, queries: DataFrame, top: int = TOP, doc_id: str = "doc_id", query_id: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each query: its id, ``rank``, the document's id, ``score``.

    With N documents that have terms, L terms in all, and n terms in one document,
    the document's m is ``75 + 25 n N div L``.  A term found tf times there and in df
    documents adds ``floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + 12 m))``
    to the score for every time the query has it.  Equal scores go by ascending id.

    NULL and empty texts have no terms.  Documents without an id count in N, L and df
    but are never returned.  Repeated rows are documents and queries of their own.
    Empty tables give an empty result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    schema = f"`{query_id}` {queries.schema[query_id].dataType.simpleString()}, rank int, `{doc_id}` long, score long"
    out = spark.createDataFrame([], schema)
    for ids, counts in query_blocks(queries, query_id, text_col):
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, `{query_id}` {queries.schema[query_id].dataType.simpleString()}")
        found = _search_block(docs, counts, top, doc_id, text_col).join(F.broadcast(names), "query")
        out = out.union(settle(found.select(query_id, F.col("rank").cast("int"), F.col("id").alias(doc_id), "score"), "ranked"))
    return out


def _search_block(docs: DataFrame, queries: list[dict[bytes, int]], top: int, doc_id: str, text_col: str) -> DataFrame:
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*queries)))}
    table = term_counts(docs, vocabulary, doc_id, text_col)
    filled, all_terms = table.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = F.floor(1000 * F.log((2.0 * filled + 2) / (2 * F.count(F.lit(1)) + 1)))
    term_weights = table.select(F.explode("terms").alias("term")).groupBy("term").agg(weight.alias("weight")).toArrow()
    weights = np.zeros(len(vocabulary))
    weights[term_weights.column("term").to_numpy()] = term_weights.column("weight").to_numpy()
    matrix = np.zeros((len(vocabulary), len(queries)))
    for column, own in enumerate(queries):
        for term, times in own.items():
            matrix[vocabulary[term], column] = times * weights[vocabulary[term]]
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((matrix, np.sqrt(weights)))

    def best_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, scale = shared.value
        best = BestRows(matrix.shape[1], top)
        for batch in batches:
            numbers, times = batch.column("terms"), batch.column("counts").flatten().to_numpy()
            starts = np.concatenate([[0], np.cumsum(numbers.value_lengths().to_numpy())])
            half = np.repeat(12 * batch.column("m").to_numpy(), np.diff(starts))
            impacts = 1_000_000_000 * times // (1000 * times + half)
            tree = BallTree(starts, numbers.flatten().to_numpy(), impacts.astype(np.float64), scale)
            search_batch(tree, batch.column("id").to_numpy(), matrix, best)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.found()], ["query", "id", "score"])

    m = F.expr(f"75 + (25 * n * {filled}L) div {max(1, all_terms)}L")
    scored = table.filter("id is not null and size(terms) > 0").select("id", m.alias("m"), "terms", "counts")
    # Tasks keep what they found from batch to batch, so few long ones prune more than many short ones.
    scored = scored.coalesce(2 * spark.sparkContext.defaultParallelism)
    found = scored.mapInArrow(best_of_partition, "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
