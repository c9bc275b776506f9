"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

A window of scores around an anchor is an annulus of distances, so negatives are
found by range search.  Each task puts its rows into a tree of split points:
every row belongs to the nearest split point, and each split point keeps the
smallest and largest distance to the rows of every sibling.  A subtree is left
out for an anchor as soon as one of these ranges does not meet the annulus.
What remains is scored exactly in integers.

Anchors are a stated part of the rows.  They are taken in blocks of bounded
size, each searched against all rows, and a task hands on only its best few
candidates per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.best_rows import BestRows
from tripmart.llm.tables import bound_batches, settle

#: Anchors searched together; their vectors and windows travel to every task.
BLOCK_ANCHORS = 10_000
SPLIT_POINTS = 8
LEAF_ROWS = 256
#: Scores held in memory at once.
SCORES_AT_ONCE = 2**21
#: Larger components could overflow the integer scores.
LARGEST_COMPONENT = 2**20


@dataclass
class Queries:
    """Windows of scores around vectors."""

    vectors: np.ndarray
    labels: np.ndarray
    rows: np.ndarray  # row number of the anchor, which never finds itself
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


class SplitTree:
    """Rows under split points with distance ranges between siblings.

    Vectors get one more component that makes them equally long.  Their distance
    to an anchor then depends on the score alone.
    """

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that of equal scores the first row has the smaller id
        self.vectors, self.labels, self.ids, self.rows = vectors[order], labels[order], ids[order], rows[order]
        norms = (self.vectors**2).sum(1)
        self.norm = norms.max(initial=0)
        self.lifted = np.column_stack([self.vectors, np.sqrt(self.norm - norms)])
        self.root = self.split(np.arange(len(ids)))

    def distances(self, members: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Distances between rows of the tree, all of which have the same length."""
        return np.sqrt(np.maximum(0, 2 * self.norm - 2 * self.lifted[members] @ self.lifted[points].T))

    def split(self, members: np.ndarray):
        if len(members) <= LEAF_ROWS:
            return members
        points = [members[0]]
        nearest = self.distances(members, members[:1])[:, 0]
        for _ in range(SPLIT_POINTS - 1):  # each new split point is the row farthest from the others
            points.append(members[int(nearest.argmax())])
            nearest = np.minimum(nearest, self.distances(members, np.array(points[-1:]))[:, 0])
        far = self.distances(members, np.array(points))
        side = far.argmin(1)
        sides = [np.flatnonzero(side == j) for j in np.unique(side)]
        if len(sides) == 1:  # equal rows
            return members
        closest = np.stack([far[rows].min(0) for rows in sides], 1)
        farthest = np.stack([far[rows].max(0) for rows in sides], 1)
        return np.array(points), closest, farthest, [self.split(members[rows]) for rows in sides]

    def search(self, queries: Queries, best: BestRows, node, active: np.ndarray) -> None:
        """Look for the ``active`` queries in all subtrees that may hold rows of their windows."""
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            step = max(1, SCORES_AT_ONCE // max(1, len(node)))
            for at in range(0, len(active), step):
                self.score(queries, best, node, active[at : at + step])
            return
        points, closest, farthest, children = node
        to_points = queries.vectors[active] @ self.vectors[points].T
        norms = self.norm + (queries.vectors[active] ** 2).sum(1)
        to_points = np.sqrt(np.maximum(0, norms[:, None] - 2 * to_points))
        slack = 1e-6 * (1 + np.sqrt(norms))  # far above any rounding error
        for j, child in enumerate(children):
            low = np.maximum(queries.low[active], best.least(active))  # grows as rows are found
            outer = (np.sqrt(np.maximum(0, norms - 2.0 * low)) + slack)[:, None]
            inner = (np.sqrt(np.maximum(0, norms - 2.0 * queries.high[active])) - slack)[:, None]
            nearest = np.maximum(to_points - outer, inner - to_points)
            meets = (closest[:, j] <= to_points + outer) & (farthest[:, j] >= nearest)
            self.search(queries, best, child, active[meets.all(1)])

    def score(self, queries: Queries, best: BestRows, leaf: np.ndarray, active: np.ndarray) -> None:
        scores = (queries.vectors[active] @ self.vectors[leaf].T).astype(np.int64)
        fits = (queries.labels[active][:, None] == self.labels[leaf]) == queries.same_label
        fits &= (scores >= queries.low[active][:, None]) & (scores <= queries.high[active][:, None])
        fits &= queries.rows[active][:, None] != self.rows[leaf]
        best.take(active, scores, fits, self.ids[leaf])


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, anchors: Column, scale: int) -> DataFrame:
    """Usable rows, stored with a row number and components ``floor(scale * x)`` of a common length."""

    def usable(x):
        return x.isNotNull() & (F.abs(x) < F.lit(float("inf")))  # NaN is above every number

    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    whole = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.forall(vector_col, usable)
    kept = rows.filter(whole).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"), vector.alias("vector"),
    )
    stored = settle(kept.withColumn("row", F.monotonically_increasing_id()), "vectors")
    longest, widest = stored.agg(
        F.max(F.size("vector")), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    ).first()
    if (widest or 0) > LARGEST_COMPONENT:
        raise ValueError(f"a vector component exceeds {LARGEST_COMPONENT} after scaling")
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(longest or 0) - F.size("vector"))
    return stored.withColumn("vector", F.concat("vector", missing))


def _matrix(vectors: pa.Array, rows: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


def search(rows: DataFrame, queries: Queries) -> DataFrame:
    """The best ``k`` rows of each query as ``query`` (its position), ``id``, ``score`` and ``rank`` (from 1)."""
    session = rows.sparkSession
    shared = session.sparkContext.broadcast(tuple(vars(queries).values()))  # workers may lack this package

    def best_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(*shared.value)
        best = BestRows(len(queries.rows), queries.k)
        for batch in batches:
            ids, labels, numbers = (batch.column(name).to_numpy() for name in ("id", "label", "row"))
            tree = SplitTree(_matrix(batch.column("vector"), len(batch)), labels, ids, numbers)
            tree.search(queries, best, tree.root, np.arange(len(queries.rows)))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.found()], ["query", "id", "score"])

    # Tasks keep what they found from batch to batch, so few long ones hand on fewer candidates than many short ones.
    tasks = 2 * session.sparkContext.defaultParallelism
    table = rows.select("id", "label", "row", "vector").coalesce(tasks)
    found = table.mapInArrow(best_of_partition, "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= queries.k)


def mine(
    rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
) -> DataFrame:
    """Hard negatives of every row that ``anchors`` selects.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  For each of them the result lists the first ``negatives``
    rows of other labels that score at most as high as the positive and at least
    ``least_percent`` % of it.  Scores are inner products of the vectors
    ``floor(scale * x)``; of equal scores the smaller id comes first.

    Rows with a NULL id, label or vector, or with a component that is NULL, NaN
    or infinite, take no part.  Missing components of shorter vectors count as 0.
    A repeated row is another row, and each copy of an anchor is an anchor.  An
    empty table gives an empty result.
    """
    bound_batches(rows.sparkSession)
    table = integer_vectors(rows, id_col, vector_col, label_col, anchors, scale)
    chosen = table.filter("is_anchor")
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    results = [_mine_block(table, block, positives, negatives, least_percent) for block in (
        chosen.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == n) for n in range(blocks)
    )]
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = rows.sparkSession.createDataFrame([], schema)
    for result in results:
        out = out.union(result)
    return out


def _mine_block(table: DataFrame, block: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    anchors = block.select("id", "label", "row", "vector").toArrow()
    ids, labels, rows = (anchors.column(name).to_numpy() for name in ("id", "label", "row"))
    vectors = _matrix(anchors.column("vector").combine_chunks(), len(anchors))
    ends = np.iinfo(np.int64)
    any_score = np.full(len(ids), ends.min // 4), np.full(len(ids), ends.max // 4)
    near = search(table, Queries(vectors, labels, rows, *any_score, True, positives)).toArrow()
    of, positive, score = (near.column(name).to_numpy() for name in ("query", "id", "score"))
    least = -(-least_percent * score // 100)
    found = search(table, Queries(vectors[of], labels[of], rows[of], least, score, False, negatives))
    windows = {"anchor_id": ids[of], "positive_id": positive, "positive_score": score, "query": np.arange(len(of))}
    pairs = table.sparkSession.createDataFrame(pa.table(windows))
    return settle(
        found.join(pairs, "query").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ),
        "hard-negatives",
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives in the embeddings for every hundredth vector; every seventh vector has its label moved on by one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
