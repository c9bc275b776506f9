"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import look_up, settle


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (``a``, ``b``) can reach, as ``node`` and ``component``.

    In each round a node takes the smallest label among its neighbours and then
    the label of that label, so long chains shorten by half or more per round.
    """
    edges = settle(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = settle(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        .withColumn("component", F.least("node", "component")),
        "labels",
    )
    while True:
        by_neighbour = look_up(edges.withColumnRenamed("b", "node"), labels, ["node"])
        near = by_neighbour.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = settle(look_up(hooked, jump, ["next"]), "labels")
        labels = moved.select("node", F.least("next", "further").alias("component"))
        if moved.filter("least(next, further) <> old").isEmpty():
            return labels
