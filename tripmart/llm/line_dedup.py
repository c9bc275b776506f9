"""Removal of repeated line runs.

Every text is a sequence of lines.  Suffixes of these sequences are ranked by
prefix doubling: ranks of single lines first, then of pairs of ranks 1, 2, 4 ...
lines apart, each round a distributed sort.  Suffixes of equal rank share that
many lines, which makes them an interval of the suffix array.  A run of lines
with enough words that also stands in an earlier place is deleted; the first
copy stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import documents, look_up, numbered, settle

#: A repeated run is deleted if it has so many words.
MIN_WORDS = 50
DOC = ["doc"]


def _ranked(rows: DataFrame, content: list[str], name: str) -> DataFrame:
    """Keep the rows whose ``content`` occurs more than once and add its ``rank`` in sorted order."""
    repeated = rows.groupBy(*content).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = settle(
        repeated.repartitionByRange(parts, *content).sortWithinPartitions(*content)
        .withColumn("rank", F.monotonically_increasing_id()),
        f"{name}-ranks",
    )
    return settle(look_up(rows, ranks, content).select(*DOC, "at", "rank"), name)


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs with ``min_words`` words from each first line and up to each last line.

    Every repeated run with enough words is covered by such runs inside it.
    """
    before = Window.partitionBy(*DOC).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.withColumn("from", F.coalesce(F.sum("words").over(before), F.lit(0))).withColumn("to", F.col("from") + F.col("words"))

    def nearest(asked: Column, offered: Column, order: list[Column]) -> DataFrame:
        """For each line the place of the line nearest in ``order`` whose ``offered`` words reach ``asked``."""
        both = placed.select(*DOC, F.explode(F.array(
            F.struct(offered.alias("words"), F.lit(0).alias("asks"), "at"), F.struct(asked.alias("words"), F.lit(1).alias("asks"), "at")
        )).alias("x")).select(*DOC, "x.*")
        seen = Window.partitionBy(*DOC).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        other = F.last(F.when(F.col("asks") == 0, F.col("at")), ignorenulls=True).over(seen)
        return both.withColumn("other", other).filter("asks = 1 and other is not null")

    ends = nearest(F.col("from") + min_words, F.col("to"), [F.desc("words"), F.col("asks"), F.desc("at")])
    starts = nearest(F.col("to") - min_words, F.col("from"), [F.col("words"), F.col("asks"), F.col("at")])
    return (
        ends.select(*DOC, "at", (F.col("other") - F.col("at") + 1).alias("lines"))
        .union(starts.select(*DOC, F.col("other").alias("at"), (F.col("at") - F.col("other") + 1).alias("lines")))
        .distinct()
    )


def repeated_lines(rows: DataFrame, doc_col: str, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Places of all lines that belong to a later copy of a run, as ``doc`` and ``at``.

    ``doc_col`` tells the rows apart and gives the order of the copies.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = settle(
        rows.select(F.col(doc_col).alias("doc"), F.posexplode(F.split(text, "\n")).alias("at", "text"))
        .select(*DOC, "at", F.unhex(F.md5("text")).alias("line"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")),
        "lines",
    )
    ranks = _ranked(lines, ["line"], "suffixes")
    alive = ranks.select(*DOC, "at")
    runs = settle(_windows(lines, min_words).join(alive, [*DOC, "at"], "left_semi"), "runs")
    longest = runs.agg(F.max("lines")).first()[0] or 0
    named, size = [], 1
    while size <= longest and not ranks.isEmpty():
        # A run of up to 2 * size lines is named by the ranks of its first and its last ``size`` lines.
        own = runs.filter(F.col("lines").between(size, 2 * size - 1)).withColumn("tail", F.col("at") + F.col("lines") - size)
        tails = ranks.select(*DOC, F.col("at").alias("tail"), F.col("rank").alias("last"))
        named.append(own.join(ranks.withColumnRenamed("rank", "first"), [*DOC, "at"]).join(tails, [*DOC, "tail"]))
        if 2 * size <= longest:
            after = ranks.select(*DOC, (F.col("at") - size).alias("at"), F.col("rank").alias("next"))
            pairs = ranks.withColumnRenamed("rank", "head").join(after, [*DOC, "at"])
            ranks = _ranked(pairs, ["head", "next"], "suffixes")
        size *= 2
    if not named:
        return alive.limit(0)
    all_runs = named[0]
    for more in named[1:]:
        all_runs = all_runs.unionByName(more)
    all_runs = settle(all_runs.select(*DOC, "at", "lines", "first", "last"), "named-runs")
    content = ["lines", "first", "last"]
    copies = all_runs.groupBy(*content).agg(F.min(F.struct(*DOC, "at")).alias("origin"), F.count("*").alias("n")).filter("n > 1")
    here = F.struct(*DOC, "at")
    overlaps = (F.col("doc") == F.col("origin.doc")) & (F.col("at") < F.col("origin.at") + F.col("lines"))
    later = look_up(all_runs, copies.drop("n"), content).filter((here > F.col("origin")) & ~overlaps)
    return later.select(*DOC, F.explode(F.sequence("at", F.col("at") + F.col("lines") - 1)).alias("at")).distinct()


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the ascending places ``gone``: the stretches between these places, in a row."""

    def stretch(k: Column) -> Column:
        first = F.when(k == 0, 0).otherwise(F.get(gone, k - 1) + 1)
        return F.slice(lines, first + 1, F.coalesce(F.get(gone, k), F.size(lines)) - first)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch))


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from the text.

    Adds ``n_lines`` and ``n_removed``.  Copies are ordered by id.  NULL texts
    stay NULL, with no line removed.  A repeated row is a text of its own, so a run in
    it is a later copy.  Columns of ``docs`` with the new names are replaced.
    """
    rows = numbered(docs, id_col)
    gone = repeated_lines(rows, "_row", text_col, min_words).groupBy(*DOC).agg(F.sort_array(F.collect_set("at")).alias("_gone"))
    joined = rows.withColumn("_number", F.col("_row.number")).join(
        gone.select(F.col("doc.number").alias("_number"), "_gone"), "_number", "left"
    )
    # The text is split once, as the only element of an array, and not for every stretch.
    kept = F.transform(F.array(F.split(text_col, "\n")), lambda lines: _without(lines, F.col("_gone")))[0]
    return joined.withColumns(
        {
            "n_lines": F.size(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")),
            "n_removed": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")),
            text_col: F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")),
        }
    ).drop("_number", "_row", "_gone")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with repeated line runs deleted."""
    return drop_repeated_runs(documents(spark, data_dir).select("doc_id", "text"))
