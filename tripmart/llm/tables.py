"""Helpers shared by the corpus operators: stored intermediate tables and lookups by key."""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.store import checkpoint_dir

#: Bytes of text that Spark hands to a Python worker at once.
BATCH_BYTES = 8 * 2**20
#: More rows than any file has.
FILE_ROWS = 2**40
#: Session option: remove the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables that this process has stored; no other folder is ever removed.
STORED_HERE: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` in the shared checkpoint folder; no two calls give the same."""
    home = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{checkpoint_dir(spark, f'{home}/checkpoints')}/tripmart/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query run inside as soon as it ends, not when its plan is collected as garbage."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def settle(df: DataFrame, name: str, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and return the stored table.

    Lineage ends here: a lost executor costs a re-read, and values such as row
    numbers stay what they were when first computed.  Nothing reads its shuffle
    files again, so they go at once and only one step's take disk.  Tasks hold a row group in
    memory while they write it; tables with whole texts can ask for smaller ones.
    """
    path = scratch_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.options(**({"parquet.block.size": row_group_bytes} if row_group_bytes else {})).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    STORED_HERE[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables from :func:`settle` that nothing will read again; other tables stay as they are."""
    for table in tables:
        if path := STORED_HERE.pop(table, None):
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(docs: DataFrame, id_col: str, plain_read: bool = False) -> DataFrame:
    """``docs`` with ``_row``: the id and a row number, which tells rows apart that share an id.

    Rows are stored once more for their numbers to last.  A ``plain_read`` of Parquet files, each row of which
    stands in one place of one file, needs no second copy: that place is the number.
    """
    number = F.monotonically_increasing_id()
    if plain_read and (placed := _with_places(docs)) is not None:
        return placed.withColumn("_row", F.struct(F.col(id_col).alias("id"), F.col("_place").alias("number"))).drop("_place")
    return settle(docs.withColumn("_row", F.struct(F.col(id_col).alias("id"), number.alias("number"))), "numbered")


def _with_places(docs: DataFrame) -> DataFrame | None:
    """``docs`` with ``_place``, a number made of a row's file and its place there; None if the rows come from no file."""
    try:
        paths = docs.select(F.col("_metadata.file_path").alias("_file")).distinct()
        placed = docs.withColumns({"_file": F.col("_metadata.file_path"), "_place": F.col("_metadata.row_index")})
    except AnalysisException:
        return None
    firsts = [(path, n * FILE_ROWS) for n, path in enumerate(sorted(row[0] for row in paths.collect()))]
    files = docs.sparkSession.createDataFrame(firsts, "_file string, _first long")
    return placed.join(F.broadcast(files), "_file").withColumn("_place", F.col("_first") + F.col("_place")).drop("_file", "_first")


def without_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The :func:`numbered` rows whose ``_row`` is not in ``gone``, without that column."""
    gone = gone.select(F.col("_row.number").alias("_number"))
    return rows.withColumn("_number", F.col("_row.number")).join(gone, "_number", "left_anti").drop("_number", "_row")


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table`` (one row per key) so that hot keys can be split.

    Adaptive execution splits a skewed partition only if both sides were dealt
    out for the join itself.  A table that was just grouped by ``keys`` is not,
    so the join also compares a hash of the keys, for which both sides move.
    """
    spread = F.xxhash64(*keys)
    return rows.withColumn("_spread", spread).join(
        table.withColumn("_spread", spread), [*keys, "_spread"], how
    ).drop("_spread")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Limit batches for Python workers by size, since 10,000 long texts at once take much memory.

    This sets a session option, and only if the session has none of its own.
    """
    option = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(option, None) is None:
        spark.conf.set(option, str(BATCH_BYTES))


def bounded_sample(rows: DataFrame, size: int, key: str) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of ``key``: the same rows on every run."""
    total = rows.count()
    if total <= size:
        return rows
    slots = 2**31
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(slots)) < int(slots * size / total))


def portions(texts: pd.Series, characters: int) -> Iterator[pd.Series]:
    """The texts of a batch in portions of about ``characters``, which bounds what a task makes from them at once."""
    sizes = texts.map(lambda text: len(text or "") + 1, na_action=None).cumsum() // characters
    for _, portion in texts.groupby(sizes.to_numpy(), sort=False):
        yield portion
