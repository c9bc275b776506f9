"""Choosing and loading landing files.

The landing zone is described by a listing (``path``, ``size_bytes``,
``modified_at``) and the rows read from each file, tagged with their file in
``source_file``.  A listed file that yields no rows could not be read.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tripmart.sources.store import TableStore
from tripmart.sources.tables import TRIP_RECORD_SCHEMA, SchemaMismatchError, read_declared

DEFAULT_BUDGET = 4_000_000
#: Landing files that are tried at the same time.
FILES_AT_ONCE = 16


class NoReadableFileError(RuntimeError):
    """None of the listed landing files could be read."""


def read_landing_files(spark, paths, fmt: str = "parquet", schema=None) -> DataFrame:
    """Rows of the given landing files, tagged with their file in ``source_file``.

    A file that is missing or breaks anywhere yields no rows at all and so counts
    as unreadable in ``budget_plan``.  To find these, each file is first read
    in full by a job of its own, several at a time; the others are then read
    by one distributed scan.  Without ``schema``, a readable file is needed to
    tell the columns, or NoReadableFileError is raised.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)

    def readable(path: str) -> bool:
        try:
            reader.load(path).write.format("noop").mode("overwrite").save()
        except (PySparkException, Py4JJavaError):
            return False
        return True

    paths = list(paths)
    with ThreadPoolExecutor(max_workers=FILES_AT_ONCE) as pool:
        whole = [path for path, good in zip(paths, pool.map(readable, paths)) if good]
    if whole:
        rows = reader.load(whole)
    elif schema is not None:
        rows = spark.createDataFrame([], schema)
    else:
        raise NoReadableFileError("no landing file could be read")
    return rows.withColumn("source_file", F.input_file_name())


def landing_file_problem(spark, name: str, path: str) -> str | None:
    """Why the landing file at ``path`` cannot be loaded, or None; the file is read to its end.

    It must have the declared columns and types, and every row must carry the
    file's listed ``name`` in ``source_file``.
    """
    seen = Observation()
    try:
        rows = read_declared(spark, path, TRIP_RECORD_SCHEMA)
        strange = F.count_if(~F.col("source_file").eqNullSafe(F.lit(name))).alias("strange")
        rows.observe(seen, strange).write.format("noop").mode("overwrite").save()
    except Py4JJavaError as error:
        return error.java_exception.toString()
    except (PySparkException, SchemaMismatchError) as error:
        return str(error)
    return f"{seen.get['strange']} rows name another file" if seen.get["strange"] else None


def landing_file_problems(spark, files: dict[str, str]) -> dict[str, str | None]:
    """:func:`landing_file_problem` of each file (listed name -> path), several files at a time."""
    with ThreadPoolExecutor(max_workers=FILES_AT_ONCE) as pool:
        return dict(zip(files, pool.map(lambda item: landing_file_problem(spark, *item), files.items())))


def file_row_counts(rows: DataFrame) -> DataFrame:
    """Rows per landing file (``source_file``, ``file_rows``)."""
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_rows"))


def budget_plan(listing: DataFrame, rows: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Status of every listed file when whole files are taken in path order up to a row budget.

    A readable file is ``taken`` and its rows count towards the running
    total; an unreadable one is ``skipped``; once the total reaches the
    budget, every later file is ``not_read``.  The first readable file is
    always taken, even with budget 0, and the file that crosses the budget
    is taken whole.

    The walk is a running sum over the listing in path order.  The listing
    has one row per file (metadata, not trip rows), so ordering it in one
    window partition is cheap; the per-file row counts come from a
    distributed aggregate joined to it.
    """
    counted = listing.select("path").join(
        file_row_counts(rows).withColumnRenamed("source_file", "path"), "path", "left"
    )
    w = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    readable_rows = F.coalesce(F.col("file_rows"), F.lit(0))
    before = counted.withColumns(
        {
            "rows_before": F.coalesce(F.sum(readable_rows).over(w), F.lit(0)),
            "readable_before": F.coalesce(F.count("file_rows").over(w), F.lit(0)),
            "file_order": F.row_number().over(Window.orderBy("path")).cast("int"),
        }
    )
    stopped = (F.col("readable_before") > 0) & (F.col("rows_before") >= F.lit(int(budget)))
    status = (
        F.when(stopped, F.lit("not_read"))
        .when(F.col("file_rows").isNull(), F.lit("skipped"))
        .otherwise(F.lit("taken"))
    )
    taken = status == F.lit("taken")
    return before.select(
        "path",
        "file_order",
        status.alias("status"),
        F.when(taken, F.col("file_rows")).cast("bigint").alias("row_count"),
        F.when(taken, F.col("rows_before") + F.col("file_rows")).cast("bigint").alias("running_total"),
    )


def rows_of_taken_files(plan: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of the taken files (a semi-join on the file path), duplicates kept."""
    taken = plan.filter(F.col("status") == "taken").select(F.col("path").alias("source_file"))
    return rows.join(taken, "source_file", "left_semi").select(*rows.columns)


def ingest_to_budget(listing: DataFrame, rows: DataFrame, budget: int = DEFAULT_BUDGET):
    """Plan the budgeted load and return ``(plan, rows_to_load, skipped)``.

    ``skipped`` is a DataFrame of the unreadable paths.  Raises
    NoReadableFileError when no listed file is readable.
    """
    plan = budget_plan(listing, rows, budget)
    taken = plan.agg(F.count_if(F.col("status") == "taken").alias("taken")).first().taken
    if taken == 0:
        raise NoReadableFileError("no listed landing file could be read")
    skipped = plan.filter(F.col("status") == "skipped").select("path")
    return plan, rows_of_taken_files(plan, rows), skipped


# -- incremental, exactly-once file loads -----------------------------------

LOAD_LOG = "bronze_file_loads"


def loaded_files(store: TableStore, log_name: str = LOAD_LOG) -> DataFrame | None:
    return store.read(log_name) if store.exists(log_name) else None


def committed_rows(store: TableStore, table: str, log_name: str = LOAD_LOG) -> DataFrame | None:
    """Rows of ``table`` whose file has a load-log entry naming their load.

    Rows of a load that stopped before its log entries were written are
    invisible, file by file: the semi-join on (``_load_id``, file) keeps a
    row only when its own file's entry exists, and dynamic partition pruning
    on ``_load_id`` (the table's partition column) limits the scan to
    committed loads.
    """
    log = loaded_files(store, log_name)
    if log is None or not store.exists(table):
        return None
    data = store.read(table)
    committed = log.select("_load_id", F.col("path").alias("source_file")).distinct()
    return data.join(committed, ["_load_id", "source_file"], "left_semi")


def ingest_new_files(store: TableStore, listing: DataFrame, rows: DataFrame,
                     table: str = "bronze_incremental", source: str = "taxis",
                     log_name: str = LOAD_LOG) -> int:
    """Append the rows of listed files not yet loaded; return the number of files loaded.

    Protocol (write, then commit):

    1. Pending files are the listed, readable files with no entry in the
       load log.  Unreadable files get no entry, so later runs retry them.
    2. Their rows are appended to ``table`` under a new partition
       ``_load_id=<id>``; the append never touches earlier loads.
    3. Only then is one log entry per file appended, naming ``_load_id``,
       as a single file.

    Readers go through ``committed_rows``, which ignores partitions without
    log entries.  A run stopped anywhere before step 3 leaves its rows
    invisible and its files pending, so the next run loads them again under
    a new id; a run stopped after step 3 has finished.  Every readable file
    therefore becomes visible exactly once.
    """
    log = loaded_files(store, log_name)
    readable = listing.select("path").join(
        file_row_counts(rows).withColumnRenamed("source_file", "path"), "path", "inner"
    )
    pending = readable if log is None else readable.join(log.select("path"), "path", "left_anti")
    pending = pending.checkpoint()
    if pending.isEmpty():
        return 0
    load_id = uuid.uuid4().hex
    batch = (
        rows.join(pending.select(F.col("path").alias("source_file")), "source_file", "left_semi")
        .select(*rows.columns)
        .withColumn("_source", F.lit(source))
        .withColumn("_load_id", F.lit(load_id))
    )
    batch.write.mode("append").partitionBy("_load_id").parquet(store.path(table))
    entries = pending.select(
        "path",
        F.col("file_rows").alias("row_count"),
        F.lit(load_id).alias("_load_id"),
        F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp").alias("loaded_at"),
    )
    store.append(entries.coalesce(1), log_name)
    return pending.count()
