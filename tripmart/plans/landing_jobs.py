"""Landing-zone jobs: budgeted and incremental file loads, caps, delivery reports, dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import deliveries as D
from tripmart.operators import reports as R
from tripmart.operators import sampling as S
from tripmart.plans.layers import write_bronze
from tripmart.sources import landing as LZ
from tripmart.sources.store import TableStore, checkpoint_dir
from tripmart.sources.tables import RAW_COLUMNS, TRIP_RECORD_SCHEMA, read_table, trip_records

ROW_CAP = 5_000_000


def ingest_files_to_budget(spark: SparkSession, data_dir: str, budget: int = LZ.DEFAULT_BUDGET) -> DataFrame:
    """Status of each landing file when whole files are loaded in path order up to a row budget.

    The rows of the taken files are stored as the budgeted bronze input; the
    skipped (unreadable) paths are stored as a report.
    """
    store = TableStore.for_source(spark, data_dir)
    plan, rows, skipped = LZ.ingest_to_budget(
        read_table(spark, data_dir, "trip_files"), trip_records(spark, data_dir), budget
    )
    store.replace(rows, "budgeted_input")
    store.replace(skipped, "skipped_files")
    return plan


def load_landing_files(store: TableStore, files: dict[str, str], source: str = "taxis") -> DataFrame:
    """Replace bronze by the rows of all readable landing files; report what each file gave.

    ``files`` maps listed names to paths.  Each file is first read to its end on its
    own.  One that fails anywhere gives no row and does not stop the others; its
    reason is stored in ``bronze_file_report``.  Without a readable file the load
    fails and bronze stays as it was.  Counts are taken from bronze as read back.
    """
    spark = store.spark
    problems = LZ.landing_file_problems(spark, files)
    readable = [path for name, path in files.items() if problems[name] is None]
    if not readable:
        raise LZ.NoReadableFileError("no landing file could be read")
    write_bronze(store, spark.read.schema(TRIP_RECORD_SCHEMA).parquet(*readable), source)
    report = spark.createDataFrame(
        [(name, "loaded" if why is None else "skipped", why) for name, why in problems.items()],
        "path string, status string, reason string",
    )
    counts = LZ.file_row_counts(store.read("bronze")).withColumnRenamed("source_file", "path")
    rows = F.coalesce("file_rows", F.lit(0)).alias("row_count")
    store.replace(report.join(counts, "path", "left").select("path", "status", rows, "reason"), "bronze_file_report")
    return store.read("bronze_file_report").select("path", "status", "row_count")


def ingest_new_files_incremental(spark: SparkSession, data_dir: str, source: str = "taxis") -> DataFrame:
    """Append rows of landing files not loaded before to bronze; return the committed bronze rows."""
    store = TableStore.for_source(spark, data_dir)
    checkpoint_dir(spark, store.path("_checkpoints"))
    LZ.ingest_new_files(
        store, read_table(spark, data_dir, "trip_files"), trip_records(spark, data_dir),
        table="bronze_incremental", source=source,
    )
    rows = LZ.committed_rows(store, "bronze_incremental")
    if rows is None:  # no file has been readable yet
        rows = trip_records(spark, data_dir).limit(0).withColumn("_source", F.lit(source))
    return rows.select(*RAW_COLUMNS, "_source")


def row_cap(spark: SparkSession, data_dir: str, n: int = ROW_CAP, order_by=None) -> DataFrame:
    """At most n raw rows, the first n by ``order_by`` if given, stored as the capped input.

    No task handles more than its share of the rows, neither when they are
    capped nor when they are written.
    """
    store = TableStore.for_source(spark, data_dir)
    store.replace(S.row_cap(trip_records(spark, data_dir), n, order_by), "capped_trip_records")
    return store.read("capped_trip_records").select(*RAW_COLUMNS)


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered more than once, with copies, deliveries, files and a content check."""
    return D.duplicate_trip_report(trip_records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness of deliveries by pickup month and store-and-forward flag."""
    return R.late_arrival_report(trip_records(spark, data_dir))


def upsert_trips(store: TableStore, incoming: DataFrame, table: str = "trips",
                 ledger: str = "trip_deliveries") -> None:
    """Merge raw rows into the one-row-per-trip table (latest delivery wins).

    The table and its delivery ledger are each rebuilt from their stored
    version and the incoming rows.  When stored tables take part, the
    results are checkpointed to the session's shared checkpoint folder first,
    so no write reads the files it overwrites.  Either write can be repeated
    alone after a stop: the merge of a table with rows it already holds
    gives the same table.
    """
    stored = store.read(table) if store.exists(table) else None
    stored_ledger = store.read(ledger) if store.exists(ledger) else None
    trips, deliveries = D.merge_latest(stored, stored_ledger, incoming)
    if stored is not None or stored_ledger is not None:
        checkpoint_dir(store.spark, store.path("_checkpoints"))
        trips, deliveries = trips.checkpoint(), deliveries.checkpoint()
    store.replace(deliveries, ledger)
    store.replace(trips, table)


def dedupe_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip id, the latest delivery, with the number of delivered rows."""
    store = TableStore.for_source(spark, data_dir)
    upsert_trips(store, trip_records(spark, data_dir))
    return store.read("trips").select(*RAW_COLUMNS, F.col("deliveries").cast("bigint"))


# -- DuckDB statements of the same results -------------------------------------

DUPLICATE_TRIP_REPORT_SQL = f"""
SELECT trip_id, count(*) AS copies, count(DISTINCT received_at) AS deliveries,
       count(DISTINCT source_file) AS files, min(received_at) AS first_received,
       max(received_at) AS last_received,
       count(DISTINCT struct_pack({", ".join(D.CONTENT_COLUMNS)})) > 1 AS content_differs
FROM trip_records
GROUP BY trip_id
HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT pickup_year, pickup_month, store_and_fwd_flag, count(*) AS trips,
       count(*) FILTER (WHERE lag_hours > 24) AS late_1d,
       count(*) FILTER (WHERE lag_hours > 168) AS late_7d,
       max(lag_hours) AS max_lag_hours,
       count(*) FILTER (WHERE received_month > pickup_year * 12 + pickup_month) AS received_next_month
FROM (
  SELECT CAST(year(pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS pickup_year,
         CAST(month(pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS pickup_month,
         store_and_fwd_flag,
         (epoch_us(received_at) - epoch_us(dropoff_datetime)) / 3.6e9 AS lag_hours,
         year(received_at AT TIME ZONE 'UTC') * 12 + month(received_at AT TIME ZONE 'UTC')
             AS received_month
  FROM trip_records
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
)
GROUP BY ALL
"""

DEDUPE_TRIP_RECORDS_SQL = f"""
SELECT {", ".join(f"latest.{c} AS {c}" for c in RAW_COLUMNS)}, deliveries
FROM (
  SELECT trip_id AS id, arg_max(r, received_at) AS latest, count(*) AS deliveries
  FROM (SELECT trip_id, received_at, struct_pack({", ".join(RAW_COLUMNS)}) AS r FROM trip_records)
  GROUP BY trip_id
)
"""

INGEST_FILES_TO_BUDGET_SQL = """
WITH counted AS (
  SELECT f.path, c.n AS file_rows
  FROM trip_files f
  LEFT JOIN (SELECT source_file, count(*) AS n FROM trip_records GROUP BY source_file) c
    ON c.source_file = f.path
), walked AS (
  SELECT path, file_rows,
         CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS file_order,
         COALESCE(sum(COALESCE(file_rows, 0)) OVER (ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING
                                                    AND 1 PRECEDING), 0) AS rows_before,
         COALESCE(count(file_rows) OVER (ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING
                                         AND 1 PRECEDING), 0) AS readable_before
  FROM counted
), marked AS (
  SELECT *, CASE WHEN readable_before > 0 AND rows_before >= 4000000 THEN 'not_read'
                 WHEN file_rows IS NULL THEN 'skipped' ELSE 'taken' END AS status
  FROM walked
)
SELECT path, file_order, status,
       CAST(CASE WHEN status = 'taken' THEN file_rows END AS BIGINT) AS row_count,
       CAST(CASE WHEN status = 'taken' THEN rows_before + file_rows END AS BIGINT) AS running_total
FROM marked
"""

ROW_CAP_SQL = """
SELECT * FROM trip_records LIMIT 5000000
"""

INGEST_NEW_FILES_INCREMENTAL_SQL = """
SELECT r.*, 'taxis' AS _source
FROM trip_records r
WHERE r.source_file IN (SELECT path FROM trip_files)
"""
