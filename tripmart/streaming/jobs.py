"""Structured Streaming versions of the refresh and scoring jobs.

Every stream keeps its progress in a checkpoint under the shared checkpoint
folder (``spark.checkpoint.dir``; a folder in the table store when the
session leaves it unset) and writes through a sink with exactly-once
semantics:

* file sinks (Parquet with a commit log) for append-only outputs, so a
  restart after a stop at any point neither loses nor repeats rows;
* ``foreachBatch`` replacing a small result table for aggregates kept in
  Spark's state store (complete output mode), which is idempotent when a
  batch is replayed.

The jobs run with ``trigger(availableNow=True)``: they process everything
that has arrived, in micro-batches, and stop; run on a schedule, or with a
processing-time trigger, they keep the tables current.  Each job returns its
output table as of the end of the run.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import quality as Q
from tripmart.operators import cleaning as C
from tripmart.operators import marts as M
from tripmart.operators import pricing as P
from tripmart.sources.store import TableStore
from tripmart.sources.tables import (
    FARE_REQUEST_SCHEMA,
    RAW_COLUMNS,
    TRIP_RECORD_SCHEMA,
)

MAX_FILES_PER_TRIGGER = 16


def stream_checkpoint(store: TableStore, name: str) -> str:
    """Stable checkpoint folder of one stream of one source namespace.

    It must survive the application, so it is derived from the configured
    folder itself (not from the per-application folder Spark creates in it).
    """
    base = store.spark.conf.get("spark.checkpoint.dir", None) or store.path("_checkpoints")
    digest = hashlib.sha1(store.root.encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/tripmart/streams/{os.path.basename(store.root)}_{digest}/{name}"


def read_landing_stream(spark: SparkSession, data_dir: str, name: str, schema,
                        pattern: str | None = None) -> DataFrame:
    """Stream the files of one landing table as they appear in ``data_dir``.

    A table that is a folder of part files is streamed from that folder.
    Otherwise ``pattern`` selects its files by name (default
    ``<name>.parquet``; a landing folder that receives one file per delivery
    passes a glob such as ``trip_records-*.parquet``).
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    found = table.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(table)
    if pattern is None and found and found[0].isDirectory():
        return reader.parquet(f"{data_dir}/{name}.parquet")
    return reader.option("pathGlobFilter", pattern or f"{name}.parquet").parquet(data_dir)


def _run(writer, store: TableStore, name: str) -> None:
    query = (
        writer.option("checkpointLocation", stream_checkpoint(store, name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _append_to_files(df: DataFrame, store: TableStore, table: str) -> None:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    _run(df.writeStream.format("parquet").option("path", store.path(table)), store, table)


def _replace_each_batch(df: DataFrame, store: TableStore, table: str, name: str,
                        keep_schema: bool = False) -> None:
    """Write a complete-mode aggregate by replacing ``table`` with every batch's result."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        if keep_schema:
            store.replace_keeping_schema(batch, table)
        else:
            store.replace(batch, table)

    _run(df.writeStream.outputMode("complete").foreachBatch(replace), store, name)


# -- bronze and silver ---------------------------------------------------------


def run_bronze_stream(spark: SparkSession, data_dir: str, source: str = "taxis",
                      pattern: str | None = None) -> TableStore:
    store = TableStore.for_source(spark, data_dir)
    raw = read_landing_stream(spark, data_dir, "trip_records", TRIP_RECORD_SCHEMA, pattern)
    _append_to_files(raw.withColumn("_source", F.lit(source)), store, "bronze_stream")
    return store


def stream_bronze_ingest(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Append arriving raw trips to bronze, exactly once across stops and restarts."""
    store = run_bronze_stream(spark, data_dir, pattern=pattern)
    return store.read("bronze_stream").select(*RAW_COLUMNS, "_source")


def stream_silver_refresh(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Clean and enrich bronze rows as they arrive; each row is handled on its own.

    The bronze stream runs first; its file-sink output is itself streamed, so
    silver only sees committed bronze files.
    """
    store = run_bronze_stream(spark, data_dir, pattern=pattern)
    bronze_schema = store.schema("bronze_stream")
    bronze = (
        spark.readStream.schema(bronze_schema)
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .parquet(store.path("bronze_stream"))
    )
    _append_to_files(C.silver_trips(bronze), store, "silver_stream")
    silver_columns = RAW_COLUMNS + [c for c in C.silver_trips(store.read("bronze_stream")).columns
                                    if c not in RAW_COLUMNS and c != "_source"]
    return store.read("silver_stream").select(*silver_columns)


# -- aggregates --------------------------------------------------------------------


def stream_gold_by_hour(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Maintain the gold hourly demand table as trips stream in, late trips included.

    No watermark drops rows: a trip received weeks after pickup still updates
    its group.  The state holds one aggregate buffer per hour slot (a few
    thousand a year), and each batch replaces the rows of ``gold_by_hour``
    (under its stored schema) with the current aggregates, the same rows the
    batch job writes for the same input.
    """
    store = TableStore.for_source(spark, data_dir)
    raw = read_landing_stream(spark, data_dir, "trip_records", TRIP_RECORD_SCHEMA, pattern)
    _replace_each_batch(M.gold_by_hour(C.silver_trips(raw)), store, "gold_by_hour",
                        "gold_by_hour_stream", keep_schema=True)
    return store.read("gold_by_hour")


def stream_quality_funnel(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Running funnel counts over every raw row that has arrived."""
    store = TableStore.for_source(spark, data_dir)
    raw = read_landing_stream(spark, data_dir, "trip_records", TRIP_RECORD_SCHEMA, pattern)
    rules = Q.stage_rules()
    counts = raw.agg(*[F.count_if(rules[s]).alias(s) for s in Q.FUNNEL_STAGES])

    def replace(batch: DataFrame, batch_id: int) -> None:
        store.replace(funnel_rows(batch), "quality_funnel_stream")

    _run(counts.writeStream.outputMode("complete").foreachBatch(replace), store, "quality_funnel_stream")
    return store.read("quality_funnel_stream")


def funnel_rows(counts: DataFrame) -> DataFrame:
    """Unpivot one row of stage counts into the four funnel rows."""
    rows = []
    previous = None
    for order, stage in enumerate(Q.FUNNEL_STAGES, start=1):
        removed = F.lit(0).cast("bigint") if previous is None else F.col(previous) - F.col(stage)
        rows.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(order).alias("stage_order"),
                F.col(stage).cast("bigint").alias("rows_left"),
                removed.cast("bigint").alias("rows_removed"),
            )
        )
        previous = stage
    return counts.select(F.inline(F.array(*rows)))


LATE_AFTER = "24 hours"


def stream_hourly_pickups_watermarked(spark: SparkSession, data_dir: str,
                                      pattern: str | None = None) -> DataFrame:
    """Hourly pickup counts by event time, with rows received over a day after the hour counted as late.

    Three queries share the raw stream:

    * ``hourly_pickups``: on-time and late counts per UTC pickup hour, kept in
      state (one small buffer per hour) and replaced every batch; no row is
      dropped, so the counts are exact whatever the arrival order;
    * ``hourly_pickups_closed``: on-time counts per hour emitted once, in
      append mode, when the pickup-time watermark passes a day after the
      hour's end.  A pickup dated after its own receipt comes from a wrong clock;
      it is left out here, so that it cannot close the hours before it;
    * ``late_pickups``: every late row, appended to a side table.
    """
    store = TableStore.for_source(spark, data_dir)
    raw = read_landing_stream(spark, data_dir, "trip_records", TRIP_RECORD_SCHEMA, pattern)
    timed = raw.filter(F.col("pickup_datetime").isNotNull()).withColumn(
        "window", F.window("pickup_datetime", "1 hour")
    )
    is_late = F.col("received_at") > F.col("window.end") + F.expr(f"INTERVAL {LATE_AFTER}")
    marked = timed.withColumn("is_late", is_late)

    counts = marked.groupBy(F.col("window.start").alias("window_start")).agg(
        F.count_if(~F.col("is_late")).alias("on_time"),
        F.count_if("is_late").alias("late"),
    )
    _replace_each_batch(counts, store, "hourly_pickups", "hourly_pickups")

    closed = (
        marked.filter(~F.col("is_late") & (F.col("pickup_datetime") <= F.col("received_at")))
        .withWatermark("pickup_datetime", LATE_AFTER)
        .groupBy(F.window("pickup_datetime", "1 hour"))
        .agg(F.count(F.lit(1)).alias("on_time"))
        .select(F.col("window.start").alias("window_start"), "on_time")
    )
    _run(
        closed.writeStream.outputMode("append").format("parquet").option(
            "path", store.path("hourly_pickups_closed")
        ),
        store,
        "hourly_pickups_closed",
    )
    _append_to_files(
        marked.filter("is_late").select(*RAW_COLUMNS, F.col("window.start").alias("window_start")),
        store,
        "late_pickups",
    )
    return store.read("hourly_pickups").select("window_start", "on_time", "late")


# -- scoring --------------------------------------------------------------------------


def stream_score_fare_requests(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Answer logged scoring requests as they arrive, each request id once.

    Repeated log rows are dropped by request id in the state store; replies
    (with the body of malformed requests, the quarantine) go through a file
    sink, so a restart never answers a request twice.
    """
    from tripmart.plans.pricing_jobs import production_model

    store = TableStore.for_source(spark, data_dir)
    model = production_model(spark, data_dir)
    requests = read_landing_stream(spark, data_dir, "fare_requests", FARE_REQUEST_SCHEMA, pattern)
    distinct = requests.dropDuplicates(["request_id"])
    replies = P.answer_requests(model, distinct, dedupe=False, keep=("sent_at", "client_ref", "body"))
    _append_to_files(replies, store, "fare_request_replies_stream")
    store.replace(quarantined_requests(store), "fare_requests_quarantine_stream")
    return store.read("fare_request_replies_stream").select("request_id", "status", "predictions")


def quarantined_requests(store: TableStore) -> DataFrame:
    """Malformed requests answered by the scoring stream, with their bodies."""
    return (
        store.read("fare_request_replies_stream")
        .filter(F.col("status") == "malformed")
        .select("request_id", "sent_at", "client_ref", "body")
    )


# -- DuckDB statements of the results once a stream has caught up ---------------

STREAM_BRONZE_INGEST_SQL = "SELECT *, 'taxis' AS _source FROM trip_records"

STREAM_HOURLY_PICKUPS_SQL = """
SELECT window_start,
       count(*) FILTER (WHERE NOT late) AS on_time,
       count(*) FILTER (WHERE late) AS late
FROM (
  SELECT to_timestamp((epoch_us(pickup_datetime) // 3600000000) * 3600) AS window_start,
         epoch_us(received_at) > (epoch_us(pickup_datetime) // 3600000000) * 3600000000
                                 + 3600000000 + 86400000000 AS late
  FROM trip_records
  WHERE pickup_datetime IS NOT NULL
)
GROUP BY window_start
"""
