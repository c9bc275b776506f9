"""Streams once caught up equal the batch results; a restart adds nothing."""

from __future__ import annotations

import pytest

from tripmart.plans import layers as L
from tripmart.streaming import jobs as J

from sqlcheck import assert_same

CASES = [
    (J.stream_bronze_ingest, J.STREAM_BRONZE_INGEST_SQL),
    (J.stream_silver_refresh, L.SILVER_TRIPS_SQL),
    (J.stream_gold_by_hour, L.GOLD_BY_HOUR_SQL),
    (J.stream_quality_funnel, L.QUALITY_FUNNEL_SQL),
    (J.stream_hourly_pickups_watermarked, J.STREAM_HOURLY_PICKUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_and_restart_changes_nothing(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
    # A second run resumes from the checkpoint: nothing new arrived, nothing repeats.
    assert_same(job(spark, odd), sql, odd)


def test_stream_scoring_answers_each_request_once(spark, odd):
    from tripmart.plans.pricing_jobs import score_fare_requests

    batch = {r.request_id: (r.status, r.predictions) for r in score_fare_requests(spark, odd).collect()}
    for _ in range(2):
        rows = J.stream_score_fare_requests(spark, odd).collect()
        assert len(rows) == len({r.request_id for r in rows})
        assert {r.request_id: (r.status, r.predictions) for r in rows} == batch


def test_files_arriving_in_two_runs_are_taken_once_late_rows_included(spark, sf01, fresh_dir):
    import os

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from tripmart.sources.tables import trip_records

    table = pq.read_table(os.path.join(sf01, "trip_records.parquet"))
    # Split by arrival: the second file holds the latest deliveries, including late rows
    # whose pickup hours already received trips in the first run.
    order = pc.sort_indices(table, sort_keys=[("received_at", "ascending")])
    table = table.take(order)
    half = table.num_rows // 2
    pattern = "trip_records-*.parquet"
    pq.write_table(table.slice(0, half), os.path.join(fresh_dir, "trip_records-1.parquet"))

    first = J.stream_bronze_ingest(spark, fresh_dir, pattern).count()
    J.stream_gold_by_hour(spark, fresh_dir, pattern)
    J.stream_silver_refresh(spark, fresh_dir, pattern)
    assert first == half

    pq.write_table(table.slice(half), os.path.join(fresh_dir, "trip_records-2.parquet"))
    bronze = J.stream_bronze_ingest(spark, fresh_dir, pattern)
    raw = trip_records(spark, sf01)
    assert bronze.count() == raw.count()
    assert bronze.drop("_source").exceptAll(raw).count() == 0
    assert_same(J.stream_gold_by_hour(spark, fresh_dir, pattern), L.GOLD_BY_HOUR_SQL, sf01)
    assert_same(J.stream_silver_refresh(spark, fresh_dir, pattern), L.SILVER_TRIPS_SQL, sf01)
    # A restart with nothing new changes nothing.
    assert J.stream_bronze_ingest(spark, fresh_dir, pattern).count() == raw.count()


def test_watermarked_stream_side_outputs(spark, odd):
    from tripmart.sources.store import TableStore

    counts = J.stream_hourly_pickups_watermarked(spark, odd)
    store = TableStore.for_source(spark, odd)
    totals = counts.agg({"late": "sum", "on_time": "sum"}).first()
    assert store.read("late_pickups").count() == totals["sum(late)"]
    closed = {r.window_start: r.on_time for r in store.read("hourly_pickups_closed").collect()}
    exact = {r.window_start: r.on_time for r in counts.collect()}
    assert closed and all(exact[w] == n for w, n in closed.items())
    # The newest hours stay open until the pickup-time watermark passes them.
    assert len(closed) < len([w for w, n in exact.items() if n > 0])


def test_a_wrong_clock_closes_no_hour(spark, odd, fresh_dir):
    import datetime as dt
    import glob
    import shutil

    from pyspark.sql import functions as F

    from tripmart.sources.store import TableStore
    from tripmart.sources.tables import trip_records

    raw = trip_records(spark, odd).filter(F.col("pickup_datetime") < F.col("received_at"))
    middle = raw.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early = raw.filter(F.col("received_at") <= middle)
    future = early.limit(1).withColumn("pickup_datetime", F.lit(dt.datetime(2090, 1, 1)))  # made up
    for n, delivery in enumerate([early.unionByName(future), raw.filter(F.col("received_at") > middle)]):
        delivery.coalesce(1).write.parquet(f"{fresh_dir}/delivery-{n}")
        shutil.copy(*glob.glob(f"{fresh_dir}/delivery-{n}/part-*"), f"{fresh_dir}/trip_records-{n}.parquet")
        counts = J.stream_hourly_pickups_watermarked(spark, fresh_dir, "trip_records-*.parquet")
    exact = {r.window_start: r.on_time for r in counts.collect()}
    store = TableStore.for_source(spark, fresh_dir)
    closed = {r.window_start: r.on_time for r in store.read("hourly_pickups_closed").collect()}
    assert all(exact[window] == n for window, n in closed.items())
    assert sum(closed.values()) > 0.9 * sum(exact.values())
