"""File loads, write policies, caps and the latest-delivery merge."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators import deliveries as D
from tripmart.operators import sampling as S
from tripmart.plans import landing_jobs as LJ
from tripmart.plans import layers as L
from tripmart.sources import landing as LZ
from tripmart.sources.store import TableStore
from tripmart.sources.tables import RAW_COLUMNS, SchemaMismatchError, read_declared, trip_records

from test_features import trips


def _listing(spark, paths):
    t = dt.datetime(2030, 1, 1)
    return spark.createDataFrame([(p, 100, t) for p in paths], "path string, size_bytes bigint, modified_at timestamp")


def _rows_in_files(spark, files):
    changes = []
    for path, n in files:
        changes += [{"source_file": path}] * n
    return trips(spark, *changes)


@pytest.mark.parametrize("budget,rows", [(0, 3), (5, 6), (6, 6), (7, 9)])
def test_budget_takes_whole_files(spark, budget, rows):
    files = [("a", 3), ("b", 3), ("c", 3)]
    plan, taken, skipped = LZ.ingest_to_budget(
        _listing(spark, [p for p, _ in files]), _rows_in_files(spark, files), budget
    )
    assert taken.count() == rows and skipped.count() == 0


def test_budget_skips_unreadable_and_fails_without_any(spark):
    listing = _listing(spark, ["a", "b", "c"])
    rows = _rows_in_files(spark, [("a", 3), ("c", 3)])
    plan, taken, skipped = LZ.ingest_to_budget(listing, rows, 4)
    status = {r.path: (r.status, r.row_count, r.running_total, r.file_order) for r in plan.collect()}
    assert status == {"a": ("taken", 3, 3, 1), "b": ("skipped", None, None, 2), "c": ("taken", 3, 6, 3)}
    assert [r.path for r in skipped.collect()] == ["b"] and taken.count() == 6
    with pytest.raises(LZ.NoReadableFileError):
        LZ.ingest_to_budget(_listing(spark, ["x", "y"]), rows, 4)


def test_incremental_load_is_exactly_once_across_a_stop(spark, fresh_dir):
    store = TableStore(spark, fresh_dir)
    first = _rows_in_files(spark, [("a", 2), ("b", 3)])
    assert LZ.ingest_new_files(store, _listing(spark, ["a", "b", "z"]), first) == 2
    # A run that stopped after writing its rows but before its log entry.
    orphan = first.filter(F.col("source_file") == "a").withColumns(
        {"_source": F.lit("taxis"), "_load_id": F.lit("stopped-run")})
    orphan.write.mode("append").partitionBy("_load_id").parquet(store.path("bronze_incremental"))
    assert LZ.committed_rows(store, "bronze_incremental").count() == 5
    # New file c arrives; z is still unreadable; a and b are not loaded again.
    more = _rows_in_files(spark, [("a", 2), ("b", 3), ("c", 4)])
    listing = _listing(spark, ["a", "b", "c", "z"])
    assert LZ.ingest_new_files(store, listing, more) == 1
    assert LZ.ingest_new_files(store, listing, more) == 0
    got = LZ.committed_rows(store, "bronze_incremental").groupBy("source_file").count().collect()
    assert {r.source_file: r["count"] for r in got} == {"a": 2, "b": 3, "c": 4}


def test_partly_written_log_hides_only_the_unlogged_files(spark, fresh_dir):
    store = TableStore(spark, fresh_dir)
    rows = _rows_in_files(spark, [("a", 2), ("b", 3)])
    # A stopped run: rows of a and b written, only a's log entry written.
    rows.withColumns({"_source": F.lit("taxis"), "_load_id": F.lit("half-run")}).write.mode(
        "append").partitionBy("_load_id").parquet(store.path("bronze_incremental"))
    store.append(spark.createDataFrame(
        [("a", 2, "half-run", dt.datetime(2030, 1, 1))],
        "path string, row_count bigint, _load_id string, loaded_at timestamp"), LZ.LOAD_LOG)
    assert LZ.committed_rows(store, "bronze_incremental").count() == 2
    assert LZ.ingest_new_files(store, _listing(spark, ["a", "b"]), rows) == 1
    got = LZ.committed_rows(store, "bronze_incremental").groupBy("source_file").count().collect()
    assert {r.source_file: r["count"] for r in got} == {"a": 2, "b": 3}


def test_real_landing_files_with_a_corrupt_one(spark, fresh_dir):
    good = _rows_in_files(spark, [("x", 3)]).drop("source_file")
    good.coalesce(1).write.parquet(os.path.join(fresh_dir, "f1"))
    good.limit(2).coalesce(1).write.parquet(os.path.join(fresh_dir, "f2"))
    paths = sorted(glob.glob(os.path.join(fresh_dir, "f*", "*.parquet")))
    bad = os.path.join(fresh_dir, "f0-corrupt.parquet")
    with open(bad, "wb") as fh:
        fh.write(b"not a parquet file")  # made up for the test
    listing = _listing(spark, ["file://" + p for p in [bad, *paths]])
    rows = LZ.read_landing_files(spark, [bad, *paths], schema=good.schema)
    plan = {r.path.rsplit("/", 1)[-1]: r.status for r in LZ.budget_plan(listing, rows, 4).collect()}
    assert sorted(plan.values()) == ["skipped", "taken", "taken"]
    assert plan["f0-corrupt.parquet"] == "skipped"


def test_incremental_job_loads_every_listed_file(spark, sf001):
    rows = LJ.ingest_new_files_incremental(spark, sf001)
    again = LJ.ingest_new_files_incremental(spark, sf001)
    raw = trip_records(spark, sf001)
    listed = raw.join(spark.read.parquet(os.path.join(sf001, "trip_files.parquet"))
                      .select(F.col("path").alias("source_file")), "source_file", "left_semi")
    assert rows.count() == again.count() == listed.count()


def test_declared_schema_rejects_a_changed_type(spark, fresh_dir):
    raw = trips(spark, {})
    raw.withColumn("passenger_count", F.col("passenger_count").cast("double")).write.parquet(
        os.path.join(fresh_dir, "bad"))
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, os.path.join(fresh_dir, "bad"), T.StructType(
            [f for f in trips(spark, {}).schema.fields]))
    raw.drop("payment_type").write.parquet(os.path.join(fresh_dir, "missing"))
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, os.path.join(fresh_dir, "missing"), raw.schema)


def test_write_policies(spark, fresh_dir):
    store = TableStore(spark, fresh_dir)
    wide = spark.createDataFrame([(1, "x", 2.0)], "a int, b string, c double")
    narrow = spark.createDataFrame([(5, "y")], "a int, b string")
    store.replace(wide, "t")
    store.replace_merging_schema(narrow, "t")
    assert store.read("t").columns == ["a", "b", "c"] and store.read("t").first().c is None
    store.replace(narrow, "t")
    assert store.read("t").columns == ["a", "b"]
    store.replace_keeping_schema(narrow.select("b", "a"), "t")
    assert store.read("t").columns == ["a", "b"]
    with pytest.raises(ValueError):
        store.replace_keeping_schema(wide, "t")
    assert store.read("t").count() == 1


def test_bronze_rows_audit_and_file_cap(spark, sf01):
    raw = trip_records(spark, sf01)
    bronze = L.ingest_bronze(spark, sf01)
    assert bronze.columns == RAW_COLUMNS + ["_ingested_at", "_source"]
    assert bronze.drop("_ingested_at", "_source").exceptAll(raw).count() == 0
    assert bronze.count() == raw.count()
    assert bronze.select("_ingested_at", "_source").distinct().count() == 1
    store = TableStore.for_source(spark, sf01)
    files = glob.glob(os.path.join(store.location("bronze").replace("file:", ""), "*.parquet"))
    assert 1 <= len(files) <= 8


def test_row_cap(spark, sf01):
    raw = trip_records(spark, sf01)
    capped = LJ.row_cap(spark, sf01, n=100)
    assert capped.count() == 100 and capped.exceptAll(raw).count() == 0
    ordered = LJ.row_cap(spark, sf01, n=50, order_by=["received_at", "trip_id"])
    first = raw.orderBy("received_at", "trip_id").limit(50)
    assert ordered.exceptAll(first).count() == 0 and first.exceptAll(ordered).count() == 0


def test_capped_rows_never_meet_in_one_task(spark):
    rows = spark.range(0, 1000, numPartitions=5).withColumn("half", F.col("id") % 2)
    for order_by in (None, ["half", "id"]):
        for n in (0, 1, 200, 450, 999, 1000, 2000):
            capped = S.row_cap(rows, n, order_by, spread=4)
            plan = capped._jdf.queryExecution().executedPlan().toString()
            assert "Limit" not in plan and "SinglePartition" not in plan
            found = [r.id for r in capped.collect()]
            assert len(found) == len(set(found)) == min(n, 1000)
            if order_by:
                assert set(found) == set([*range(0, 1000, 2), *range(1, 1000, 2)][:n])


def test_merge_keeps_latest_and_is_idempotent(spark, fresh_dir):
    t1 = dt.datetime(2030, 2, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2030, 3, 1, tzinfo=dt.timezone.utc)
    batch1 = trips(spark, {"trip_id": 7, "received_at": t1, "fare_amount": 1.0},
                   {"trip_id": 7, "received_at": t1, "fare_amount": 1.0}, {"trip_id": 8, "received_at": t1})
    store = TableStore(spark, fresh_dir)
    spark.sparkContext.setCheckpointDir(os.path.join(fresh_dir, "ck"))
    LJ.upsert_trips(store, batch1)
    snap = store.read("trips").collect()
    LJ.upsert_trips(store, batch1)
    assert sorted(store.read("trips").collect()) == sorted(snap)
    newer = trips(spark, {"trip_id": 7, "received_at": t2, "fare_amount": 3.0})
    LJ.upsert_trips(store, newer)
    LJ.upsert_trips(store, batch1)
    row = {r.trip_id: r for r in store.read("trips").collect()}[7]
    assert (row.fare_amount, row.deliveries) == (3.0, 3)


def test_duplicate_report_tells_content_changes(spark):
    t1 = dt.datetime(2030, 2, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2030, 3, 1, tzinfo=dt.timezone.utc)
    df = trips(spark, {"trip_id": 1, "received_at": t1}, {"trip_id": 1, "received_at": t2, "source_file": "b"},
               {"trip_id": 2, "received_at": t1, "tip_amount": None},
               {"trip_id": 2, "received_at": t2, "tip_amount": None},
               {"trip_id": 3, "received_at": t1, "trip_distance": float("nan")},
               {"trip_id": 3, "received_at": t2, "trip_distance": float("nan")},
               {"trip_id": 4, "received_at": t1}, {"trip_id": 4, "received_at": t2, "fare_amount": 99.0},
               {"trip_id": 5})
    got = {r.trip_id: r for r in D.duplicate_trip_report(df).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert [got[i].content_differs for i in (1, 2, 3, 4)] == [False, False, False, True]
    assert (got[1].copies, got[1].deliveries, got[1].files) == (2, 2, 2)


def test_incremental_job_without_readable_file_gives_no_rows(spark, sf001, fresh_dir):
    trip_records(spark, sf001).limit(0).write.parquet(f"{fresh_dir}/trip_records.parquet")
    spark.read.parquet(f"{sf001}/trip_files.parquet").write.parquet(f"{fresh_dir}/trip_files.parquet")
    loaded = LJ.ingest_new_files_incremental(spark, fresh_dir)
    assert loaded.count() == 0 and loaded.columns == [*RAW_COLUMNS, "_source"]
