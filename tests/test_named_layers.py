"""Layers by name, loads of real landing files and expiry of old versions."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tripmart.plans import landing_jobs as LJ
from tripmart.plans import layers as L
from tripmart.sources import versions as V
from tripmart.sources.landing import NoReadableFileError
from tripmart.sources.store import WRITTEN_HERE, TableStore
from tripmart.sources.tables import RAW_COLUMNS, trip_records

from sqlcheck import duckdb_rows

TABLES = {
    "silver": L.SILVER_TRIPS_SQL,
    "gold_by_hour": L.GOLD_BY_HOUR_SQL,
    "gold_by_zone": L.GOLD_BY_ZONE_SQL,
    "gold_by_vendor": L.GOLD_BY_VENDOR_SQL,
    "gold_temporal_patterns": L.GOLD_TEMPORAL_PATTERNS_SQL,
    "gold_payment_analysis": L.GOLD_PAYMENT_ANALYSIS_SQL,
    "gold_fact_table": L.GOLD_FACT_TABLE_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_columns_of_named_layers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {(r.table_name, r.column_name): r for r in L.register_layer_tables(spark, data_dir).collect()}
    again = L.register_layer_tables(spark, data_dir).collect()
    assert len(found) == 115 and set(again) == set(found.values())
    for name, sql in TABLES.items():
        columns, _ = duckdb_rows(f"SELECT * FROM ({sql}) LIMIT 0", data_dir)
        counts = ", ".join(["count(*)", *[f"count({c})" for c in columns]])
        _, [(rows, *filled)] = duckdb_rows(f"SELECT {counts} FROM ({sql})", data_dir)
        for column, n in zip(columns, filled):
            assert (found[name, column].row_count, found[name, column].filled) == (rows, n), (name, column)
    assert found["silver", "_ingested_at"].data_type == "timestamp"
    assert found["gold_by_hour", "total_trips"].data_type == "bigint"
    assert spark.table("taxis.bronze").count() == trip_records(spark, data_dir).count()


@pytest.fixture()
def landing(spark, sf001, fresh_dir):
    """Three landing files of real rows; the second one is damaged in the middle, which its footer does not show."""
    trips = trip_records(spark, sf001)
    names = [r.source_file for r in trips.select("source_file").distinct().orderBy("source_file").limit(3).collect()]
    files = {}
    for i, name in enumerate(names):
        trips.filter(F.col("source_file") == name).coalesce(1).write.parquet(f"{fresh_dir}/{i}")
        files[name] = glob.glob(f"{fresh_dir}/{i}/part-*")[0]
    with open(files[names[1]], "r+b") as f:
        size = os.fstat(f.fileno()).st_size
        f.seek(size // 4)
        f.write(b"\xff" * (size // 4))
    checksum = os.path.join(os.path.dirname(files[names[1]]), f".{os.path.basename(files[names[1]])}.crc")
    os.rename(checksum, f"{checksum}.old")
    return files


def test_damaged_landing_file_gives_no_row(spark, sf001, fresh_dir, landing):
    store = TableStore(spark, f"{fresh_dir}/store")
    first, damaged, last = landing
    for _ in range(2):  # a second load replaces the first
        report = {r.path: r for r in LJ.load_landing_files(store, landing).collect()}
        bronze = store.read("bronze")
        want = trip_records(spark, sf001).filter(F.col("source_file").isin(first, last))
        assert bronze.select(*RAW_COLUMNS).exceptAll(want).isEmpty() and bronze.count() == want.count()
        assert {p: r.status for p, r in report.items()} == {first: "loaded", damaged: "skipped", last: "loaded"}
        assert report[damaged].row_count == 0 and sum(r.row_count for r in report.values()) == bronze.count()
    reasons = {r.path: r.reason for r in store.read("bronze_file_report").collect()}
    assert reasons[damaged] and reasons[first] is None
    with pytest.raises(NoReadableFileError):
        LJ.load_landing_files(store, {damaged: landing[damaged], "missing": f"{fresh_dir}/missing", first: landing[last]})
    assert store.read("bronze").count() == want.count()


def test_versions_expire_by_date_and_name(spark, fresh_dir):
    store = TableStore(spark, f"{fresh_dir}/expiry_{os.path.basename(fresh_dir)}")
    for n in range(1, 6):
        store.replace(spark.range(n), "numbers")
        age = dt.timedelta(days=[100, 70, 40, 20, 0][n - 1])
        written = (dt.datetime(2030, 6, 1, tzinfo=dt.timezone.utc) - age).timestamp()
        os.utime(f"{store.location('numbers')}/_SUCCESS", (written, written))
    store.name_version("first_numbers", store.complete_versions("numbers")[0])
    store.register(["numbers"])
    listed = V.table_versions(store, "numbers")
    assert [(v.row_count, v.is_kept) for v in listed] == [(1, True), (2, False), (3, True), (4, True), (5, True)]
    assert len(store.complete_versions("numbers")) == 5  # listing removes nothing
    assert [v.row_count for v in V.remove_versions(store, listed)] == [2]
    left = V.table_versions(store, "numbers")
    assert [v.row_count for v in left] == [1, 3, 4, 5] and V.remove_versions(store, left) == []
    assert spark.table(f"`{store.database}`.first_numbers").count() == 1 and store.read("numbers").count() == 5


def test_folders_of_other_processes_stay(spark, fresh_dir):
    store = TableStore(spark, f"{fresh_dir}/foreign")
    store.replace(spark.range(1), "numbers")
    WRITTEN_HERE.discard(store.location("numbers"))
    with pytest.raises(ValueError):
        store.remove_folder(store.location("numbers"))
    assert store.read("numbers").count() == 1
