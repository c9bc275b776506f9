"""Rows and tables that must survive: part files, NaN totals, later writes, broken JSON, medians of large groups."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart.operators import marts, pricing
from tripmart.operators.cleaning import silver_trips
from tripmart.plans import pricing_jobs
from tripmart.sources.landing import read_landing_files
from tripmart.sources.store import TableStore, scan_table
from tripmart.streaming import jobs as streams


def test_stream_reads_a_table_stored_as_part_files(spark, sf001, fresh_dir):
    trips = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    trips.repartition(3).write.parquet(os.path.join(fresh_dir, "trip_records.parquet"))
    assert streams.stream_bronze_ingest(spark, fresh_dir).count() == trips.count()


def test_nan_total_stays_beside_a_negative_one(spark, sf001, fresh_dir):
    trips = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    good = silver_trips(trips).limit(1).select(*trips.columns)
    # Totals made up for the test, in one row group.
    totals = F.explode(F.array(F.lit(-5.0), F.lit(float("nan"))))
    good.withColumn("total_amount", totals).coalesce(1).write.parquet(os.path.join(fresh_dir, "two"))
    assert silver_trips(spark.read.parquet(os.path.join(fresh_dir, "two"))).count() == 1


def test_result_stays_readable_after_later_writes_and_broken_ones(spark, fresh_dir):
    store = TableStore(spark, fresh_dir)
    store.replace(spark.range(5), "t")
    first = store.read("t")
    store.replace(spark.range(7), "t")
    assert (first.count(), store.read("t").count()) == (5, 7)
    with pytest.raises(Exception):
        store.replace(spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id")), "t")
    assert store.read("t").count() == 7


def test_half_readable_landing_file_is_skipped_whole(spark, fresh_dir):
    good, broken = (os.path.join(fresh_dir, f"{name}.parquet") for name in ("good", "broken"))
    os.makedirs(fresh_dir, exist_ok=True)
    for path in (good, broken):
        pq.write_table(pa.table({"id": list(range(2000))}), path, row_group_size=1000)
    # Deliberately corrupted for the test: the second half of the rows cannot be read.
    column = pq.ParquetFile(broken).metadata.row_group(1).column(0)
    with open(broken, "r+b") as f:
        f.seek(column.dictionary_page_offset or column.data_page_offset)
        f.write(b"\xff" * column.total_compressed_size)
    rows = read_landing_files(spark, [good, broken, os.path.join(fresh_dir, "missing.parquet")], schema="id long")
    assert [(r[0].rsplit("/", 1)[1], r[1]) for r in rows.groupBy("source_file").count().collect()] == [("good.parquet", 2000)]
    assert read_landing_files(spark, [broken], schema="id long").count() == 0


def test_tables_by_name_follow_the_newest_version(spark, fresh_dir):
    store = TableStore(spark, os.path.join(fresh_dir, "named_tables"))
    store.replace(spark.range(5), "t")
    store.register(["t"])
    assert scan_table(spark, "named_tables.t").count() == 5
    store.replace_partitioned(spark.range(7).withColumn("k", F.col("id") % 2), "t", ["k"])
    store.register(["t"])
    assert scan_table(spark, "named_tables.t").filter("k = 1").count() == 3
    spark.sql("DROP VIEW named_tables.t")
    spark.sql("DROP DATABASE named_tables")


def test_trips_scored_with_a_saved_model(spark, sf001):
    store = TableStore.for_source(spark, sf001)
    model = pricing_jobs.production_model(spark, sf001)
    model.weights[2]["pickup_hour"] += 0.01  # unlike any given version
    silver = pricing_jobs.silver_from_raw(spark, sf001)
    before = pricing_jobs.scored_trips(model, silver).select("trip_id", "received_at", "price_class", "price_band").filter(
        "price_class is not null"
    )
    version = pricing_jobs.publish(store, model, {}, {}, alias=None)
    after = pricing_jobs.score_trips_batch(spark, sf001, trained_version=version)
    assert {r.model_version for r in after.select("model_version").distinct().collect()} == {version}
    expected = sorted(before.collect())
    assert expected and sorted(after.select(before.columns).filter("price_class is not null").collect()) == expected


@pytest.mark.parametrize("body", [
    '{"dataframe_records": [{}]} xyz', '{"dataframe_records": [{}]}}', '{"dataframe_records": [{}]}{"a": 1}',
    '{"dataframe_records": [{}]}, {"a": 1}', '{"dataframe_records": [{}, null]}',
])
def test_only_whole_json_bodies_are_well_formed(spark, body):
    rows = spark.createDataFrame([(1, body), (2, ' {"dataframe_records": [{}]}\n')], "request_id long, body string")
    assert [r.well_formed for r in pricing.parse_requests(rows).orderBy("request_id").collect()] == [False, True]


@pytest.mark.parametrize("rows", [5_001, 7_501, 9_999, 1_000_000])
@pytest.mark.parametrize("parts", [1, 7])
def test_median_rank(spark, rows, parts):
    shuffled = spark.range(rows).repartition(parts, F.hash("id"))
    got = shuffled.agg(marts.approx_median("id")).first()[0]
    lower = (rows - 1) // 2
    assert abs(got - lower) <= (0 if rows < marts.EXACT_MEDIAN_ROWS else rows / marts.EXACT_MEDIAN_ROWS)
