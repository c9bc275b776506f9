"""Boundary cases of the cleaning rules and trip features, on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tripmart.operators import cleaning as C
from tripmart.operators import marts as M
from tripmart.operators import reports as R
from tripmart.plans.layers import silver_from_raw
from tripmart.sources.tables import RAW_COLUMNS, TRIP_RECORD_SCHEMA

UTC = dt.timezone.utc
# A made-up trip for the tests; each case below changes a field or two of it.
BASE = {
    "trip_id": 1,
    "source_file": "landing/yellow/2030/01/trips-a.parquet",
    "vendor_id": "CRX",
    "pickup_datetime": dt.datetime(2030, 1, 8, 10, 0, 0, tzinfo=UTC),
    "dropoff_datetime": dt.datetime(2030, 1, 8, 10, 12, 0, tzinfo=UTC),
    "passenger_count": 1,
    "trip_distance": 2.0,
    "pickup_longitude": -73.95,
    "pickup_latitude": 40.75,
    "rate_code_id": 1,
    "store_and_fwd_flag": "N",
    "dropoff_longitude": -73.97,
    "dropoff_latitude": 40.76,
    "payment_type": "CRD",
    "fare_amount": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 1.0,
    "tolls_amount": 0.0,
    "total_amount": 12.0,
    "received_at": dt.datetime(2030, 1, 9, 0, 0, 0, tzinfo=UTC),
}


def trips(spark, *changes):
    rows = []
    for i, change in enumerate(changes):
        row = {**BASE, "trip_id": i + 1, **change}
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, TRIP_RECORD_SCHEMA)


def silver_rows(spark, *changes):
    return {r.trip_id: r for r in C.silver_trips(trips(spark, *changes)).collect()}


def test_trip_type_boundaries(spark):
    ds = [0.99, 1.0, 5.0, 5.01, 15.0, 15.01, float("nan")]
    got = silver_rows(spark, *[{"trip_distance": d} for d in ds])
    assert [got[i + 1].trip_type for i in range(len(ds))] == [
        "Local", "Medium", "Medium", "Long", "Long", "Very_Long", "Very_Long"]
    assert math.isnan(got[7].fare_per_mile)


@pytest.mark.parametrize("hour,period", [(0, "Night"), (5, "Night"), (6, "Morning_Rush"), (9, "Morning_Rush"),
                                         (10, "Off_Peak"), (16, "Off_Peak"), (17, "Evening_Rush"),
                                         (20, "Evening_Rush"), (21, "Off_Peak"), (23, "Off_Peak")])
def test_time_period_boundaries(spark, hour, period):
    pickup = dt.datetime(2030, 1, 8, hour, 30, tzinfo=UTC)
    got = silver_rows(spark, {"pickup_datetime": pickup, "dropoff_datetime": pickup + dt.timedelta(minutes=5)})
    assert got[1].time_period == period and got[1].pickup_hour == hour


def test_range_and_null_rules(spark):
    cases = [
        {"passenger_count": 1}, {"passenger_count": 8}, {"passenger_count": 0}, {"passenger_count": 9},
        {"passenger_count": None}, {"total_amount": 0.0}, {"total_amount": -0.01},
        {"pickup_latitude": 90.0}, {"pickup_latitude": 90.01}, {"pickup_latitude": float("nan")},
        {"pickup_latitude": None}, {"dropoff_latitude": None}, {"trip_distance": None},
        {"trip_distance": 0.0}, {"fare_amount": None}, {"fare_amount": -5.0},
    ]
    got = silver_rows(spark, *cases)
    kept = sorted(got)
    assert kept == [1, 2, 6, 8, 15, 16]
    assert got[15].fare_per_mile is None and got[16].fare_per_mile == -2.5


def test_duration_uses_whole_seconds(spark):
    t0 = dt.datetime(2030, 1, 8, 10, 0, 0, tzinfo=UTC)
    got = silver_rows(
        spark,
        {"pickup_datetime": t0 + dt.timedelta(microseconds=900000),
         "dropoff_datetime": t0 + dt.timedelta(seconds=1, microseconds=100000)},
        {"pickup_datetime": t0 + dt.timedelta(microseconds=100000),
         "dropoff_datetime": t0 + dt.timedelta(microseconds=900000)},
        {"dropoff_datetime": t0 - dt.timedelta(minutes=1)},
    )
    assert sorted(got) == [1]
    assert got[1].trip_duration_minutes == pytest.approx(1 / 60)


def test_calendar_parts_are_utc_whatever_the_session_zone(spark):
    sunday = dt.datetime(2024, 1, 7, 23, 30, tzinfo=UTC)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = silver_rows(spark, {"pickup_datetime": sunday, "dropoff_datetime": sunday + dt.timedelta(minutes=9)})
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    r = got[1]
    assert (r.pickup_year, r.pickup_month, r.pickup_dayofweek, r.pickup_hour) == (2024, 1, 1, 23)


def test_rounding_is_half_up_on_the_decimal_form(spark):
    got = silver_rows(spark, {"fare_amount": 1.005, "trip_distance": 1.0},
                      {"pickup_longitude": -73.985, "pickup_latitude": 40.585})
    assert got[1].fare_per_mile == 1.01
    zone = M.gold_by_zone(C.silver_trips(trips(spark, {"pickup_longitude": -73.985}))).first()
    assert zone.pickup_zone_lng == -73.99


def test_features_without_filter_treat_dirty_values(spark):
    df = trips(spark, {"trip_distance": None}, {"pickup_datetime": None}, {"trip_distance": -1.0},
               {"fare_amount": None}, {"trip_id": 1})
    got = C.trip_features_by_record(df).collect()
    assert len(got) == 4  # rows 1 and 5 share trip_id and received_at
    by_id = {}
    for r in got:
        by_id.setdefault(r.trip_id, r)
    assert by_id[2].pickup_hour is None and by_id[2].time_period == "Off_Peak"
    assert by_id[2].trip_duration_minutes is None and by_id[2].fare_per_minute == 0.0
    assert by_id[3].fare_per_mile == 0.0 and by_id[3].trip_type == "Local"
    assert by_id[4].fare_per_mile is None


def test_lower_median_and_quantile_ties(spark):
    rows = [{"dropoff_datetime": BASE["pickup_datetime"] + dt.timedelta(minutes=m)} for m in (1, 2, 3, 4)]
    hour = M.gold_by_hour(C.silver_trips(trips(spark, *rows))).first()
    assert hour.median_duration == 2.0
    frame = spark.createDataFrame([(x,) for x in (1.0, 2.0, 3.0, 4.0)], "fare_per_mile double")
    p33, p66 = R.exact_quantiles(frame, "fare_per_mile", [0.33, 0.66])
    assert (p33, p66) == (pytest.approx(1.99), pytest.approx(2.98))
    labels = [r.fare_label for r in R.fare_labels(frame, p33, p66).orderBy("fare_per_mile").collect()]
    assert labels == [0, 1, 2, 2]
    ties = spark.createDataFrame([(1.99,), (2.98,)], "fare_per_mile double")
    assert [r.fare_label for r in R.fare_labels(ties, 1.99, 2.98).collect()] == [0, 1]


def test_outlier_counts_are_strict(spark):
    frame = spark.createDataFrame([(x,) for x in (20.0, 20.01, 100.0, 100.01)], "fare_per_mile double")
    r = R.outlier_report(frame).first()
    assert (r.above_20, r.above_100) == (3, 1)
    empty = R.outlier_report(frame.limit(0)).first()
    assert empty.rows == 0 and empty.p50 is None and empty.pct_above_20 is None


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 3000])
def test_exact_quantiles_by_position(spark, monkeypatch, rows):
    draw = random.Random(rows)
    values = [round(draw.gauss(0, 3), 1) if i % 3 else draw.random() for i in range(rows)]
    table = spark.createDataFrame([(v,) for v in [*values, None]], "x double").repartition(5)
    probs = [0, 0.01, 0.33, 0.5, 0.66, 0.99, 1]
    ordered = sorted(values)

    def quantile(p):
        place = p * (rows - 1)
        low, high = ordered[math.floor(place)], ordered[math.ceil(place)]
        return low + (high - low) * (place - math.floor(place))

    want = [quantile(p) if rows else None for p in probs]
    for limit in (10**6, 0):  # in one task, then in ranges
        monkeypatch.setattr(R, "VALUES_IN_ONE_TASK", limit)
        assert R.exact_quantiles(table, "x", probs) == pytest.approx(want)


def test_bands_of_no_trips_are_null(spark, sf001):
    frame = R.model_frame(silver_from_raw(spark, sf001), keys=()).limit(0)
    assert [(r.low, r.high, r.label) for r in R.robust_price_bands(frame).collect()] == [(None, None, None)] * 3
