"""Dispatch and pricing reports against their DuckDB statements and plain counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.operators import demand as D
from tripmart.operators.reports import MODEL_FEATURES
from tripmart.plans import demand_jobs as DJ
from tripmart.plans.layers import silver_from_raw
from tripmart.plans.pricing_jobs import explode_fare_request_records, production_model
from tripmart.sources.store import TableStore

from sqlcheck import assert_same

CASES = [
    (DJ.zone_surge_index, DJ.ZONE_SURGE_INDEX_SQL),
    (DJ.zone_to_zone_flows, DJ.ZONE_TO_ZONE_FLOWS_SQL),
    (DJ.speed_outlier_report, DJ.SPEED_OUTLIER_REPORT_SQL),
    (DJ.recommend_trip_fares, DJ.RECOMMEND_TRIP_FARES_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_surge_looks_back_whole_weeks_only(spark):
    day = dt.datetime(2029, 5, 1, 10, 30, tzinfo=dt.timezone.utc)
    weeks_back = [0, 0, 1, 2, 2, 4, 5, 8]  # 5 and 8 weeks ago are no longer usual
    trips = [(day - dt.timedelta(weeks=w), 40.0, -73.0) for w in weeks_back]
    trips.append((day - dt.timedelta(weeks=1, hours=1), 40.0, -73.0))
    silver = spark.createDataFrame(trips, "pickup_datetime timestamp, pickup_latitude double, pickup_longitude double")
    latest = D.zone_surge_index(silver).orderBy(F.desc("hour_start")).first()
    assert (latest.pickups, latest.usual_pickups, latest.surge_index) == (2, 1.0, 2.0)
    assert D.zone_surge_index(silver).agg(F.sum("pickups")).first()[0] == len(trips)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_feature_shift_equals_plain_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sides = {
        "requests": explode_fare_request_records(spark, data_dir),
        "trips": production_model(spark, data_dir).encode(silver_from_raw(spark, data_dir)),
    }
    plain = {
        side: Counter((f, row[f]) for row in rows.select(*MODEL_FEATURES).collect() for f in MODEL_FEATURES if row[f] is not None)
        for side, rows in sides.items()
    }
    totals = {side: Counter() for side in plain}
    for side, counts in plain.items():
        for (feature, _), n in counts.items():
            totals[side][feature] += n
    found = DJ.request_feature_shift(spark, data_dir).collect()
    assert {(r.feature, r.value) for r in found} == set(plain["requests"]) | set(plain["trips"])
    assert len(found) == len({(r.feature, r.value) for r in found})
    for r in found:
        key = (r.feature, r.value)
        assert (r.requests, r.trips) == (plain["requests"][key], plain["trips"][key])
        assert r.request_share == pytest.approx(r.requests / totals["requests"][r.feature])
        assert r.trip_share == pytest.approx(r.trips / totals["trips"][r.feature])


def test_a_side_without_values_has_no_shares(spark):
    columns = ", ".join(f"{f} int" for f in MODEL_FEATURES)
    one = spark.createDataFrame([tuple(range(7))], columns)
    rows = D.feature_shift(one.limit(0), one).collect()
    assert len(rows) == 7 and all((r.requests, r.request_share, r.trip_share) == (0, None, 1.0) for r in rows)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_forecast_covers_the_week_of_every_known_cell(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    start = DJ.FORECAST_START
    trips = D.pickup_hours(silver_from_raw(spark, data_dir)).collect()
    cells = {(r.pickup_zone_lat, r.pickup_zone_lng) for r in trips if r.received_at and r.received_at.astimezone(dt.timezone.utc) < start}
    first = int(start.timestamp()) // 3600
    real = Counter((r.pickup_zone_lat, r.pickup_zone_lng, r.hour) for r in trips)
    found = DJ.forecast_zone_demand(spark, data_dir).withColumn("hour", (F.unix_seconds("hour_start") / 3600).cast("long")).collect()
    keys = {(r.pickup_zone_lat, r.pickup_zone_lng, r.hour) for r in found}
    assert len(found) == len(keys) and keys == {(*cell, first + h) for cell in cells for h in range(168)}
    assert all(r.pickups == real[r.pickup_zone_lat, r.pickup_zone_lng, r.hour] and r.forecast >= 0 for r in found)
    run = TableStore.for_source(spark, data_dir).read(DJ.FORECAST_RUNS).orderBy(F.desc("created_at")).first()
    assert run.squared_error == pytest.approx(sum((r.pickups - r.forecast) ** 2 for r in found))
    if folder == "sf01":
        assert run.squared_error < run.flat_squared_error


def test_forecast_learns_the_busy_hour(spark):
    start = 168 * 3000
    rows = [(40.0, -73.0, start - 168 * week + 5) for week in range(1, 53) for _ in range(20)]
    known = spark.createDataFrame([*rows, (None, None, start - 1)], "pickup_zone_lat double, pickup_zone_lng double, hour long")
    levels, profile = D.fit_demand(known, start)
    hours = D.forecast_demand(levels, profile, known.withColumn("hour", F.col("hour") + 168), start).collect()
    assert len(hours) == 2 * 168 and sum(r.pickups for r in hours) == 21
    busiest = max(hours, key=lambda r: r.forecast)
    assert busiest.pickups == 20 and busiest.forecast > 5 * busiest.flat_forecast
