"""Approximate reports against exact answers computed here."""

from __future__ import annotations

import math

from tripmart.operators import reports as R
from tripmart.plans import layers as L
from tripmart.plans import pricing_jobs as PJ


def _rank_ok(values, v, target, slack):
    """Some occurrence of v has a 1-based rank within slack of target."""
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo <= hi and lo - slack <= target <= hi + slack


def test_approx_quantiles_are_observed_values_within_rank(spark, sf01):
    silver = R.model_frame(L.silver_from_raw(spark, sf01), keys=("pickup_year", "pickup_month")).toPandas()
    got = PJ.approx_fare_per_mile_quantiles(spark, sf01).collect()
    assert got
    for r in got:
        vals = sorted(silver[(silver.pickup_year == r.pickup_year) & (silver.pickup_month == r.pickup_month)]
                      .fare_per_mile.tolist())
        n = len(vals)
        assert r.rows == n
        qs = [r.q01, r.q25, r.q50, r.q75, r.q99]
        assert qs == sorted(qs)
        for p, v in zip((0.01, 0.25, 0.5, 0.75, 0.99), qs):
            assert v in vals and _rank_ok(vals, v, math.ceil(p * n), 0.001 * n + 1)


def test_approx_median_duration_by_zone(spark, sf01):
    silver = L.silver_from_raw(spark, sf01).select(
        "pickup_latitude", "pickup_longitude", "trip_duration_minutes").toPandas()
    silver["lat"] = silver.pickup_latitude.map(lambda x: float(f"{x:.2f}") if x == x else x)
    got = L.approx_median_duration_by_zone(spark, sf01).collect()
    total = sum(r.trips for r in got)
    assert total == len(silver)
    hot = max(got, key=lambda r: r.trips)
    assert (hot.pickup_zone_lat, hot.pickup_zone_lng) == (40.59, -73.91)
    zone = L.silver_from_raw(spark, sf01).filter("round(pickup_latitude, 2) = 40.59 AND "
                                                 "round(pickup_longitude, 2) = -73.91")
    vals = sorted(r.trip_duration_minutes for r in zone.collect())
    n = len(vals)
    assert n == hot.trips
    assert _rank_ok(vals, hot.median_duration, math.ceil(n / 2), n / 10000 + 1)


def test_approx_distinct_cells_within_five_percent(spark, sf01):
    exact = {
        (r.pickup_year, r.pickup_month): (r.trips, r.cells)
        for r in L.silver_from_raw(spark, sf01)
        .selectExpr("pickup_year", "pickup_month", "round(pickup_latitude, 2) AS a", "round(pickup_longitude, 2) AS b")
        .groupBy("pickup_year", "pickup_month")
        .agg({"*": "count", "a": "count"})
        .withColumnRenamed("count(1)", "trips")
        .join(
            L.silver_from_raw(spark, sf01)
            .selectExpr("pickup_year", "pickup_month", "round(pickup_latitude, 2) AS a",
                        "round(pickup_longitude, 2) AS b")
            .distinct()
            .groupBy("pickup_year", "pickup_month")
            .count()
            .withColumnRenamed("count", "cells"),
            ["pickup_year", "pickup_month"],
        )
        .collect()
    }
    got = L.approx_distinct_pickup_cells(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        trips, cells = exact[(r.pickup_year, r.pickup_month)]
        assert r.trips == trips
        assert abs(r.cells - cells) <= 0.05 * cells
