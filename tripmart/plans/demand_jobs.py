"""Dispatch and pricing reports: surges, flows between zones, usual fares, callers' features, impossible speeds."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import demand as D
from tripmart.operators import pricing as P
from tripmart.plans.layers import (
    GOLD_DYNAMIC_PRICING_SQL,
    SILVER_TRIPS_SQL,
    gold_dynamic_pricing,
    round2_sql,
    silver_from_raw,
)
from tripmart.plans.pricing_jobs import production_model
from tripmart.sources.store import TableStore
from tripmart.sources.tables import read_table

FORECAST_START = _dt.datetime(2030, 12, 2, tzinfo=_dt.timezone.utc)
FORECAST_RUNS = "demand_forecast_runs"


def zone_surge_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups of every cell and hour against what is usual there at that weekday and hour."""
    return D.zone_surge_index(silver_from_raw(spark, data_dir))


def zone_to_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between each pair of pickup and drop-off cells, with the flow the other way."""
    return D.zone_to_zone_flows(silver_from_raw(spark, data_dir))


def speed_outlier_report(spark: SparkSession, data_dir: str, max_mph: float = 100.0) -> DataFrame:
    """Trips of impossible speed per vendor and pickup month."""
    return D.speed_outlier_report(silver_from_raw(spark, data_dir), max_mph)


def recommend_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned trip's fare beside the one that the stored rate lookup recommends."""
    return D.recommend_fares(silver_from_raw(spark, data_dir), gold_dynamic_pricing(spark, data_dir))


def request_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature values that callers send for scoring beside those of cleaned trips, in the production model's codes."""
    model = production_model(spark, data_dir)
    requests = P.explode_records(model, read_table(spark, data_dir, "fare_requests"))
    return D.feature_shift(requests, model.encode(silver_from_raw(spark, data_dir)))


def forecast_zone_demand(spark: SparkSession, data_dir: str, start: _dt.datetime = FORECAST_START) -> DataFrame:
    """Forecast each cell's pickups for every hour of the week from ``start``, a full hour, on.

    Only trips received before ``start`` teach the model.  Levels and weekly
    profile are saved and read again before they forecast.  The summed squared
    error, and that of the flat forecast, are added to the table of forecast runs.
    """
    start_hour = int(start.timestamp()) // 3600
    store = TableStore.for_source(spark, data_dir)
    pickups = D.pickup_hours(silver_from_raw(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        levels, profile = D.fit_demand(pickups.filter(F.col("received_at") < F.lit(start)), start_hour)
        store.replace(levels, "demand_levels")
        store.replace(profile, "demand_profile")
        forecast = D.forecast_demand(store.read("demand_levels"), store.read("demand_profile"), pickups, start_hour)
        store.replace(forecast, "demand_forecast")
    finally:
        pickups.unpersist()
    result = store.read("demand_forecast")
    error = lambda column: F.coalesce(F.sum(F.pow(F.col("pickups") - F.col(column), 2)), F.lit(0.0))
    run = result.agg(
        F.lit(start).alias("start"), F.current_timestamp().alias("created_at"), F.coalesce(F.sum("pickups"), F.lit(0)).alias("pickups"),
        error("forecast").alias("squared_error"), error("flat_forecast").alias("flat_squared_error"),
    )
    store.append(run, FORECAST_RUNS)
    return result.drop("flat_forecast")


# -- DuckDB statements of the same results -------------------------------------

_CELLS_SQL = ", ".join(
    f"{round2_sql(f'{end}_{axis}itude')} AS {end}_zone_{short}"
    for end in ("pickup", "dropoff") for axis, short in (("lat", "lat"), ("long", "lng"))
)

ZONE_SURGE_INDEX_SQL = f"""
WITH c AS (
  SELECT pickup_zone_lat, pickup_zone_lng,
         date_trunc('hour', pickup_datetime AT TIME ZONE 'UTC') AS hour_start, count(*) AS pickups
  FROM (SELECT *, {_CELLS_SQL} FROM ({SILVER_TRIPS_SQL}))
  GROUP BY ALL
), u AS (
  SELECT a.pickup_zone_lat, a.pickup_zone_lng, a.hour_start, a.pickups,
         COALESCE(sum(b.pickups), 0) / 4e0 AS usual_pickups
  FROM c a LEFT JOIN c b
    ON b.pickup_zone_lat = a.pickup_zone_lat AND b.pickup_zone_lng = a.pickup_zone_lng
   AND b.hour_start IN (a.hour_start - INTERVAL 7 DAY, a.hour_start - INTERVAL 14 DAY,
                        a.hour_start - INTERVAL 21 DAY, a.hour_start - INTERVAL 28 DAY)
  GROUP BY ALL
)
SELECT *, CASE WHEN usual_pickups > 0 THEN pickups / usual_pickups END AS surge_index FROM u
"""

ZONE_TO_ZONE_FLOWS_SQL = f"""
WITH f AS (
  SELECT pickup_zone_lat, pickup_zone_lng, dropoff_zone_lat, dropoff_zone_lng, count(*) AS trips,
         avg(trip_duration_minutes) AS avg_duration, avg(total_amount) AS avg_fare
  FROM (SELECT *, {_CELLS_SQL} FROM ({SILVER_TRIPS_SQL}))
  GROUP BY ALL
)
SELECT a.pickup_zone_lat, a.pickup_zone_lng, a.dropoff_zone_lat, a.dropoff_zone_lng, a.trips,
       COALESCE(b.trips, 0) AS reverse_trips, a.avg_duration, a.avg_fare
FROM f a LEFT JOIN f b
  ON b.pickup_zone_lat = a.dropoff_zone_lat AND b.pickup_zone_lng = a.dropoff_zone_lng
 AND b.dropoff_zone_lat = a.pickup_zone_lat AND b.dropoff_zone_lng = a.pickup_zone_lng
"""

SPEED_OUTLIER_REPORT_SQL = f"""
SELECT vendor_id, pickup_year, pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE speed > 100) AS outliers,
       count(*) FILTER (WHERE speed > 100) / count(*) AS outlier_share, max(speed) AS max_speed
FROM (
  SELECT *, trip_distance * 3600 / (epoch_us(dropoff_datetime) // 1000000 - epoch_us(pickup_datetime) // 1000000) AS speed
  FROM ({SILVER_TRIPS_SQL})
)
GROUP BY ALL
"""

RECOMMEND_TRIP_FARES_SQL = f"""
SELECT s.trip_id, s.received_at, s.fare_amount, g.median_fare_per_mile AS recommended_rate,
       g.median_fare_per_mile * s.trip_distance AS recommended_fare
FROM (SELECT DISTINCT ON (trip_id, received_at) * FROM ({SILVER_TRIPS_SQL})) s
LEFT JOIN ({GOLD_DYNAMIC_PRICING_SQL}) g USING (pickup_dayofweek, pickup_hour, trip_type)
"""
