"""Gold aggregates and the fact table, built from silver trips.

Every aggregate is a plain GROUP BY: Spark computes partial aggregates in
each task before the shuffle, so a hot key (one pickup cell holds about a
tenth of all trips) costs one partial row per task, not a skewed reducer.
Averages and sums skip NULLs; a NaN makes them NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trips as TF

# Groups below this size get the exact lower median, larger ones a rank error of at most 1 / size.
EXACT_MEDIAN_ROWS = 10_000
# The sketch compresses before it holds as many rows as its accuracy, so it gets a margin.
MEDIAN_ACCURACY = 4 * EXACT_MEDIAN_ROWS

GOLD_TABLES = (
    "gold_by_hour",
    "gold_by_zone",
    "gold_by_vendor",
    "gold_temporal_patterns",
    "gold_payment_analysis",
    "gold_fact_table",
)

FACT_COLUMNS = [
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "payment_type",
    "rate_code_id",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "pickup_year",
    "pickup_month",
    "pickup_dayofweek",
    "pickup_hour",
    "time_period",
    "trip_type",
    "fare_per_mile",
    "fare_per_minute",
]

FACT_PARTITION_COLUMNS = ["pickup_year", "pickup_month"]


def approx_median(col: str, accuracy: int = MEDIAN_ACCURACY):
    """An observed value whose rank is within n / EXACT_MEDIAN_ROWS of the lower median.

    Groups smaller than ``EXACT_MEDIAN_ROWS`` get the exact lower median.  The
    sketch merges across tasks, so a large group needs no single-task sort.
    """
    return F.percentile_approx(F.col(col), 0.5, accuracy)


def gold_by_hour(silver: DataFrame) -> DataFrame:
    """Demand and revenue per pickup year, month, day of week and hour."""
    return silver.groupBy("pickup_year", "pickup_month", "pickup_dayofweek", "pickup_hour").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_fare"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("passenger_count").alias("avg_passengers"),
        approx_median("trip_duration_minutes").alias("median_duration"),
    )


def with_grid_cell(df: DataFrame) -> DataFrame:
    return df.withColumns(TF.grid_cell())


def gold_by_zone(silver: DataFrame) -> DataFrame:
    """Pickups, distance and revenue per 0.01 degree pickup cell."""
    return (
        silver.transform(with_grid_cell)
        .groupBy("pickup_zone_lat", "pickup_zone_lng")
        .agg(
            F.count(F.lit(1)).alias("pickup_count"),
            F.avg("trip_distance").alias("avg_distance"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )


def busiest_first(zones: DataFrame) -> DataFrame:
    """Cells ordered by pickups, busiest first; ties by latitude then longitude."""
    return zones.orderBy(F.desc("pickup_count"), "pickup_zone_lat", "pickup_zone_lng")


def gold_by_vendor(silver: DataFrame) -> DataFrame:
    """Trips, distance, amounts, passengers, revenue and tips per vendor code as stored."""
    return silver.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("passenger_count").alias("avg_passengers"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("tip_amount").alias("avg_tip"),
    )


def gold_temporal_patterns(silver: DataFrame) -> DataFrame:
    """Trips, average amount and revenue per month, day of week and time period, years pooled."""
    return silver.groupBy("pickup_month", "pickup_dayofweek", "time_period").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("total_amount").alias("avg_fare"),
        F.sum("total_amount").alias("revenue"),
    )


def gold_payment_analysis(silver: DataFrame) -> DataFrame:
    """Count, average amount, average tip and revenue per payment type as spelled."""
    return silver.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.avg("total_amount").alias("avg_amount"),
        F.avg("tip_amount").alias("avg_tip"),
        F.sum("total_amount").alias("total_revenue"),
    )


def gold_fact_table(silver: DataFrame) -> DataFrame:
    """One denormalised row per silver trip: the measured columns and the nine features."""
    return silver.select(*FACT_COLUMNS)


def zone_hour_demand(silver: DataFrame) -> DataFrame:
    """Pickups, revenue and mean fare per mile per grid cell and hour of day.

    ``share_of_cell`` divides by the cell's total, a window over the
    aggregated cell-hour rows (at most 24 per cell), never over the trips of
    a cell, so the hot cell never lands in one task.
    """
    cell_hour = (
        silver.transform(with_grid_cell)
        .groupBy("pickup_zone_lat", "pickup_zone_lng", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("pickups"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("fare_per_mile").alias("avg_fare_per_mile"),
        )
    )
    cell = Window.partitionBy("pickup_zone_lat", "pickup_zone_lng")
    return cell_hour.withColumn("share_of_cell", F.col("pickups") / F.sum("pickups").over(cell))


def approx_median_duration_by_zone(silver: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact trip count and approximate median duration per pickup cell."""
    return (
        silver.transform(with_grid_cell)
        .groupBy("pickup_zone_lat", "pickup_zone_lng")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            approx_median("trip_duration_minutes", accuracy).alias("median_duration"),
        )
    )


def approx_distinct_cells_by_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an HyperLogLog++ estimate of distinct pickup cells per month.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    the error well inside 5 percent while each task keeps a fixed-size sketch.
    """
    # Adding 0.0 turns -0.0 into 0.0, which grouping already treats as equal but
    # the sketch's hash would count as a second cell.
    cell = F.struct(
        F.round("pickup_latitude", 2) + F.lit(0.0), F.round("pickup_longitude", 2) + F.lit(0.0)
    )
    return silver.groupBy("pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(cell, rsd).alias("cells"),
    )


def gold_dynamic_pricing(silver: DataFrame) -> DataFrame:
    """Fare-per-mile lookup by day of week, hour and trip type.

    Uses trips with a numeric fare per mile; the median and 90th percentile
    interpolate between neighbouring values.  Rows are first counted per
    (group, rate) with partial aggregation, so a busy group never sends its
    trips to one task; the percentiles then read one row per distinct rate,
    which stays small because rates are rounded to cents.
    """
    keys = ["pickup_dayofweek", "pickup_hour", "trip_type"]
    usable = silver.filter(F.col("fare_per_mile").isNotNull() & ~F.isnan("fare_per_mile"))
    counts = (
        usable.groupBy(*keys, "fare_per_mile")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("fare_per_mile").alias("s"))
    )
    quantiles = F.percentile(F.col("fare_per_mile"), F.array(F.lit(0.5), F.lit(0.9)), F.col("n"))
    return (
        counts.groupBy(*keys)
        .agg(
            F.sum("n").alias("trips"),
            quantiles.alias("q"),
            (F.sum("s") / F.sum("n")).alias("avg_fare_per_mile"),
        )
        .select(
            "pickup_dayofweek",
            "pickup_hour",
            "trip_type",
            "trips",
            F.col("q")[0].alias("median_fare_per_mile"),
            "avg_fare_per_mile",
            F.col("q")[1].alias("p90_fare_per_mile"),
        )
    )


def tip_share_by_payment(silver: DataFrame) -> DataFrame:
    """Tips against fares per payment type as spelled and pickup month.

    ``tip_share`` is total tips over total fares of the group (NULL when the
    fares sum to zero or are all NULL); ``tipped_share`` is the share of trips
    with a positive tip.
    """
    return (
        silver.groupBy("payment_type", "pickup_year", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("tip_amount").alias("total_tip"),
            F.sum("fare_amount").alias("total_fare"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        )
        .withColumns(
            {
                "tip_share": F.try_divide(F.col("total_tip"), F.col("total_fare")),
                "tipped_share": F.col("tipped_trips") / F.col("trips"),
            }
        )
    )


# Charges that make up a trip's total amount.
CHARGE_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]


def charge_mismatch_report(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Trips whose total differs from the sum of their charges, per vendor and pickup month.

    A trip with every charge and the total present is ``checked``; it is a
    ``mismatch`` when the two differ by more than ``tolerance`` dollars.
    ``max_abs_diff`` is the largest difference seen in the group.
    """
    parts = TF.calendar_parts("pickup_datetime")
    charges = F.lit(0.0)
    present = F.col("total_amount").isNotNull()
    for c in CHARGE_COLUMNS:
        charges = charges + F.col(c)
        present = present & F.col(c).isNotNull()
    diff = F.when(present, F.abs(F.col("total_amount") - charges))
    return (
        raw.select(
            "vendor_id",
            parts["pickup_year"].alias("pickup_year"),
            parts["pickup_month"].alias("pickup_month"),
            diff.alias("diff"),
        )
        .groupBy("vendor_id", "pickup_year", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("diff").alias("checked"),
            F.count_if(F.col("diff") > F.lit(tolerance)).alias("mismatches"),
            F.max("diff").alias("max_abs_diff"),
        )
    )
