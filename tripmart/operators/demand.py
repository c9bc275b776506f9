"""Where and when trips start, where they go, and what they should cost: reports for dispatch and pricing.

Every report first reduces the trips to counted groups, with partial aggregation
in each task, and compares groups only after that.  A busy cell therefore costs
one row per task and group, however many trips it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.trips import grid_cell
from tripmart.operators.marts import with_grid_cell
from tripmart.operators.reports import MODEL_FEATURES

HOURS_PER_WEEK = 7 * 24
#: Weeks that tell what is usual at a weekday and hour.
USUAL_WEEKS = 4
#: A rate lookup of up to so many rows is sent to every task; a larger one is joined by a shuffle.
BROADCAST_RATES = 100_000


def zone_surge_index(silver: DataFrame, weeks: int = USUAL_WEEKS) -> DataFrame:
    """Pickups per cell and hour against the mean of the same hour in the ``weeks`` weeks before.

    An hour without pickups counts as 0, also before the data begins;
    ``surge_index`` is NULL where nothing is usual.  The hours of a cell that lie whole
    weeks apart form a series of their own, so the busiest cell is split into
    168 windows of one row per week.
    """
    hour = F.floor(F.unix_seconds("pickup_datetime") / 3600).cast("long")
    counts = (
        silver.transform(with_grid_cell)
        .groupBy("pickup_zone_lat", "pickup_zone_lng", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("pickups"))
        .withColumns({
            "slot": F.pmod("hour", F.lit(HOURS_PER_WEEK)),
            "week": F.floor(F.col("hour") / HOURS_PER_WEEK),
        })
    )
    before = Window.partitionBy("pickup_zone_lat", "pickup_zone_lng", "slot").orderBy("week").rangeBetween(-weeks, -1)
    usual = F.coalesce(F.sum("pickups").over(before), F.lit(0)) / F.lit(float(weeks))
    return counts.withColumn("usual_pickups", usual).select(
        "pickup_zone_lat",
        "pickup_zone_lng",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        "pickups",
        "usual_pickups",
        F.try_divide(F.col("pickups"), F.col("usual_pickups")).alias("surge_index"),
    )


def zone_to_zone_flows(silver: DataFrame) -> DataFrame:
    """Trips, mean duration and mean amount per pickup and drop-off cell, with the trips the other way.

    A flow and its reverse share an unordered pair of cells.  The window over a
    pair holds at most these two rows.
    """
    dropoff = grid_cell("dropoff_latitude", "dropoff_longitude")
    flows = (
        silver.transform(with_grid_cell)
        .groupBy(
            "pickup_zone_lat",
            "pickup_zone_lng",
            dropoff["pickup_zone_lat"].alias("dropoff_zone_lat"),
            dropoff["pickup_zone_lng"].alias("dropoff_zone_lng"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("trip_duration_minutes").alias("avg_duration"),
            F.avg("total_amount").alias("avg_fare"),
        )
    )
    # Adding 0.0 turns -0.0, which groups with 0.0 but would compare as another cell, into 0.0.
    start = F.struct(*[(F.col(f"pickup_zone_{c}") + 0.0).alias(c) for c in ("lat", "lng")])
    end = F.struct(*[(F.col(f"dropoff_zone_{c}") + 0.0).alias(c) for c in ("lat", "lng")])
    both_ways = F.sum("trips").over(Window.partitionBy(F.least(start, end), F.greatest(start, end)))
    reverse = F.when(start == end, F.col("trips")).otherwise(both_ways - F.col("trips"))
    return flows.withColumn("reverse_trips", reverse).select(
        "pickup_zone_lat", "pickup_zone_lng", "dropoff_zone_lat", "dropoff_zone_lng",
        "trips", "reverse_trips", "avg_duration", "avg_fare",
    )


CELL = ("pickup_zone_lat", "pickup_zone_lng")


def pickup_hours(silver: DataFrame) -> DataFrame:
    """Cell, hour (counted from 1970) and time of receipt of every pickup."""
    hour = F.floor(F.unix_seconds("pickup_datetime") / 3600).cast("long")
    return silver.transform(with_grid_cell).withColumn("hour", hour).select(*CELL, "hour", "received_at")


def fit_demand(known: DataFrame, start_hour: int) -> tuple[DataFrame, DataFrame]:
    """Learn demand from ``known`` pickups (:func:`pickup_hours`): hourly level of each cell, and share of each hour of the week.

    A level is the mean of two estimates: the cell's pickups in the four weeks
    before ``start_hour``, and those of the 52 weeks before it, scaled by how
    busy all cells were lately.  The second steadies cells with few pickups.
    A cell that was idle all year has level 0.
    """
    month, year = USUAL_WEEKS * HOURS_PER_WEEK, 52 * HOURS_PER_WEEK
    ago = F.lit(start_hour) - F.col("hour")
    counts = known.groupBy(*CELL).agg(
        F.count_if(ago.between(1, month)).alias("in_month"), F.count_if(ago.between(1, year)).alias("in_year")
    )
    in_month, in_year = counts.agg(F.sum("in_month"), F.sum("in_year")).first()
    lately = in_month / in_year if in_year else 0.0
    levels = counts.select(
        *CELL,
        (F.col("in_month") / month).alias("flat_level"),
        ((F.col("in_month") + F.col("in_year") * F.lit(lately)) / (2 * month)).alias("level"),
    )
    # Ten pickups more in every hour of the week keep a small table from learning mere chance.
    slots = known.sparkSession.range(HOURS_PER_WEEK).select(F.col("id").alias("slot"), F.lit(10).cast("long").alias("n"))
    seen = known.groupBy(F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    profile = slots.unionByName(seen).groupBy("slot").agg(F.sum("n").alias("n"))
    total = profile.agg(F.sum("n")).first()[0]
    return levels, profile.select("slot", (F.col("n") * HOURS_PER_WEEK / total).alias("factor"))


def forecast_demand(levels: DataFrame, profile: DataFrame, pickups: DataFrame, start_hour: int) -> DataFrame:
    """Expected pickups of every cell in ``levels`` for each hour of the week from ``start_hour`` on, beside the real ones.

    ``flat_forecast`` is the cell's mean of the last four weeks.  Forecasts and
    real pickups meet in one aggregate, so that a cell without coordinates counts too.
    """
    week = levels.select("*", F.explode(F.sequence(F.lit(start_hour), F.lit(start_hour + HOURS_PER_WEEK - 1))).alias("hour"))
    expected = (
        week.withColumn("slot", F.pmod("hour", F.lit(HOURS_PER_WEEK)))
        .join(F.broadcast(profile), "slot")
        .select(*CELL, F.col("hour").cast("long").alias("hour"), (F.col("level") * F.col("factor")).alias("forecast"),
                F.col("flat_level").alias("flat_forecast"), F.lit(0).cast("long").alias("pickups"))
    )
    real = (
        pickups.filter(F.col("hour").between(start_hour, start_hour + HOURS_PER_WEEK - 1))
        .groupBy(*CELL, "hour").agg(F.count(F.lit(1)).alias("pickups"))
    )
    return (
        expected.unionByName(real, allowMissingColumns=True)
        .groupBy(*CELL, "hour")
        .agg(F.sum("pickups").alias("pickups"), F.max("forecast").alias("forecast"), F.max("flat_forecast").alias("flat_forecast"))
        .filter(F.col("forecast").isNotNull())
        .select(*CELL, F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "pickups", "forecast", "flat_forecast")
    )


def speed_outlier_report(silver: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Trips faster than ``max_mph`` per vendor as spelled and pickup month; a NaN speed counts as faster."""
    seconds = F.unix_seconds("dropoff_datetime") - F.unix_seconds("pickup_datetime")
    timed = silver.withColumn("speed", F.col("trip_distance") * 3600 / seconds)
    return (
        timed.groupBy("vendor_id", "pickup_year", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("speed") > F.lit(float(max_mph))).alias("outliers"),
            F.max("speed").alias("max_speed"),
        )
        .withColumn("outlier_share", F.col("outliers") / F.col("trips"))
        .select("vendor_id", "pickup_year", "pickup_month", "trips", "outliers", "outlier_share", "max_speed")
    )


def recommend_fares(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """What each distinct trip was charged beside the usual rate of its weekday, hour and trip type times its miles.

    ``rates`` has one row per weekday, hour and trip type with
    ``median_fare_per_mile``.  It is counted before it is sent to every task.
    """
    keys = ["pickup_dayofweek", "pickup_hour", "trip_type"]
    rates = rates.select(*keys, F.col("median_fare_per_mile").alias("recommended_rate"))
    if rates.count() <= BROADCAST_RATES:
        rates = F.broadcast(rates)
    trips = silver.select("trip_id", "received_at", "fare_amount", "trip_distance", *keys)
    return trips.dropDuplicates(["trip_id", "received_at"]).join(rates, keys, "left").select(
        "trip_id",
        "received_at",
        "fare_amount",
        "recommended_rate",
        (F.col("recommended_rate") * F.col("trip_distance")).alias("recommended_fare"),
    )


def feature_values(rows: DataFrame, count: str, others: tuple = ()) -> DataFrame:
    """How often each value of each model feature occurs, as ``count``; NULL values are left out."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("value")) for f in MODEL_FEATURES])
    found = rows.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    counts = found.groupBy("feature", "value").agg(F.count(F.lit(1)).alias(count))
    return counts.select("feature", "value", F.col(count), *[F.lit(0).cast("long").alias(c) for c in others])


def feature_shift(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Share of every feature value among scoring requests and among trips, both with encoded features.

    A value found on one side only has count 0 on the other.  A side without any
    value of a feature has NULL shares there.
    """
    columns = ("feature", "value", "requests", "trips")
    counts = (
        feature_values(requests, "requests", ("trips",))
        .unionByName(feature_values(trips, "trips", ("requests",)))
        .groupBy("feature", "value")
        .agg(F.sum("requests").alias("requests"), F.sum("trips").alias("trips"))
    )
    feature = Window.partitionBy("feature")
    return counts.select(
        *columns,
        F.try_divide(F.col("requests"), F.sum("requests").over(feature)).alias("request_share"),
        F.try_divide(F.col("trips"), F.sum("trips").over(feature)).alias("trip_share"),
    )
