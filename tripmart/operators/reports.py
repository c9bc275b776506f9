"""Distribution reports over silver trips and the model frame.

Exact quantiles interpolate linearly at position p(n-1) of the ascending
values.  Rows are first counted per distinct value, with partial counts in every
task.  Up to a million counted values, such as amounts in cents, are then merged
in one task.  More are dealt out in ranges: one total per range tells which
ranges hold the wanted positions, and only the neighbouring values there are
read, so no task sees more than its range.  Where an approximate answer will do, ``percentile_approx`` gives a
bounded rank error with a fixed-size sketch.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.labels import band_label
from tripmart.functions.trips import calendar_parts, utc_date

# The seven model features, in training order.
MODEL_FEATURES = [
    "time_period",
    "trip_type",
    "vendor_id",
    "payment_type",
    "pickup_hour",
    "pickup_dayofweek",
    "passenger_count",
]
CATEGORY_FEATURES = MODEL_FEATURES[:4]
NUMERIC_FEATURES = MODEL_FEATURES[4:]

# Up to so many distinct values one task works out exact quantiles.
VALUES_IN_ONE_TASK = 1_000_000

# Display names of the three fare bands, low to high.
BAND_NAMES = ("Tarifa Baja", "Tarifa Media", "Tarifa Alta")


def model_frame(silver: DataFrame, keys=("trip_id", "received_at")) -> DataFrame:
    """Fare per mile and the seven features, without rows missing any of them.

    A row is dropped when any of the eight is NULL or the rate is NaN.
    ``keys`` are carried along unchanged (pass ``()`` to drop them).
    """
    cols = [*keys, "fare_per_mile", *MODEL_FEATURES]
    cond = ~F.isnan("fare_per_mile")
    for c in ["fare_per_mile", *MODEL_FEATURES]:
        cond = cond & F.col(c).isNotNull()
    return silver.select(*cols).filter(cond)


def value_counts_by(df: DataFrame, col: str, keys=()) -> DataFrame:
    """Rows per distinct (keys, value), NULL values left out: the first quantile stage."""
    return (
        df.select(*keys, col)
        .filter(F.col(col).isNotNull())
        .groupBy(*keys, col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def weighted_percentile(col: str, probs, weight: str = "n"):
    """Interpolated quantiles of ``col`` over value-count rows (an array, one per p)."""
    return F.percentile(F.col(col), F.array(*[F.lit(float(p)) for p in probs]), F.col(weight))


def values_at(counts: DataFrame, col: str, positions: list[int]) -> dict[int, float]:
    """Values at 0-based ``positions`` of the ascending rows that ``counts`` (value, ``n``) stands for."""
    part = F.spark_partition_id().alias("part")
    ranges = counts.select(col, "n").repartitionByRange(col).select(col, "n", part).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = ranges.groupBy("part").agg(F.min(col).alias("least"), F.sum("n").alias("rows")).orderBy("least").collect()
        wanted, before = [], 0
        for total in totals:
            inside = [p for p in positions if before <= p < before + total.rows]
            wanted += [(total.part, before, p) for p in inside]
            before += total.rows
        if not wanted:
            return {}
        needed = ranges.filter(F.col("part").isin(sorted({part for part, _, _ in wanted})))
        after = F.sum("n").over(Window.partitionBy("part").orderBy(col))
        running = needed.withColumn("after", after).withColumn("first", F.col("after") - F.col("n"))
        places = [
            F.max(F.when((F.col("part") == part) & (F.col("first") <= p - start) & (F.col("after") > p - start), F.col(col)))
            for part, start, p in wanted
        ]
        return dict(zip([p for _, _, p in wanted], running.agg(*places).first()))
    finally:
        ranges.unpersist()


def exact_quantiles(df: DataFrame, col: str, probs) -> list[float | None]:
    """Interpolated quantiles of ``col`` over all its rows but NULLs; None for each if there are none.

    NaN counts as the largest value, and a quantile next to one is NaN.
    """
    counts = value_counts_by(df, col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        values, rows = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not values:
            return [None] * len(probs)
        if values <= VALUES_IN_ONE_TASK:
            return list(counts.agg(weighted_percentile(col, probs)).first()[0])
        places = [float(p) * (rows - 1) for p in probs]
        found = values_at(counts, col, sorted({q for place in places for q in (math.floor(place), math.ceil(place))}))
    finally:
        counts.unpersist()
    out = []
    for place in places:
        low, high = found[math.floor(place)], found[math.ceil(place)]
        share = place - math.floor(place)
        out.append(low if low == high else (1 - share) * low + share * high)
    return out


def fare_labels(df: DataFrame, p33: float, p66: float, col: str = "fare_per_mile") -> DataFrame:
    """Add ``fare_label``: 0 up to p33, 1 up to p66, else 2; ties go to the lower class."""
    x = F.col(col)
    label = F.when(x <= F.lit(p33), 0).when(x <= F.lit(p66), 1).otherwise(2)
    return df.withColumn("fare_label", label.cast("int"))


def fare_label_counts(frame: DataFrame) -> DataFrame:
    """Trips per fare label with the p33 and p66 cut points of the whole frame."""
    p33, p66 = exact_quantiles(frame, "fare_per_mile", [0.33, 0.66])
    return (
        fare_labels(frame, p33, p66)
        .groupBy("fare_label")
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumns({"p33": F.lit(p33).cast("double"), "p66": F.lit(p66).cast("double")})
    )


def band_rows(spark, bounds: list[float], names=BAND_NAMES) -> DataFrame:
    """Three band rows from four ascending bounds (NULL without trips): class_id, band_name, low, high, label."""
    rows = [
        (i, names[i], low, high, None if low is None else band_label(names[i], low, high))
        for i, (low, high) in enumerate(zip(bounds, bounds[1:]))
    ]
    return spark.createDataFrame(
        rows, "class_id int, band_name string, low double, high double, label string"
    )


def robust_price_bands(frame: DataFrame) -> DataFrame:
    """Display ranges p1-p33, p33-p66 and p66-p99 of fare per mile, with label text.

    No row is trimmed: the outer percentiles only shape the labels.
    """
    bounds = exact_quantiles(frame, "fare_per_mile", [0.01, 0.33, 0.66, 0.99])
    return band_rows(frame.sparkSession, bounds)


def total_amount_bands(silver: DataFrame) -> DataFrame:
    """Ranges of total amount: min to p33, p33 to p67, p67 to max."""
    bounds = exact_quantiles(silver, "total_amount", [0, 0.33, 0.67, 1])
    rows = [(k, bounds[k], bounds[k + 1]) for k in range(3)]
    return silver.sparkSession.createDataFrame(rows, "class_id int, low double, high double")


def outlier_report(frame: DataFrame, col: str = "fare_per_mile", above=(20, 100)) -> DataFrame:
    """Min, quartiles, p99 and max of ``col``, and how many rows lie strictly above each threshold.

    Every statistic comes from the per-value counts, so the final aggregate
    sees one row per distinct value.  ``col`` must have no NULLs (the model
    frame has none).
    """
    x = F.col(col)
    aggs = [
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.min(x).alias("min_value"),
        weighted_percentile(col, (0.25, 0.5, 0.75, 0.99)).alias("q"),
        F.max(x).alias("max_value"),
    ]
    aggs += [
        F.coalesce(F.sum(F.when(x > F.lit(t), F.col("n"))), F.lit(0)).cast("bigint").alias(f"above_{t}")
        for t in above
    ]
    stats = value_counts_by(frame, col).agg(*aggs)
    out = [
        "rows",
        "min_value",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p99"),
        "max_value",
    ]
    for t in above:
        out += [
            F.col(f"above_{t}"),
            F.try_divide(F.col(f"above_{t}") * F.lit(100.0), F.col("rows")).alias(f"pct_above_{t}"),
        ]
    return stats.select(*out)


def approx_quantiles_by_month(
    silver: DataFrame, probs=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Exact row count and approximate fare-per-mile percentiles per pickup month.

    Each reported value is an observed rate whose rank is within n / accuracy
    of the requested one; sketches merge across tasks, so no group is sorted.
    """
    frame = model_frame(silver, keys=("pickup_year", "pickup_month"))
    q = F.percentile_approx(F.col("fare_per_mile"), list(probs), accuracy)
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    return (
        frame.groupBy("pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "pickup_year",
            "pickup_month",
            "rows",
            *[F.col("q")[i].alias(n) for i, n in enumerate(names)],
        )
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """How late trips reach the landing zone, by pickup month and store-and-forward flag."""
    timed = raw.filter(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
    lag_us = F.unix_micros("received_at") - F.unix_micros("dropoff_datetime")
    parts = calendar_parts("pickup_datetime")
    received_month = F.year(utc_date("received_at")) * 12 + F.month(utc_date("received_at"))
    pickup_month = parts["pickup_year"] * 12 + parts["pickup_month"]
    lagged = timed.select(
        parts["pickup_year"].alias("pickup_year"),
        parts["pickup_month"].alias("pickup_month"),
        "store_and_fwd_flag",
        (lag_us / F.lit(3.6e9)).alias("lag_hours"),
        (received_month > pickup_month).alias("next_month"),
    )
    return lagged.groupBy("pickup_year", "pickup_month", "store_and_fwd_flag").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("lag_hours") > 24).alias("late_1d"),
        F.count_if(F.col("lag_hours") > 168).alias("late_7d"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if("next_month").alias("received_next_month"),
    )
