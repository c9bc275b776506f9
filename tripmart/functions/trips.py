"""Column expressions for trip features.

All calendar parts are computed from whole epoch seconds, so they are UTC
whatever the session time zone is, and every expression stays a built-in
Catalyst expression (whole-stage code generation, no Python at run time).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_COLUMNS = [
    "trip_duration_minutes",
    "pickup_year",
    "pickup_month",
    "pickup_dayofweek",
    "pickup_hour",
    "fare_per_mile",
    "fare_per_minute",
    "trip_type",
    "time_period",
]

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC; sub-second digits are dropped."""
    return F.unix_seconds(_col(ts))


def trip_duration_minutes(start="pickup_datetime", end="dropoff_datetime") -> Column:
    """Minutes between two timestamps, each first truncated to whole seconds; unrounded.

    00:00:00.9 to 00:00:01.1 gives 1/60, not 0.
    """
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts) -> Column:
    """Hour of day 0-23 of a timestamp in UTC."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def calendar_parts(ts="pickup_datetime", prefix: str = "pickup") -> dict[str, Column]:
    """Year, month, day of week (Sunday = 1 .. Saturday = 7) and hour, in UTC."""
    day = utc_date(ts)
    return {
        f"{prefix}_year": F.year(day),
        f"{prefix}_month": F.month(day),
        f"{prefix}_dayofweek": F.dayofweek(day),
        f"{prefix}_hour": utc_hour(ts),
    }


def rate(amount, per) -> Column:
    """``amount / per`` rounded half-up to cents, or 0 unless ``per`` > 0.

    Rounding works on the decimal form of the double, so 1.005 gives 1.01.
    NaN counts as above every number, so a NaN divisor gives NaN; a NULL
    divisor gives 0 and a NULL amount with a positive divisor gives NULL.
    """
    per = _col(per)
    return F.when(per > 0, F.round(_col(amount) / per, 2)).otherwise(F.lit(0.0))


def fare_per_mile(fare="fare_amount", distance="trip_distance") -> Column:
    return rate(fare, distance)


def fare_per_minute(fare="fare_amount", minutes="trip_duration_minutes") -> Column:
    return rate(fare, minutes)


def trip_type(distance="trip_distance") -> Column:
    """Local below 1 mile, Medium up to 5, Long up to 15, else Very_Long (NULL and NaN too)."""
    miles = _col(distance)
    return F.when(miles < 1, "Local").when(miles <= 5, "Medium").when(miles <= 15, "Long").otherwise("Very_Long")


def time_period(hour="pickup_hour") -> Column:
    """Night 0-5, Morning_Rush 6-9, Evening_Rush 17-20, else Off_Peak (NULL too)."""
    hour = _col(hour)
    return (
        F.when(hour < 6, "Night")
        .when(hour < 10, "Morning_Rush")
        .when((hour >= 17) & (hour < 21), "Evening_Rush")
        .otherwise("Off_Peak")
    )


def grid_cell(lat="pickup_latitude", lng="pickup_longitude", digits: int = 2) -> dict[str, Column]:
    """Pickup grid cell: coordinates rounded half-up to ``digits`` places (nearest, not floor)."""
    return {
        "pickup_zone_lat": F.round(_col(lat), digits),
        "pickup_zone_lng": F.round(_col(lng), digits),
    }


def duration_and_calendar() -> dict[str, Column]:
    """First group of derived columns: duration and UTC calendar parts of pickup."""
    return {"trip_duration_minutes": trip_duration_minutes(), **calendar_parts("pickup_datetime")}


def rates_and_categories() -> dict[str, Column]:
    """Second group, which refers to the first by name: fare rates and categories."""
    return {
        "fare_per_mile": fare_per_mile(),
        "fare_per_minute": fare_per_minute(),
        "trip_type": trip_type(),
        "time_period": time_period(),
    }
