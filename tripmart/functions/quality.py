"""Quality rules for raw trips, as boolean Columns.

A NULL in a checked value makes a rule NULL, which both ``filter`` and
``count_if`` treat as failing, so the rules are used unwrapped: plain
comparisons let Catalyst push the range checks into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.trips import epoch_seconds

# Columns that must be present for a trip to be kept.
REQUIRED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "pickup_latitude",
    "pickup_longitude",
    "total_amount",
)

# Stage names of the cleaning funnel, in order.
FUNNEL_STAGES = ("raw", "not_null", "in_range", "positive_duration")


def not_null_rule() -> Column:
    """Both timestamps, distance, pickup coordinates and total amount are present."""
    cond = F.lit(True)
    for name in REQUIRED_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond


def in_range_rule() -> Column:
    """Distance > 0 and total >= 0 (NaN passes both), 1-8 passengers, coordinates on the globe.

    NULL passengers or drop-off coordinates fail here, as does any NaN
    coordinate, since ``between`` is false for NaN.  Spark orders NaN above
    every number, so NaN distances and totals pass; the explicit ``isnan`` keeps
    these predicates out of Parquet row-group skipping, whose min/max
    statistics leave NaN out.
    """
    distance, total = F.col("trip_distance"), F.col("total_amount")
    cond = (
        ((distance > 0) | F.isnan(distance))
        & F.col("passenger_count").between(1, 8)
        & ((total >= 0) | F.isnan(total))
        & F.col("pickup_latitude").between(-90, 90)
        & F.col("pickup_longitude").between(-180, 180)
        & F.col("dropoff_latitude").between(-90, 90)
        & F.col("dropoff_longitude").between(-180, 180)
    )
    return cond


def positive_duration_rule() -> Column:
    """Drop-off falls in a later whole second than pickup."""
    return epoch_seconds("dropoff_datetime") > epoch_seconds("pickup_datetime")


def stage_rules() -> dict[str, Column]:
    """Cumulative pass condition of each funnel stage."""
    nn = not_null_rule()
    ir = nn & in_range_rule()
    return {
        "raw": F.lit(True),
        "not_null": nn,
        "in_range": ir,
        "positive_duration": ir & positive_duration_rule(),
    }


def passes_all_rules() -> Column:
    """True for rows that reach silver."""
    return stage_rules()["positive_duration"]


def broken_rules() -> Column:
    """Names of all rules that a row breaks, in a fixed order; empty for rows that reach silver.

    A NULL in a required column breaks ``missing_value`` alone.  NULL passengers
    and drop-off coordinates break the rule that checks them.
    """

    def off_globe(axis: str, limit: int) -> Column:
        pickup, dropoff = (F.col(f"{end}_{axis}").between(-limit, limit) for end in ("pickup", "dropoff"))
        return ~F.coalesce(pickup, F.lit(True)) | ~F.coalesce(dropoff, F.lit(False))

    broken = {
        "missing_value": ~not_null_rule(),
        "trip_distance": F.col("trip_distance") <= 0,
        "passenger_count": ~F.coalesce(F.col("passenger_count").between(1, 8), F.lit(False)),
        "total_amount": F.col("total_amount") < 0,
        "coordinates": off_globe("latitude", 90) | off_globe("longitude", 180),
        "duration": ~positive_duration_rule(),
    }
    return F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))
