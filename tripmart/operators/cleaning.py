"""Cleaning operators: audit columns, silver trips, feature derivation, funnels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import quality as Q
from tripmart.functions import trips as TF


def audit_columns(df: DataFrame, source: str = "taxis", ingested_at=None) -> DataFrame:
    """Add ``_ingested_at`` (one load time for every row) and ``_source``.

    ``ingested_at`` defaults to the moment this function is called, taken
    once on the driver, so every row and every retry of a task carries the
    same value.
    """
    if ingested_at is None:
        ingested_at = _dt.datetime.now(_dt.timezone.utc)
    return df.withColumns(
        {
            "_ingested_at": F.lit(ingested_at).cast("timestamp"),
            "_source": F.lit(source),
        }
    )


def with_trip_features(df: DataFrame) -> DataFrame:
    """Append the nine trip features to every row, with no filtering."""
    return df.withColumns(TF.duration_and_calendar()).withColumns(TF.rates_and_categories())


def require_not_null(df: DataFrame) -> DataFrame:
    return df.filter(Q.not_null_rule())


def require_ranges(df: DataFrame) -> DataFrame:
    return df.filter(Q.in_range_rule())


def require_positive_duration(df: DataFrame) -> DataFrame:
    return df.filter(Q.positive_duration_rule())


def silver_trips(df: DataFrame) -> DataFrame:
    """Keep trips that pass every quality rule and add the nine features.

    Every input column is kept unchanged and repeated rows stay repeated.
    The three filters are pure column predicates, so Catalyst merges them
    into one filter that it pushes into the Parquet scan.
    """
    return (
        df.transform(require_not_null)
        .transform(require_ranges)
        .transform(require_positive_duration)
        .transform(with_trip_features)
    )


def rejected_trips(df: DataFrame) -> DataFrame:
    """The rows that :func:`silver_trips` drops, unchanged, with the names of all ``broken_rules``."""
    return df.withColumn("broken_rules", Q.broken_rules()).filter(F.size("broken_rules") > 0)


def quality_funnel(df: DataFrame) -> DataFrame:
    """Rows left after each cumulative cleaning stage, in one pass over the input.

    One global aggregate of conditional counts (partial counts per task, a
    single tiny merge), then unpivoted to one row per stage.
    """
    rules = Q.stage_rules()
    counts = df.agg(*[F.count_if(rules[s]).alias(s) for s in Q.FUNNEL_STAGES])
    rows = []
    previous = None
    for order, stage in enumerate(Q.FUNNEL_STAGES, start=1):
        removed = F.lit(0).cast("bigint") if previous is None else F.col(previous) - F.col(stage)
        rows.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(order).alias("stage_order"),
                F.col(stage).alias("rows_left"),
                removed.alias("rows_removed"),
            )
        )
        previous = stage
    return counts.select(F.inline(F.array(*rows)))


def quality_funnel_by_file(df: DataFrame) -> DataFrame:
    """The cleaning funnel per landing file, with the share of rows that reach silver."""
    rules = Q.stage_rules()
    return (
        df.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(rules["not_null"]).alias("not_null_rows"),
            F.count_if(rules["in_range"]).alias("in_range_rows"),
            F.count_if(rules["positive_duration"]).alias("silver_rows"),
        )
        .withColumn("silver_share", F.col("silver_rows") / F.col("raw_rows"))
    )


def trip_features_by_record(df: DataFrame) -> DataFrame:
    """The nine features of every distinct delivered record (trip_id, received_at).

    Rows sharing both keys are identical copies, so one is kept.  The
    de-duplication runs on the two keys plus the few columns the features
    need, with partial aggregation before the shuffle.
    """
    needed = [
        "trip_id",
        "received_at",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "fare_amount",
    ]
    return (
        df.select(*needed)
        .dropDuplicates(["trip_id", "received_at"])
        .transform(with_trip_features)
        .select("trip_id", "received_at", *TF.FEATURE_COLUMNS)
    )


def category_counts(silver: DataFrame, columns=("trip_type", "time_period")) -> DataFrame:
    """Frequency of each value of the given category columns, one row per (column, value).

    The columns are stacked into one (column_name, value) pair per row and
    counted by one aggregate, so the input is read once.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    )
    return (
        silver.select(pairs.alias("p"))
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each value of one column, ordered by value."""
    return df.groupBy(column).count().orderBy(column)
