"""Layer refresh jobs: bronze, silver, the gold aggregates and the fact table.

Each job takes a Spark session and the folder holding the landing tables,
writes its table into the source's ``TableStore`` namespace with that
table's write policy, and returns the stored result read back.

The ``*_SQL`` constants state the same results in DuckDB SQL over the
landing tables (registered as views under their names); the test suite
compares each job with its statement.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.trips import FEATURE_COLUMNS
from tripmart.operators import cleaning as C
from tripmart.operators import marts as M
from tripmart.operators.sampling import union_all
from tripmart.sources.store import TableStore
from tripmart.sources.tables import RAW_COLUMNS, trip_records

log = logging.getLogger(__name__)

DEFAULT_SOURCE = "taxis"
BRONZE_MAX_FILES = 8

SILVER_COLUMNS = RAW_COLUMNS + FEATURE_COLUMNS

GOLD_BUILDERS = {
    "gold_by_hour": M.gold_by_hour,
    "gold_by_zone": M.gold_by_zone,
    "gold_by_vendor": M.gold_by_vendor,
    "gold_temporal_patterns": M.gold_temporal_patterns,
    "gold_payment_analysis": M.gold_payment_analysis,
}

# Stored order of the ordered gold tables (the tables themselves promise no
# order to readers; these are applied before writing, as the layer defines).
def gold_write_order(name: str) -> list:
    return {
        "gold_by_zone": [F.desc("pickup_count"), F.asc("pickup_zone_lat"), F.asc("pickup_zone_lng")],
        "gold_temporal_patterns": [F.asc("pickup_month"), F.asc("pickup_dayofweek")],
    }.get(name, [])

LAYER_TABLES = ("bronze", "silver") + M.GOLD_TABLES


def silver_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed from the raw trips (not stored)."""
    return C.silver_trips(trip_records(spark, data_dir))


# -- bronze -------------------------------------------------------------


def write_bronze(store: TableStore, raw: DataFrame, source: str = DEFAULT_SOURCE,
                 max_files: int | None = BRONZE_MAX_FILES, ingested_at=None) -> None:
    """Store raw rows with audit columns, replacing rows and schema, in at most ``max_files`` files."""
    store.replace(C.audit_columns(raw, source, ingested_at), "bronze", max_files=max_files)


def ingest_bronze(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Copy every raw trip into bronze with ``_ingested_at`` and ``_source``.

    The raw table is read with its declared schema, so a missing column or a
    changed type fails before anything is written.
    """
    store = TableStore.for_source(spark, data_dir)
    write_bronze(store, trip_records(spark, data_dir), source)
    return store.read("bronze")


# -- silver -------------------------------------------------------------


def write_silver(store: TableStore, silver: DataFrame) -> None:
    """Replace silver's rows, keeping stored columns the new rows lack (schema merge)."""
    store.replace_merging_schema(silver, "silver")


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trips, derive the nine features and store the silver table.

    After writing, the trip type and time period frequencies of the stored
    table are logged as a check.  Returns the stored rows with the columns
    this run produced.
    """
    store = TableStore.for_source(spark, data_dir)
    silver = silver_from_raw(spark, data_dir)
    write_silver(store, silver)
    stored = store.read("silver")
    for row in C.category_counts(stored).collect():
        log.info("silver %s=%s: %d trips", row.column_name, row.value, row.trips)
    return stored.select(*silver.columns)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw trip that cleaning drops with all the rules it breaks, and return the stored rows."""
    store = TableStore.for_source(spark, data_dir)
    store.replace(C.rejected_trips(trip_records(spark, data_dir)), "rejected_trips")
    return store.read("rejected_trips")


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine features of every distinct raw record, with no quality filter."""
    return C.trip_features_by_record(trip_records(spark, data_dir))


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and removed at each cumulative cleaning stage."""
    return C.quality_funnel(trip_records(spark, data_dir))


def quality_funnel_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning funnel per landing file."""
    return C.quality_funnel_by_file(trip_records(spark, data_dir))


def silver_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per trip type and per time period among silver rows."""
    return C.category_counts(silver_from_raw(spark, data_dir))


# -- gold ---------------------------------------------------------------


def write_gold(store: TableStore, name: str, table: DataFrame) -> None:
    """Replace a gold table's rows under its existing schema, in its stored order."""
    order = gold_write_order(name)
    if order:
        table = table.orderBy(*order)
    store.replace_keeping_schema(table, name)


def write_fact_table(store: TableStore, silver: DataFrame) -> None:
    """Replace the whole fact table, one directory per pickup year and month."""
    store.replace_partitioned(M.gold_fact_table(silver), "gold_fact_table", M.FACT_PARTITION_COLUMNS)


def read_fact_table(store: TableStore) -> DataFrame:
    return store.read("gold_fact_table").select(*M.FACT_COLUMNS)


def _build_gold(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = TableStore.for_source(spark, data_dir)
    write_gold(store, name, GOLD_BUILDERS[name](silver_from_raw(spark, data_dir)))
    return store.read(name)


def build_gold_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, distance, amount, revenue, passengers and median duration per pickup hour slot."""
    return _build_gold(spark, data_dir, "gold_by_hour")


def build_gold_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, distance and revenue per 0.01 degree pickup cell, stored busiest first."""
    return _build_gold(spark, data_dir, "gold_by_zone")


def build_gold_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, distance, amounts, passengers, revenue and tips per vendor code."""
    return _build_gold(spark, data_dir, "gold_by_vendor")


def build_gold_temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, average amount and revenue per month, weekday and time period."""
    return _build_gold(spark, data_dir, "gold_temporal_patterns")


def build_gold_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, average amount, average tip and revenue per payment type."""
    return _build_gold(spark, data_dir, "gold_payment_analysis")


def build_gold_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per silver trip, stored partitioned by pickup year and month."""
    store = TableStore.for_source(spark, data_dir)
    write_fact_table(store, silver_from_raw(spark, data_dir))
    return read_fact_table(store)


def fact_month_slice(store: TableStore, year: int, month: int) -> DataFrame:
    """Rows of one pickup month of the stored fact table.

    The filter is on the partition columns, so the scan lists and reads only
    that month's directory (``PartitionFilters`` in the plan).
    """
    return (
        store.read("gold_fact_table")
        .filter((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
        .select(*M.FACT_COLUMNS)
    )


def build_and_slice_fact_month(spark: SparkSession, data_dir: str, year: int = 2030,
                               month: int = 6) -> DataFrame:
    """Refresh the fact table from the raw trips, then read one month of it."""
    store = TableStore.for_source(spark, data_dir)
    write_fact_table(store, silver_from_raw(spark, data_dir))
    return fact_month_slice(store, year, month)


def gold_dynamic_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mean and 90th percentile fare per mile by weekday, hour and trip type; stored."""
    store = TableStore.for_source(spark, data_dir)
    store.replace(M.gold_dynamic_pricing(silver_from_raw(spark, data_dir)), "gold_dynamic_pricing")
    return store.read("gold_dynamic_pricing")


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, revenue, mean fare per mile and cell share per grid cell and hour."""
    return M.zone_hour_demand(silver_from_raw(spark, data_dir))


def approx_median_duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and approximate median duration per pickup cell."""
    return M.approx_median_duration_by_zone(silver_from_raw(spark, data_dir))


def approx_distinct_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and estimated distinct pickup cells per pickup month."""
    return M.approx_distinct_cells_by_month(silver_from_raw(spark, data_dir))


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips against fares and the share of tipped trips per payment type and month."""
    return M.tip_share_by_payment(silver_from_raw(spark, data_dir))


def charge_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose total differs from the sum of their charges, per vendor and month."""
    return M.charge_mismatch_report(trip_records(spark, data_dir))


# -- previews -----------------------------------------------------------


def busiest_zones_top5(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k busiest pickup cells, ranked 1..k."""
    zones = M.gold_by_zone(silver_from_raw(spark, data_dir))
    return ranked_top(
        zones,
        [F.desc("pickup_count"), F.asc("pickup_zone_lat"), F.asc("pickup_zone_lng")],
        k,
    )


def earliest_hour_groups_top5(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k hourly groups with the earliest pickup hour, without the median."""
    hours = M.gold_by_hour(silver_from_raw(spark, data_dir)).drop("median_duration")
    return ranked_top(hours, ["pickup_hour", "pickup_year", "pickup_month", "pickup_dayofweek"], k)


def temporal_patterns_first10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first k temporal pattern rows in month, weekday and time period order."""
    patterns = M.gold_temporal_patterns(silver_from_raw(spark, data_dir))
    return ranked_top(patterns, ["pickup_month", "pickup_dayofweek", "time_period"], k)


def ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    """First k rows in a total order, numbered from 1 in a leading ``rank`` column.

    ``orderBy().limit()`` plans as a top-k (each task keeps k rows), so no
    global sort happens; the rank is then numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


# -- whole refresh --------------------------------------------------------


def refresh(store: TableStore, raw: DataFrame, source: str = DEFAULT_SOURCE, ingested_at=None,
            max_files: int | None = BRONZE_MAX_FILES, database: str | None = None) -> DataFrame:
    """Rebuild bronze, silver and the six gold tables in order; return the table summary.

    Each layer is built from the stored layer below it, which also cuts the
    lineage between layers.  Every write replaces its table, so running the
    refresh again, or again after a stop at any point, gives the same tables.
    At the end the new tables become readable by name in the session catalog, in
    ``database`` (default: that of the store).  ``max_files`` caps the files of bronze;
    None lifts the cap for large inputs.
    """
    write_bronze(store, raw, source, max_files, ingested_at)
    write_silver(store, C.silver_trips(store.read("bronze")))
    silver = store.read("silver")
    writes = [lambda n=name, b=build: write_gold(store, n, b(silver)) for name, build in GOLD_BUILDERS.items()]
    writes.append(lambda: write_fact_table(store, silver))
    run_concurrently(writes)
    store.register(LAYER_TABLES, database)
    return table_summary(store, LAYER_TABLES)


def run_concurrently(actions) -> None:
    """Run independent Spark actions from parallel threads; raise the first failure.

    Each gold table is a small job over the same stored silver; submitted
    together, their tasks share the executors instead of each job waiting
    for the previous one's last task.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
    for f in futures:
        f.result()


def table_summary(store: TableStore, names) -> DataFrame:
    """Row count as read back and column count of each stored table, in one job."""
    parts = []
    for name in names:
        df = store.read(name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).alias("column_count"),
            )
        )
    return union_all(parts)


def refresh_layers(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Entry point of the batch refresh: raw trips to bronze, silver and gold."""
    store = TableStore.for_source(spark, data_dir)
    return refresh(store, trip_records(spark, data_dir), source)


def describe_columns(spark: SparkSession, database: str, names) -> DataFrame:
    """Type, rows and filled rows of every column of the named tables; each table is read once."""
    parts = []
    for name in names:
        table = spark.table(f"`{database}`.`{name}`")
        counts = table.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(f"c{i}") for i, c in enumerate(table.columns)])
        columns = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), "row_count", F.col(f"c{i}").alias("filled"))
            for i, (c, kind) in enumerate(table.dtypes)
        ])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(columns)))
    return union_all(parts)


def register_layer_tables(spark: SparkSession, data_dir: str, database: str = "taxis") -> DataFrame:
    """Rebuild every layer, let ``database`` name the new tables, and describe their columns as read by name.

    The tables lie in a store of their own, so their columns are always those of
    the layers, whatever other jobs have stored.
    """
    store = TableStore(spark, f"{TableStore.for_source(spark, data_dir).root}/{database}")
    refresh(store, trip_records(spark, data_dir), database=database)
    return describe_columns(spark, database, LAYER_TABLES)


# -- reconciliation --------------------------------------------------------

# Count and revenue column of each gold table.
RECONCILE_COLUMNS = {
    "gold_by_hour": ("total_trips", "total_revenue"),
    "gold_by_zone": ("pickup_count", "total_revenue"),
    "gold_by_vendor": ("total_trips", "total_revenue"),
    "gold_temporal_patterns": ("trip_count", "revenue"),
    "gold_payment_analysis": ("payment_count", "total_revenue"),
}


class ReconciliationError(AssertionError):
    """A gold table's trips or revenue do not add up to silver's."""


def reconcile(silver: DataFrame, gold: dict[str, DataFrame], rel_tol: float = 1e-9) -> DataFrame:
    """Trips and revenue of each gold table against silver's, with a match flag.

    Silver's two totals are one small aggregate whose values come back to
    the driver and enter the comparison as literals.
    """
    totals = silver.agg(
        F.count(F.lit(1)).alias("silver_trips"), F.sum("total_amount").alias("silver_revenue")
    ).first()
    parts = []
    for name, table in gold.items():
        if name == "gold_fact_table":
            agg = table.agg(
                F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
            )
        else:
            count_col, revenue_col = RECONCILE_COLUMNS[name]
            agg = table.agg(
                F.sum(count_col).cast("bigint").alias("trips"), F.sum(revenue_col).alias("revenue")
            )
        parts.append(agg.select(F.lit(name).alias("table_name"), "trips", "revenue"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumns(
        {
            "silver_trips": F.lit(totals.silver_trips).cast("bigint"),
            "silver_revenue": F.lit(totals.silver_revenue).cast("double"),
        }
    )
    both_nan = F.isnan("revenue") & F.isnan("silver_revenue")
    close = F.abs(F.col("revenue") - F.col("silver_revenue")) <= F.lit(rel_tol) * F.greatest(
        F.abs("revenue"), F.abs("silver_revenue")
    )
    both_null = F.col("revenue").isNull() & F.col("silver_revenue").isNull()
    revenue_ok = both_nan | F.coalesce(close, both_null)
    return out.withColumn(
        "matches",
        F.coalesce((F.col("trips") == F.col("silver_trips")) & revenue_ok, F.lit(False)),
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the layers, then check every stored gold table against stored silver.

    Raises ReconciliationError when any table does not add up.
    """
    store = TableStore.for_source(spark, data_dir)
    refresh(store, trip_records(spark, data_dir))
    gold = {name: store.read(name) for name in M.GOLD_TABLES}
    result = reconcile(store.read("silver"), gold)
    rows = result.collect()
    bad = [r.table_name for r in rows if not r.matches]
    if bad:
        raise ReconciliationError(f"gold tables do not add up to silver: {bad}")
    return result


# -- DuckDB statements of the same results -------------------------------------
#
# Calendar parts are taken in UTC; DuckDB numbers weekdays from Sunday = 0,
# so one is added.  Two-place rounding goes through the decimal text of the
# double and rounds half away from zero, as Spark's round does.


def round2_sql(expr: str) -> str:
    return (
        f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} ELSE "
        f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END"
    )


def _rate_sql(amount: str, per: str) -> str:
    return f"CASE WHEN {per} > 0 THEN {round2_sql(f'({amount} / {per})')} ELSE 0e0 END"


_SECONDS_SQL = "(epoch_us({ts}) // 1000000)"
_UTC_SQL = "({ts} AT TIME ZONE 'UTC')"

TRIP_FEATURES_SELECT_SQL = f"""
  ({_SECONDS_SQL.format(ts='dropoff_datetime')} - {_SECONDS_SQL.format(ts='pickup_datetime')}) / 60e0
      AS trip_duration_minutes,
  CAST(year({_UTC_SQL.format(ts='pickup_datetime')}) AS INTEGER) AS pickup_year,
  CAST(month({_UTC_SQL.format(ts='pickup_datetime')}) AS INTEGER) AS pickup_month,
  CAST(dayofweek({_UTC_SQL.format(ts='pickup_datetime')}) + 1 AS INTEGER) AS pickup_dayofweek,
  CAST(hour({_UTC_SQL.format(ts='pickup_datetime')}) AS INTEGER) AS pickup_hour
"""

RATES_AND_CATEGORIES_SELECT_SQL = f"""
  {_rate_sql('fare_amount', 'trip_distance')} AS fare_per_mile,
  {_rate_sql('fare_amount', 'trip_duration_minutes')} AS fare_per_minute,
  CASE WHEN trip_distance < 1 THEN 'Local'
       WHEN trip_distance BETWEEN 1 AND 5 THEN 'Medium'
       WHEN trip_distance BETWEEN 5 AND 15 THEN 'Long'
       ELSE 'Very_Long' END AS trip_type,
  CASE WHEN pickup_hour BETWEEN 6 AND 9 THEN 'Morning_Rush'
       WHEN pickup_hour BETWEEN 17 AND 20 THEN 'Evening_Rush'
       WHEN pickup_hour BETWEEN 0 AND 5 THEN 'Night'
       ELSE 'Off_Peak' END AS time_period
"""

NOT_NULL_SQL = """pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND trip_distance IS NOT NULL AND pickup_latitude IS NOT NULL
  AND pickup_longitude IS NOT NULL AND total_amount IS NOT NULL"""

IN_RANGE_SQL = """COALESCE(trip_distance > 0 AND passenger_count BETWEEN 1 AND 8
  AND total_amount >= 0 AND pickup_latitude BETWEEN -90 AND 90
  AND pickup_longitude BETWEEN -180 AND 180 AND dropoff_latitude BETWEEN -90 AND 90
  AND dropoff_longitude BETWEEN -180 AND 180, false)"""

POSITIVE_DURATION_SQL = (
    f"COALESCE({_SECONDS_SQL.format(ts='dropoff_datetime')} > "
    f"{_SECONDS_SQL.format(ts='pickup_datetime')}, false)"
)

SILVER_TRIPS_SQL = f"""
SELECT *, {RATES_AND_CATEGORIES_SELECT_SQL}
FROM (
  SELECT *, {TRIP_FEATURES_SELECT_SQL}
  FROM trip_records
  WHERE {NOT_NULL_SQL} AND {IN_RANGE_SQL} AND {POSITIVE_DURATION_SQL}
)
"""

REJECTED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN NOT ({NOT_NULL_SQL}) THEN 'missing_value' END,
    CASE WHEN trip_distance <= 0 THEN 'trip_distance' END,
    CASE WHEN passenger_count IS NULL OR passenger_count NOT BETWEEN 1 AND 8 THEN 'passenger_count' END,
    CASE WHEN total_amount < 0 THEN 'total_amount' END,
    CASE WHEN pickup_latitude NOT BETWEEN -90 AND 90 OR pickup_longitude NOT BETWEEN -180 AND 180
           OR dropoff_latitude IS NULL OR dropoff_latitude NOT BETWEEN -90 AND 90
           OR dropoff_longitude IS NULL OR dropoff_longitude NOT BETWEEN -180 AND 180 THEN 'coordinates' END,
    CASE WHEN pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND NOT ({POSITIVE_DURATION_SQL}) THEN 'duration' END
  ], lambda x: x IS NOT NULL) AS broken_rules
  FROM trip_records
)
WHERE len(broken_rules) > 0
"""

TRIP_FEATURES_SQL = f"""
SELECT trip_id, received_at, trip_duration_minutes, pickup_year, pickup_month, pickup_dayofweek,
       pickup_hour, fare_per_mile, fare_per_minute, trip_type, time_period
FROM (
  SELECT *, {RATES_AND_CATEGORIES_SELECT_SQL}
  FROM (
    SELECT *, {TRIP_FEATURES_SELECT_SQL}
    FROM (SELECT DISTINCT ON (trip_id, received_at) * FROM trip_records)
  )
)
"""

QUALITY_FUNNEL_SQL = f"""
WITH c AS (
  SELECT count(*) AS raw,
         count(*) FILTER (WHERE {NOT_NULL_SQL}) AS not_null,
         count(*) FILTER (WHERE {NOT_NULL_SQL} AND {IN_RANGE_SQL}) AS in_range,
         count(*) FILTER (WHERE {NOT_NULL_SQL} AND {IN_RANGE_SQL} AND {POSITIVE_DURATION_SQL})
             AS positive_duration
  FROM trip_records
)
SELECT 'raw' AS stage, 1 AS stage_order, raw AS rows_left, CAST(0 AS BIGINT) AS rows_removed FROM c
UNION ALL SELECT 'not_null', 2, not_null, raw - not_null FROM c
UNION ALL SELECT 'in_range', 3, in_range, not_null - in_range FROM c
UNION ALL SELECT 'positive_duration', 4, positive_duration, in_range - positive_duration FROM c
"""

QUALITY_FUNNEL_BY_FILE_SQL = f"""
SELECT source_file,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE {NOT_NULL_SQL}) AS not_null_rows,
       count(*) FILTER (WHERE {NOT_NULL_SQL} AND {IN_RANGE_SQL}) AS in_range_rows,
       count(*) FILTER (WHERE {NOT_NULL_SQL} AND {IN_RANGE_SQL} AND {POSITIVE_DURATION_SQL})
           AS silver_rows,
       count(*) FILTER (WHERE {NOT_NULL_SQL} AND {IN_RANGE_SQL} AND {POSITIVE_DURATION_SQL})
           / count(*) AS silver_share
FROM trip_records
GROUP BY source_file
"""

GOLD_BY_HOUR_SQL = f"""
SELECT pickup_year, pickup_month, pickup_dayofweek, pickup_hour,
       count(*) AS total_trips, avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_fare,
       sum(total_amount) AS total_revenue, avg(passenger_count) AS avg_passengers,
       quantile_disc(trip_duration_minutes, 0.5) AS median_duration
FROM ({SILVER_TRIPS_SQL})
GROUP BY ALL
"""

_ZONE_SQL = f"""{round2_sql('pickup_latitude')} AS pickup_zone_lat,
       {round2_sql('pickup_longitude')} AS pickup_zone_lng"""

GOLD_BY_ZONE_SQL = f"""
SELECT pickup_zone_lat, pickup_zone_lng, count(*) AS pickup_count,
       avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue
FROM (SELECT *, {_ZONE_SQL} FROM ({SILVER_TRIPS_SQL}))
GROUP BY ALL
"""

GOLD_BY_VENDOR_SQL = f"""
SELECT vendor_id, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
       avg(total_amount) AS avg_fare, avg(passenger_count) AS avg_passengers,
       sum(total_amount) AS total_revenue, avg(tip_amount) AS avg_tip
FROM ({SILVER_TRIPS_SQL})
GROUP BY ALL
"""

GOLD_TEMPORAL_PATTERNS_SQL = f"""
SELECT pickup_month, pickup_dayofweek, time_period, count(*) AS trip_count,
       avg(total_amount) AS avg_fare, sum(total_amount) AS revenue
FROM ({SILVER_TRIPS_SQL})
GROUP BY ALL
"""

GOLD_PAYMENT_ANALYSIS_SQL = f"""
SELECT payment_type, count(*) AS payment_count, avg(total_amount) AS avg_amount,
       avg(tip_amount) AS avg_tip, sum(total_amount) AS total_revenue
FROM ({SILVER_TRIPS_SQL})
GROUP BY ALL
"""

GOLD_FACT_TABLE_SQL = f"""
SELECT {", ".join(M.FACT_COLUMNS)}
FROM ({SILVER_TRIPS_SQL})
"""

FACT_MONTH_SLICE_SQL = f"""
SELECT * FROM ({GOLD_FACT_TABLE_SQL}) WHERE pickup_year = 2030 AND pickup_month = 6
"""

GOLD_DYNAMIC_PRICING_SQL = f"""
SELECT pickup_dayofweek, pickup_hour, trip_type, count(*) AS trips,
       quantile_cont(fare_per_mile, 0.5) AS median_fare_per_mile,
       avg(fare_per_mile) AS avg_fare_per_mile,
       quantile_cont(fare_per_mile, 0.9) AS p90_fare_per_mile
FROM ({SILVER_TRIPS_SQL})
WHERE fare_per_mile IS NOT NULL AND NOT isnan(fare_per_mile)
GROUP BY ALL
"""

SILVER_CATEGORY_COUNTS_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL})
SELECT 'trip_type' AS column_name, trip_type AS value, count(*) AS trips FROM s GROUP BY trip_type
UNION ALL
SELECT 'time_period', time_period, count(*) FROM s GROUP BY time_period
"""

ZONE_HOUR_DEMAND_SQL = f"""
WITH z AS (
  SELECT pickup_zone_lat, pickup_zone_lng, pickup_hour, count(*) AS pickups,
         sum(total_amount) AS total_revenue, avg(fare_per_mile) AS avg_fare_per_mile
  FROM (SELECT *, {_ZONE_SQL} FROM ({SILVER_TRIPS_SQL}))
  GROUP BY ALL
)
SELECT *, pickups / sum(pickups) OVER (PARTITION BY pickup_zone_lat, pickup_zone_lng) AS share_of_cell
FROM z
"""

BUSIEST_ZONES_TOP5_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pickup_count DESC, pickup_zone_lat, pickup_zone_lng) AS INTEGER)
           AS rank, *
FROM ({GOLD_BY_ZONE_SQL})
ORDER BY rank LIMIT 5
"""

EARLIEST_HOUR_GROUPS_TOP5_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pickup_hour, pickup_year, pickup_month, pickup_dayofweek)
            AS INTEGER) AS rank,
       pickup_year, pickup_month, pickup_dayofweek, pickup_hour, total_trips, avg_distance, avg_fare,
       total_revenue, avg_passengers
FROM ({GOLD_BY_HOUR_SQL})
ORDER BY rank LIMIT 5
"""

TEMPORAL_PATTERNS_FIRST10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pickup_month, pickup_dayofweek, time_period) AS INTEGER)
           AS rank, *
FROM ({GOLD_TEMPORAL_PATTERNS_SQL})
ORDER BY rank LIMIT 10
"""

_LAYER_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {rows} AS row_count, {cols} AS column_count"
    for name, rows, cols in [
        ("bronze", "(SELECT count(*) FROM trip_records)", 23),
        ("silver", "(SELECT count(*) FROM s)", 32),
        ("gold_by_hour", "(SELECT count(*) FROM (SELECT DISTINCT pickup_year, pickup_month, "
                         "pickup_dayofweek, pickup_hour FROM s))", 10),
        ("gold_by_zone", f"(SELECT count(*) FROM ({GOLD_BY_ZONE_SQL}))", 5),
        ("gold_by_vendor", "(SELECT count(DISTINCT COALESCE(vendor_id, chr(0))) FROM s)", 7),
        ("gold_temporal_patterns", "(SELECT count(*) FROM (SELECT DISTINCT pickup_month, "
                                   "pickup_dayofweek, time_period FROM s))", 6),
        ("gold_payment_analysis", "(SELECT count(DISTINCT COALESCE(payment_type, chr(0))) FROM s)", 5),
        ("gold_fact_table", "(SELECT count(*) FROM s)", 27),
    ]
)

REFRESH_LAYERS_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL})
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(column_count AS INTEGER) AS column_count
FROM ({_LAYER_COUNTS_SQL})
"""

TIP_SHARE_BY_PAYMENT_SQL = f"""
SELECT payment_type, pickup_year, pickup_month, count(*) AS trips, sum(tip_amount) AS total_tip,
       sum(fare_amount) AS total_fare, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_share,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share
FROM ({SILVER_TRIPS_SQL})
GROUP BY ALL
"""

CHARGE_MISMATCH_REPORT_SQL = """
SELECT vendor_id, pickup_year, pickup_month, count(*) AS trips, count(diff) AS checked,
       count(*) FILTER (WHERE diff > 0.005) AS mismatches, max(diff) AS max_abs_diff
FROM (
  SELECT vendor_id,
         CAST(year(pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS pickup_year,
         CAST(month(pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS pickup_month,
         abs(total_amount - (0e0 + fare_amount + extra + mta_tax + tip_amount + tolls_amount)) AS diff
  FROM trip_records
)
GROUP BY ALL
"""
