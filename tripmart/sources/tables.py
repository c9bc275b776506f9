"""Declared schemas of the landing tables and readers that enforce them.

Raw trips are read with their declared names and types.  A missing column or
a type that differs from the declaration is an error raised before any job
runs, so a bad delivery never reaches bronze.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TRIP_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

FARE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("client_ref", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

PRICING_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.IntegerType()),
        T.StructField("alias", T.StringType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

PRICE_BAND_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.IntegerType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("band_name", T.StringType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
    ]
)

CATEGORY_CODE_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("code", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "trip_records": TRIP_RECORD_SCHEMA,
    "trip_files": TRIP_FILE_SCHEMA,
    "fare_requests": FARE_REQUEST_SCHEMA,
    "pricing_model": PRICING_MODEL_SCHEMA,
    "price_bands": PRICE_BAND_SCHEMA,
    "category_codes": CATEGORY_CODE_SCHEMA,
}

RAW_COLUMNS = [f.name for f in TRIP_RECORD_SCHEMA.fields]


class SchemaMismatchError(ValueError):
    """A stored dataset does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a landing table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatchError unless every declared column is present with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a dataset, verify it against ``schema`` and return the declared columns in order.

    The check uses the file footers only (no data is scanned), so it is cheap
    even for very large inputs.
    """
    df = spark.read.format(fmt).load(path)
    check_schema(df.schema, schema, path)
    return df.select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the landing tables by name with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records, one row per delivered record, unchanged."""
    return read_table(spark, data_dir, "trip_records")
