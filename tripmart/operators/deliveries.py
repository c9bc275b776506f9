"""Repeated deliveries of trip records: reports and the latest-delivery merge.

A trip record can reach the landing zone more than once: exact copies inside
one file (same trip_id and received_at) and re-sent copies with a later
received_at, often in a later file.  Rows sharing trip_id and received_at are
identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.sources.tables import RAW_COLUMNS, TRIP_RECORD_SCHEMA

# Columns that describe the trip itself, as opposed to its delivery.
CONTENT_COLUMNS = [c for c in RAW_COLUMNS if c not in ("trip_id", "source_file", "received_at")]


def content_fingerprints(columns=CONTENT_COLUMNS) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's trip content.

    Equal contents always hash alike: NaN payloads and -0.0 are normalised
    first, and a bit mask of NULL positions is hashed along, so NULL = NULL
    and a NULL never collides with a shifted value.  Different contents
    collide in both hashes with probability about 2^-128.
    """
    types = {f.name: f.dataType for f in TRIP_RECORD_SCHEMA.fields}
    mask = F.lit(0).cast("bigint")
    values = []
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
        v = F.col(c)
        if isinstance(types[c], T.DoubleType):
            v = F.when(F.isnan(v), F.lit(float("nan"))).when(v == 0, F.lit(0.0)).otherwise(v)
        values.append(v)
    first = F.xxhash64(F.lit("content.a"), mask, *values)
    second = F.xxhash64(F.lit("content.b"), mask, *reversed(values))
    return first, second


def duplicate_trip_report(raw: DataFrame) -> DataFrame:
    """One row per trip_id delivered more than once.

    Only narrow columns (ids, delivery time, file and two content hashes)
    are shuffled.  Level one collapses exact copies (rows sharing trip_id and
    received_at are identical); level two compares the deliveries of a trip:
    contents differ when either hash has two values.  Both levels combine
    partially in every task before their shuffle, so even a trip_id holding
    a large share of all rows sends one partial row per task.
    """
    h1, h2 = content_fingerprints()
    narrow = raw.select("trip_id", "received_at", "source_file", h1.alias("h1"), h2.alias("h2"))
    deliveries = narrow.groupBy("trip_id", "received_at", "source_file", "h1", "h2").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        deliveries.groupBy("trip_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("deliveries"),
            F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            ((F.min("h1") != F.max("h1")) | (F.min("h2") != F.max("h2"))).alias("content_differs"),
        )
        .filter(F.col("copies") > 1)
    )


def delivery_ledger(raw: DataFrame) -> DataFrame:
    """Copies per delivery (trip_id, received_at): a narrow, partially aggregated count."""
    return raw.groupBy("trip_id", "received_at").agg(F.count(F.lit(1)).alias("copies"))


def merge_ledgers(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Union of two delivery ledgers; a delivery seen in both keeps the larger copy count.

    Merging the same rows again therefore changes nothing, while a delivery
    not seen before is added.
    """
    if stored is None:
        return incoming
    return (
        stored.select("trip_id", "received_at", "copies")
        .unionByName(incoming)
        .groupBy("trip_id", "received_at")
        .agg(F.max("copies").alias("copies"))
    )


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per trip_id, the row with the latest received_at (copies of it are identical)."""
    return rows.groupBy("trip_id").agg(F.max_by(F.struct(*RAW_COLUMNS), "received_at").alias("row"))


def merge_latest(stored: DataFrame | None, stored_ledger: DataFrame | None,
                 incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert raw rows into the one-row-per-trip table; return (trips, ledger).

    ``trips`` keeps, per trip_id, the latest delivery's row and
    ``deliveries``, the number of delivered rows; ``ledger`` holds the copy
    count of every (trip_id, received_at) delivery.  The stored latest rows
    and the incoming rows compete for the latest row; the ledgers merge by
    delivery.  Every step is an aggregate that combines partially before its
    shuffle (a hot trip_id costs one partial row per task), and no group is
    collected into an array.  The two results join on trip_id, one row each.
    """
    ledger = merge_ledgers(stored_ledger, delivery_ledger(incoming))
    candidates = incoming.select(*RAW_COLUMNS)
    if stored is not None:
        candidates = candidates.unionByName(stored.select(*RAW_COLUMNS))
    counts = ledger.groupBy("trip_id").agg(F.sum("copies").alias("deliveries"))
    trips = latest_rows(candidates).join(counts, "trip_id").select(
        *[F.col("row")[c].alias(c) for c in RAW_COLUMNS], F.col("deliveries").cast("bigint")
    )
    return trips, ledger
