"""The gold reconciliation gate: passes on a fresh refresh, fails on a broken table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.operators import marts as M
from tripmart.plans import layers as L
from tripmart.sources.store import TableStore


def test_fresh_refresh_reconciles(spark, sf01):
    rows = {r.table_name: r for r in L.gold_reconciliation(spark, sf01).collect()}
    assert set(rows) == set(M.GOLD_TABLES)
    silver = L.silver_from_raw(spark, sf01).agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s")).first()
    for r in rows.values():
        assert r.matches and r.trips == silver.n == r.silver_trips
        assert r.revenue == pytest.approx(silver.s, rel=1e-9)


def test_a_table_that_lost_rows_fails_the_gate(spark, sf01):
    store = TableStore.for_source(spark, sf01)
    L.refresh(store, L.trip_records(spark, sf01))
    gold = {name: store.read(name) for name in M.GOLD_TABLES}
    gold["gold_by_vendor"] = gold["gold_by_vendor"].filter(F.col("vendor_id").isNotNull())
    rows = {r.table_name: r.matches for r in L.reconcile(store.read("silver"), gold).collect()}
    assert rows.pop("gold_by_vendor") is False
    assert all(rows.values())


def test_second_refresh_leaves_the_same_tables(spark, sf001):
    store = TableStore.for_source(spark, sf001)

    def snapshot():
        out = {}
        for name in L.LAYER_TABLES:
            df = store.read(name).drop("_ingested_at")
            # Keep a copy in memory: the second refresh overwrites the files.
            out[name] = spark.createDataFrame(df.collect(), df.schema)
        return out

    L.refresh_layers(spark, sf001)
    first = snapshot()
    L.refresh_layers(spark, sf001)
    for name, before in first.items():
        after = store.read(name).drop("_ingested_at")
        assert after.columns == before.columns, name
        assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0, name
