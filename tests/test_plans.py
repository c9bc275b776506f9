"""Physical plans: pushdown, pruning, partition pruning and no Python evaluation."""

from __future__ import annotations

import pytest

from tripmart.operators import cleaning as C
from tripmart.operators import deliveries as D
from tripmart.operators import marts as M
from tripmart.plans import landing_jobs as LJ
from tripmart.plans import layers as L
from tripmart.plans import pricing_jobs as PJ
from tripmart.sources.store import TableStore
from tripmart.sources.tables import trip_records


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_silver_filters_reach_the_scan_of_stored_bronze(spark, sf01):
    L.ingest_bronze(spark, sf01)
    store = TableStore.for_source(spark, sf01)
    silver = C.silver_trips(store.read("bronze"))
    pushed = plan(silver).split("PushedFilters: [")[1].split("]\n")[0]
    for f in ("IsNotNull(pickup_datetime)", "IsNotNull(total_amount)",
              "LessThanOrEqual(passenger_count,8)", "LessThanOrEqual(dropoff_latitude,90.0)"):
        assert f in pushed


def test_gold_reads_only_needed_columns(spark, sf01):
    store = TableStore.for_source(spark, sf01)
    L.ingest_bronze(spark, sf01)
    p = plan(M.gold_by_vendor(C.silver_trips(store.read("bronze"))))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "rate_code_id" not in schema and "store_and_fwd_flag" not in schema
    assert "vendor_id" in schema


def test_fact_slice_prunes_partitions(spark, sf01):
    store = TableStore.for_source(spark, sf01)
    L.build_gold_fact_table(spark, sf01)
    p = plan(L.fact_month_slice(store, 2030, 6))
    assert "PartitionFilters: [isnotnull(pickup_year" in p and "(pickup_year#" in p
    assert "(pickup_month#" in p


@pytest.mark.parametrize("job", [
    L.trip_features, L.quality_funnel_by_file, L.zone_hour_demand, L.approx_median_duration_by_zone,
    LJ.duplicate_trip_report, LJ.late_arrival_report, PJ.fare_per_mile_outlier_report,
    PJ.price_band_mix_by_hour, PJ.explode_fare_request_records, PJ.score_fare_requests,
    PJ.score_trips_batch,
], ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf01, job):
    p = plan(job(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def _simple_plan(df) -> list[str]:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple").splitlines()


@pytest.mark.parametrize("build", [
    lambda raw: M.gold_by_zone(C.silver_trips(raw)),
    lambda raw: M.gold_by_hour(C.silver_trips(raw)),
    lambda raw: D.duplicate_trip_report(raw),
    lambda raw: D.merge_latest(None, None, raw)[1],
    lambda raw: M.approx_median_duration_by_zone(C.silver_trips(raw)),
], ids=["zone", "hour", "duplicates", "delivery_ledger", "zone_median"])
def test_every_hash_shuffle_follows_a_partial_aggregate(spark, sf01, build):
    """A hot key (one pickup cell, one trip id) reaches its shuffle as one partial row per task."""
    lines = _simple_plan(build(trip_records(spark, sf01)))
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            assert "partial_" in lines[i + 1], (line, lines[i + 1])
