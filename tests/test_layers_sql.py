"""Layer jobs against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from tripmart.plans import layers as L

from sqlcheck import assert_same

CASES = [
    (L.build_silver, L.SILVER_TRIPS_SQL),
    (L.trip_features, L.TRIP_FEATURES_SQL),
    (L.quality_funnel, L.QUALITY_FUNNEL_SQL),
    (L.quality_funnel_by_file, L.QUALITY_FUNNEL_BY_FILE_SQL),
    (L.build_gold_by_hour, L.GOLD_BY_HOUR_SQL),
    (L.build_gold_by_zone, L.GOLD_BY_ZONE_SQL),
    (L.build_gold_by_vendor, L.GOLD_BY_VENDOR_SQL),
    (L.build_gold_temporal_patterns, L.GOLD_TEMPORAL_PATTERNS_SQL),
    (L.build_gold_payment_analysis, L.GOLD_PAYMENT_ANALYSIS_SQL),
    (L.build_gold_fact_table, L.GOLD_FACT_TABLE_SQL),
    (L.build_and_slice_fact_month, L.FACT_MONTH_SLICE_SQL),
    (L.gold_dynamic_pricing, L.GOLD_DYNAMIC_PRICING_SQL),
    (L.silver_category_counts, L.SILVER_CATEGORY_COUNTS_SQL),
    (L.zone_hour_demand, L.ZONE_HOUR_DEMAND_SQL),
    (L.busiest_zones_top5, L.BUSIEST_ZONES_TOP5_SQL),
    (L.earliest_hour_groups_top5, L.EARLIEST_HOUR_GROUPS_TOP5_SQL),
    (L.temporal_patterns_first10, L.TEMPORAL_PATTERNS_FIRST10_SQL),
    (L.refresh_layers, L.REFRESH_LAYERS_SQL),
    (L.tip_share_by_payment, L.TIP_SHARE_BY_PAYMENT_SQL),
    (L.charge_mismatch_report, L.CHARGE_MISMATCH_REPORT_SQL),
    (L.quarantine_rejected_trips, L.REJECTED_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
