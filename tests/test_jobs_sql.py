"""Landing and pricing jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tripmart.plans import landing_jobs as LJ
from tripmart.plans import pricing_jobs as PJ

from sqlcheck import assert_same

CASES = [
    (LJ.duplicate_trip_report, LJ.DUPLICATE_TRIP_REPORT_SQL),
    (LJ.late_arrival_report, LJ.LATE_ARRIVAL_REPORT_SQL),
    (LJ.dedupe_trip_records, LJ.DEDUPE_TRIP_RECORDS_SQL),
    (LJ.ingest_files_to_budget, LJ.INGEST_FILES_TO_BUDGET_SQL),
    (LJ.row_cap, LJ.ROW_CAP_SQL),
    (LJ.ingest_new_files_incremental, LJ.INGEST_NEW_FILES_INCREMENTAL_SQL),
    (PJ.fare_label_counts, PJ.FARE_LABEL_COUNTS_SQL),
    (PJ.encode_categories, PJ.ENCODE_CATEGORIES_SQL),
    (PJ.robust_price_bands, PJ.ROBUST_PRICE_BANDS_SQL),
    (PJ.total_amount_bands, PJ.TOTAL_AMOUNT_BANDS_SQL),
    (PJ.fare_per_mile_outlier_report, PJ.FARE_PER_MILE_OUTLIER_REPORT_SQL),
    (PJ.score_trips_batch, PJ.SCORE_TRIPS_BATCH_SQL),
    (PJ.price_band_mix_by_hour, PJ.PRICE_BAND_MIX_BY_HOUR_SQL),
    (PJ.compare_model_versions, PJ.COMPARE_MODEL_VERSIONS_SQL),
    (PJ.evaluate_price_band_model, PJ.EVALUATE_PRICE_BAND_MODEL_SQL),
]

IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
