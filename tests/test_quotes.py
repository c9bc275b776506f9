"""Fare quotes on held-out trips, and rejected trips beside the kept ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.operators import quotes as Q
from tripmart.plans import layers as L
from tripmart.plans import training_jobs as TJ
from tripmart.sources.store import TableStore
from tripmart.sources.tables import trip_records


def test_quotes_beat_the_usual_fare(spark, sf01):
    quoted = TJ.quote_trip_fares(spark, sf01)
    keys = L.silver_from_raw(spark, sf01).select("trip_id", "received_at").distinct()
    assert quoted.count() == keys.count() == quoted.select("trip_id", "received_at").distinct().count()
    assert quoted.filter("quoted_fare IS NULL OR isnan(quoted_fare)").count() == 0
    assert quoted.groupBy("trip_id").agg(F.count_distinct("is_test").alias("sides")).filter("sides > 1").count() == 0
    run = TableStore.for_source(spark, sf01).read(TJ.QUOTE_RUNS).orderBy(F.desc("created_at")).first()
    assert run.test_trips > 1000 and run.median_error <= 0.5 * run.median_error_of_usual_fare


def test_quotes_are_learned_from_trips_in_order_of_length(spark, sf001, monkeypatch):
    learned = []
    fit = Q.fit_quotes
    monkeypatch.setattr(Q, "fit_quotes", lambda train, *rest: learned.append(train.rdd.glom().collect()) or fit(train, *rest))
    quoted = TJ.quote_trip_fares(spark, sf001, trees=2, depth=3)
    miles = [[float(r.quote_inputs[Q.QUOTE_INPUTS.index("direct_miles")]) for r in part] for part in learned[0]]
    assert all(part == sorted(part) for part in miles)
    assert sum(map(len, miles)) >= quoted.filter("NOT is_test AND fare_amount IS NOT NULL").count() > 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_rejected_and_kept_trips_are_the_input(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = trip_records(spark, data_dir)
    both = L.quarantine_rejected_trips(spark, data_dir).drop("broken_rules").union(L.silver_from_raw(spark, data_dir).select(*raw.columns))
    assert both.count() == raw.count() and both.exceptAll(raw).count() == 0
