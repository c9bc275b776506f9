"""Models that are trained and put to use in one run."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripmart.operators.reports import CATEGORY_FEATURES, MODEL_FEATURES
from tripmart.plans import pricing_jobs as PJ
from tripmart.plans import training_jobs as TJ
from tripmart.plans.layers import silver_from_raw
from tripmart.sources.store import TableStore


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_trip_gets_the_band_of_the_model_just_trained(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    store = TableStore.for_source(spark, data_dir)
    scored = TJ.train_and_score_trips(spark, data_dir)
    silver = silver_from_raw(spark, data_dir)
    trips = silver.dropDuplicates(["trip_id", "received_at"])
    assert scored.count() == trips.count() == scored.dropDuplicates(["trip_id", "received_at"]).count()

    weights = defaultdict(dict)
    for row in PJ.fit_fare_classifier(spark, data_dir).collect():
        weights[row.class_id][row.term] = row.weight
    codes = {(r.feature, r.category): r.code for r in PJ.encode_categories(spark, data_dir).collect()}
    labels = {r.class_id: r.label for r in PJ.robust_price_bands(spark, data_dir).collect()}
    for row in trips.join(scored, ["trip_id", "received_at"]).select(*MODEL_FEATURES, "price_class", "price_band").collect():
        values = [codes.get((f, row[f])) if f in CATEGORY_FEATURES else row[f] for f in MODEL_FEATURES]
        if None in values:
            assert row.price_class is None and row.price_band is None
            continue
        scores = [w["intercept"] + sum(w[f] * v for f, v in zip(MODEL_FEATURES, values)) for _, w in sorted(weights.items())]
        assert scores[row.price_class] >= max(scores) - 0.03
        assert row.price_band == labels[row.price_class]
    latest = max(PJ.registry(store), key=lambda r: r.model_version)
    assert latest.alias is None


def test_a_damaged_model_is_not_used(spark, sf001):
    fitted = PJ.fit_on_all_trips(PJ.model_frame(spark, sf001))
    store = TableStore.for_source(spark, sf001)
    loaded = PJ.load_published(store, version=PJ.publish(store, fitted, {}, {}, alias=None))
    trips = silver_from_raw(spark, sf001)
    TJ.check_saved_model(fitted, loaded, trips)
    loaded.intercepts = [0.0, 0.0, 1e9]
    with pytest.raises(TJ.SavedModelDiffersError):
        TJ.check_saved_model(fitted, loaded, trips)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_forest_predicts_held_out_trips(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = TJ.train_forest_price_model(spark, data_dir, trees=40)
    frame = PJ.labelled_frame(spark, data_dir).dropDuplicates(["trip_id", "received_at"])
    rows = frame.select("trip_id", "received_at", F.col("fare_label").alias("label"), *MODEL_FEATURES)
    rows = rows.join(found, ["trip_id", "received_at"]).collect()
    assert len(rows) == frame.count() == found.count()
    assert all(r.label == r.fare_label and r.predicted_label in (0, 1, 2) for r in rows)

    tests = [r for r in rows if r.is_test]
    assert abs(len(tests) - 0.2 * len(rows)) <= 4 * math.sqrt(0.16 * len(rows)) + 1
    predictions, commonest = defaultdict(set), defaultdict(Counter)
    for r in rows:
        predictions[tuple(r[f] for f in MODEL_FEATURES)].add(r.predicted_label)
        if not r.is_test:
            commonest[r.trip_type][r.fare_label] += 1
    assert all(len(p) == 1 for p in predictions.values())
    right = sum(r.predicted_label == r.fare_label for r in tests)
    plain = sum(commonest[r.trip_type].most_common(1)[0][0] == r.fare_label for r in tests if commonest[r.trip_type])
    assert right / len(tests) >= plain / len(tests) - 0.05
    run = TableStore.for_source(spark, data_dir).read(TJ.FOREST_RUNS).orderBy(F.desc("created_at")).first()
    assert run.accuracy == pytest.approx(right / len(tests)) and run.weighted_f1 > 0


def test_partitions_fit_the_trees_that_grow(spark, monkeypatch):
    monkeypatch.setattr(TJ, "COUNTS_IN_ONE_TASK", 20_000)
    rows = spark.range(0, 1000, numPartitions=1)
    sizes = [r["count"] for r in TJ.dealt_for_trees(rows, trees=200).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110
    assert TJ.dealt_for_trees(rows, trees=20).rdd.getNumPartitions() == 1


def test_a_forest_learns_from_rows_dealt_for_its_trees(spark, sf001, monkeypatch):
    monkeypatch.setattr(TJ, "COUNTS_IN_ONE_TASK", 1000)
    learned = []
    fit = TJ.fit_forest
    monkeypatch.setattr(TJ, "fit_forest", lambda train, trees, depth: learned.append((train.count(), train.rdd.getNumPartitions())) or fit(train, trees, depth))
    found = TJ.train_forest_price_model(spark, sf001, trees=5)
    (rows, parts), = learned
    assert rows >= found.filter("NOT is_test").count() and parts == -(-rows * 5 // 1000)
