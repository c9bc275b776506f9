"""Fare-band model jobs: laws, brute-force checks and round trips."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.functions.labels import band_label
from tripmart.operators import pricing as P
from tripmart.operators import reports as R
from tripmart.plans import pricing_jobs as PJ
from tripmart.sources.store import TableStore
from tripmart.sources.tables import read_table


def _within(count, m, p):
    return abs(count - p * m) <= 4 * math.sqrt(p * (1 - p) * m) + 1


def test_keyed_sample_is_reproducible_and_sized(spark, sf01):
    a = PJ.keyed_sample(spark, sf01)
    b = PJ.keyed_sample(spark, sf01).repartition(7)
    key = ["trip_id", "received_at"]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    frame = PJ.model_frame(spark, sf01)
    m = frame.select(*key).distinct().count()
    kept = a.select(*key).distinct().count()
    assert _within(kept, m, 0.82)
    # Identical repeats of a record are kept or dropped together.
    per_key = frame.groupBy(*key).count().join(a.groupBy(*key).count().withColumnRenamed("count", "k"), key)
    assert per_key.filter(F.col("count") != F.col("k")).count() == 0
    other = PJ.keyed_sample(spark, sf01, seed=7).select(*key).distinct()
    overlap = a.select(*key).distinct().join(other, key).count()
    assert _within(overlap, m, 0.82 * 0.82)


def test_split_is_disjoint_complete_and_independent(spark, sf01):
    split = PJ.train_test_split(spark, sf01)
    sample = PJ.keyed_sample(spark, sf01).select("trip_id", "received_at").distinct()
    m = sample.count()
    assert split.count() == m
    assert split.join(sample, ["trip_id", "received_at"], "left_anti").count() == 0
    assert _within(split.filter("is_test").count(), m, 0.2)
    again = PJ.train_test_split(spark, sf01)
    assert split.exceptAll(again).count() == 0


def test_training_set_follows_its_own_cuts_and_codes(spark, sf01):
    t = PJ.build_training_set(spark, sf01)
    p33, p66 = R.exact_quantiles(t, "fare_per_mile", [0.33, 0.66])
    wrong = t.filter(
        F.col("fare_label") != F.when(F.col("fare_per_mile") <= p33, 0).when(F.col("fare_per_mile") <= p66, 1).otherwise(2)
    )
    assert wrong.count() == 0
    store = TableStore.for_source(spark, sf01)
    codes = store.read("training_category_codes").collect()
    for feature in R.CATEGORY_FEATURES:
        cats = sorted((r.category, r.code) for r in codes if r.feature == feature)
        assert [c for _, c in cats] == list(range(len(cats)))
    n = t.count()
    for r in t.groupBy("fare_label").count().collect():
        assert 0.2 < r["count"] / n < 0.5


def _newton_minimiser(X, y, C, iters=60):
    n, d = X.shape
    Xb = np.hstack([np.ones((n, 1)), X])
    W = np.zeros((3, d + 1))
    Y = np.eye(3)[y]
    penal = np.ones(d + 1)
    penal[0] = 0.0
    for _ in range(iters):
        Z = Xb @ W.T
        Z -= Z.max(axis=1, keepdims=True)
        Pm = np.exp(Z)
        Pm /= Pm.sum(axis=1, keepdims=True)
        G = C * (Pm - Y).T @ Xb + W * penal
        H = np.zeros((3 * (d + 1), 3 * (d + 1)))
        for a in range(3):
            for b in range(3):
                w = Pm[:, a] * ((a == b) - Pm[:, b])
                H[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = C * (Xb * w[:, None]).T @ Xb
        H += np.diag(np.tile(penal, 3)) + 1e-9 * np.eye(3 * (d + 1))
        step = np.linalg.lstsq(H, G.reshape(-1), rcond=None)[0].reshape(3, d + 1)
        W -= step
        if np.abs(step).max() < 1e-12:
            break
    W[:, 0] -= W[:, 0].mean()
    return W


def test_fit_matches_the_minimiser(spark, sf001):
    got = {(r.class_id, r.term): r.weight for r in PJ.fit_fare_classifier(spark, sf001).collect()}
    labelled, _, _, _, _ = PJ.label_and_encode(PJ.model_frame(spark, sf001))
    pdf = labelled.select(*R.MODEL_FEATURES, "fare_label").toPandas()
    X = pdf[R.MODEL_FEATURES].to_numpy(dtype=float)
    W = _newton_minimiser(X, pdf["fare_label"].to_numpy(dtype=int), PJ.C_REG)
    for k in range(3):
        for j, term in enumerate(["intercept", *R.MODEL_FEATURES]):
            want, have = W[k, j], got[(k, term)]
            assert abs(have - want) <= max(1e-3 * abs(want), 1e-4), (k, term, have, want)


def test_training_laws_and_publish_round_trip(spark, sf01):
    row = PJ.train_price_band_model(spark, sf01).first()
    assert row.train_rows + row.test_rows == row.sample_rows
    assert row.accuracy > row.majority_share
    assert 0 <= row.weighted_f1 <= 1
    bands = PJ.publish_price_band_model(spark, sf01).orderBy("class_id").collect()
    assert [b.band_name for b in bands] == list(R.BAND_NAMES)
    for prev, cur in zip(bands, bands[1:]):
        assert prev.high == cur.low
    store = TableStore.for_source(spark, sf01)
    cuts = store.read("training_cut_points").first()
    assert (bands[0].high, bands[1].high) == (cuts.p33, cuts.p66)
    for b in bands:
        assert b.low <= b.high and b.label == band_label(b.band_name, b.low, b.high)
    # The published version reloads and predicts as the model before saving did.
    table = store.read("training_set").filter("is_test")
    reloaded = PJ.load_published(store)
    feats = {f: F.col(f) for f in R.MODEL_FEATURES}
    before = table.withColumn("p", reloaded.predict(feats))
    registry = {r.model_version: r for r in PJ.registry(store)}
    assert [v for v, r in registry.items() if r.alias == "Production"] == [reloaded.version]
    m = P.classification_metrics(before.withColumnRenamed("p", "prediction"))
    assert m["accuracy"] == pytest.approx(registry[reloaded.version].accuracy)


def test_metrics_on_a_small_confusion(spark):
    df = spark.createDataFrame(
        list(zip([0, 0, 1, 1, 2, 2], [0, 1, 1, 1, 2, 0])), "fare_label int, prediction int"
    )
    m = P.classification_metrics(df)
    assert m["accuracy"] == pytest.approx(4 / 6)
    assert m["weighted_f1"] == pytest.approx(0.6556, abs=1e-4)


def test_band_labels_round_from_the_binary_value():
    assert band_label("Tarifa Alta", 5.05, 16.825) == "Tarifa Alta  ($5.05 - $16.82)"
    assert band_label("Tarifa Baja", 2.675, 3.0) == "Tarifa Baja  ($2.67 - $3.00)"
    assert band_label("Tarifa Media", 3.61, 5.05) == "Tarifa Media ($3.61 - $5.05)"


# -- requests, checked against a plain-Python reading of the same bodies ----------

def _expected_records(body, codes):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("dataframe_records"), list):
        return None
    recs = doc["dataframe_records"]
    if not all(isinstance(r, dict) for r in recs):
        return None
    out = []
    for r in recs:
        vals = {}
        for f in R.MODEL_FEATURES:
            v = r.get(f)
            if isinstance(v, bool) or v is None or isinstance(v, float):
                text = None if v is None else json.dumps(v)
            elif isinstance(v, int):
                text = str(v)
            elif isinstance(v, str):
                text = v
            else:
                text = json.dumps(v)
            iv = int(text) if text is not None and text.isascii() and text.isdigit() else None
            if iv is not None and iv > 2**31 - 1:
                iv = None
            if f in R.CATEGORY_FEATURES:
                known = codes[f]
                if iv is not None and iv in known.values():
                    vals[f] = iv
                else:
                    vals[f] = known.get(text)
            else:
                lo, hi = P.NUMERIC_RANGES[f]
                vals[f] = iv if iv is not None and lo <= iv <= hi else None
        vals["valid"] = all(vals[f] is not None for f in R.MODEL_FEATURES)
        out.append(vals)
    return out


@pytest.fixture(scope="module")
def request_cases(spark, odd):
    model = PJ.production_model(spark, odd)
    bodies = {r.request_id: r.body for r in read_table(spark, odd, "fare_requests").collect()}
    return model, {rid: _expected_records(b, model.codes) for rid, b in bodies.items()}


def test_exploded_records_match_python_reading(spark, odd, request_cases):
    _, expected = request_cases
    got = {}
    for r in PJ.explode_fare_request_records(spark, odd).collect():
        got.setdefault(r.request_id, []).append((r.position, {f: r[f] for f in R.MODEL_FEATURES + ["valid"]}))
    want = {rid: recs for rid, recs in expected.items() if recs}
    assert set(got) == set(want)
    for rid, recs in want.items():
        assert [v for _, v in sorted(got[rid], key=lambda x: x[0])] == recs


def test_replies_match_python_scoring(spark, odd, request_cases):
    model, expected = request_cases

    def score(v):
        s = [model.intercepts[k] + sum(model.weights[k][f] * v[f] for f in R.MODEL_FEATURES) for k in range(3)]
        k = 0 if s[0] >= s[1] and s[0] >= s[2] else (1 if s[1] >= s[2] else 2)
        name, lo, hi = model.bands[k]
        return band_label(name, lo, hi)

    got = {r.request_id: (r.status, r.predictions) for r in PJ.score_fare_requests(spark, odd).collect()}
    assert set(got) == set(expected)
    for rid, recs in expected.items():
        if recs is None:
            assert got[rid] == ("malformed", None)
        else:
            assert got[rid] == ("ok", [score(v) if v["valid"] else None for v in recs])


def test_weighted_f1_agrees_with_mllib(spark, sf01):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    model = PJ.production_model(spark, sf01)
    scored = model.predict_frame(PJ.labelled_frame(spark, sf01)).filter(F.col("prediction").isNotNull())
    ours = P.classification_metrics(scored)
    pairs = scored.select(F.col("prediction").cast("double"), F.col("fare_label").cast("double").alias("label"))
    theirs = MulticlassClassificationEvaluator(metricName="f1").evaluate(pairs)
    assert ours["weighted_f1"] == pytest.approx(theirs, abs=1e-12)
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(pairs)
    assert ours["accuracy"] == pytest.approx(acc, abs=1e-12)
