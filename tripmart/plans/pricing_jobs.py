"""Fare-band model jobs: training set, training, publishing, evaluation and scoring.

Training follows one fixed order: keyed 82% sample of the model frame, cut
points and category codes fitted on the whole sample, then a keyed 80/20
split, a fit on the train rows and metrics on the test rows.  The labelled
sample is written once as the training table and every later pass (fit,
metrics) reads that table, so the passes see the same rows and the lineage
back to the raw trips is cut.

Published models are stored per version in the same three-table form as the
given model tables (coefficients, category codes, bands) plus the cut
points, with a small registry that names the production version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import pricing as P
from tripmart.operators import reports as R
from tripmart.operators import sampling as S
from tripmart.plans.layers import SILVER_TRIPS_SQL, silver_from_raw
from tripmart.sources.store import TableStore
from tripmart.sources.tables import read_table

SAMPLE_FRACTION = 0.82
TEST_FRACTION = 0.2
SEED = 42
C_REG = 5.0
MAX_ITER = 500

REGISTRY = "price_band_registry"


# -- frames ------------------------------------------------------------------


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows reduced to the record key, fare per mile and the seven features."""
    return R.model_frame(silver_from_raw(spark, data_dir))


def keyed_sample(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                 seed: int = SEED) -> DataFrame:
    """The reproducible training sample: each record key kept with probability ``fraction``."""
    return S.sample_rows(model_frame(spark, data_dir), fraction, seed)


def train_test_split(spark: SparkSession, data_dir: str, test_fraction: float = TEST_FRACTION,
                     seed: int = SEED) -> DataFrame:
    """Train or test flag per distinct record key of the sample."""
    return S.train_test_split(keyed_sample(spark, data_dir), test_fraction, seed)


def fare_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per fare label over the whole model frame, with its p33 and p66."""
    return R.fare_label_counts(model_frame(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of the four categorical features, fitted on the whole model frame."""
    return P.fit_category_codes(model_frame(spark, data_dir))


def codes_dict(codes: DataFrame) -> dict[str, dict[str, int]]:
    out: dict[str, dict[str, int]] = {f: {} for f in R.CATEGORY_FEATURES}
    for r in P.collect_bounded(codes):
        out[r.feature][r.category] = int(r.code)
    return out


BAND_PROBS = [0.01, 0.33, 0.66, 0.99]


def label_and_encode(frame: DataFrame, bounds: list | None = None):
    """Fit cut points and codes on ``frame``; return (encoded frame, p33, p66, codes table, codes).

    ``bounds``, when given, receives p1, p33, p66 and p99, computed in the
    same job as the cut points.
    """
    q = R.exact_quantiles(frame, "fare_per_mile", BAND_PROBS)
    p33, p66 = q[1], q[2]
    if bounds is not None:
        bounds[:] = q
    codes_table = P.fit_category_codes(frame)
    codes = codes_dict(codes_table)
    encoder = P.PriceBandModel(None, [0.0] * 3, [{}] * 3, codes)
    labelled = R.fare_labels(encoder.encode(frame), p33, p66)
    return labelled, p33, p66, codes_table, codes


# -- training set --------------------------------------------------------------

TRAINING_COLUMNS = [
    "trip_id",
    "received_at",
    "fare_per_mile",
    *R.MODEL_FEATURES,
    "fare_label",
    "is_test",
]


def write_training_set(store: TableStore, sample: DataFrame, fraction_test: float = TEST_FRACTION,
                       seed: int = SEED) -> dict:
    """Label, encode and split the sample; store it with its codes and cut points.

    The sample feeds three passes (cut points, codes, the table itself), so
    it is kept in memory and on disk meanwhile.  A lost block is recomputed
    from the raw trips and, the draw being keyed, holds the same rows.
    """
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    bounds: list = []
    try:
        labelled, p33, p66, codes_table, codes = label_and_encode(sample, bounds)
        table = labelled.withColumn("is_test", S.split_flag(fraction_test, seed)).select(*TRAINING_COLUMNS)
        store.replace(table, "training_set")
        store.replace(codes_table, "training_category_codes")
    finally:
        sample.unpersist()
    spark = sample.sparkSession
    store.replace(
        spark.createDataFrame([(float(p33), float(p66))], "p33 double, p66 double"), "training_cut_points"
    )
    return {"p33": p33, "p66": p66, "codes": codes, "bounds": bounds}


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the labelled, encoded and split training table from the raw trips."""
    store = TableStore.for_source(spark, data_dir)
    write_training_set(store, keyed_sample(spark, data_dir))
    return store.read("training_set").select(*TRAINING_COLUMNS)


# -- fit -------------------------------------------------------------------------


def fit_on_all_trips(frame: DataFrame, C: float = C_REG, max_iter: int = MAX_ITER) -> P.PriceBandModel:
    """The classifier fitted on the whole labelled frame, with its codes and bands.

    The frame feeds several passes, so its few columns are kept in memory and on disk meanwhile.
    """
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    bounds: list = []
    try:
        labelled, _, _, _, codes = label_and_encode(frame, bounds)
        model = P.fit_logistic(labelled, C=C, max_iter=max_iter)
    finally:
        frame.unpersist()
    model.codes = codes
    model.bands = {k: (R.BAND_NAMES[k], bounds[k], bounds[k + 1]) for k in range(3)}
    return model


def fit_fare_classifier(spark: SparkSession, data_dir: str, C: float = C_REG,
                        max_iter: int = MAX_ITER) -> DataFrame:
    """Coefficients of the classifier fitted on the whole labelled model frame."""
    model = fit_on_all_trips(model_frame(spark, data_dir), C, max_iter)
    return spark.createDataFrame(model.coefficient_rows(), P.COEFFICIENT_SCHEMA)


def train(store: TableStore, sample: DataFrame, C: float = C_REG, max_iter: int = MAX_ITER):
    """Train on a sample; return (model with its codes, metrics and cut points)."""
    prepared = write_training_set(store, sample)
    table = store.read("training_set")
    model = P.fit_logistic(table.filter(~F.col("is_test")), C=C, max_iter=max_iter)
    model.codes = prepared["codes"]
    test = table.filter("is_test")
    encoded = {f: F.col(f) for f in R.MODEL_FEATURES}
    scored = test.withColumn("prediction", model.predict(encoded))
    metrics = P.classification_metrics(scored)
    counts = table.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if("is_test").alias("test_rows"),
    ).first()
    metrics.update(counts.asDict())
    metrics["p33"] = prepared["p33"]
    metrics["p66"] = prepared["p66"]
    bounds = prepared["bounds"]
    model.bands = {k: (R.BAND_NAMES[k], bounds[k], bounds[k + 1]) for k in range(3)}
    return model, metrics


def train_price_band_model(spark: SparkSession, data_dir: str,
                           fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Train the fare-band classifier end to end and report held-out accuracy and weighted F1.

    The model, its codes, cut points and bands are saved as a new version
    without an alias; :func:`publish_price_band_model` puts one into production.
    """
    store = TableStore.for_source(spark, data_dir)
    sample = keyed_sample(spark, data_dir, fraction)
    model, metrics = train(store, sample)
    publish(store, model, metrics, params={"C": C_REG, "max_iter": MAX_ITER,
                                            "fraction": fraction, "seed": SEED}, alias=None)
    row = (
        metrics["sample_rows"], metrics["train_rows"], metrics["test_rows"], float(metrics["p33"]),
        float(metrics["p66"]), metrics["accuracy"], metrics["weighted_f1"], metrics["majority_share"],
    )
    return spark.createDataFrame(
        [row],
        "sample_rows bigint, train_rows bigint, test_rows bigint, p33 double, p66 double, "
        "accuracy double, weighted_f1 double, majority_share double",
    )


# -- publishing -------------------------------------------------------------------


def registry(store: TableStore) -> list:
    return P.collect_bounded(store.read(REGISTRY)) if store.exists(REGISTRY) else []


def publish(store: TableStore, model: P.PriceBandModel, metrics: dict, params: dict,
            alias: str | None = "Production") -> int:
    """Save a model as the next version, with ``alias`` if given; return the version."""
    spark = store.spark
    previous = registry(store)
    version = 1 + max((r.model_version for r in previous), default=0)
    base = f"price_band_models/v{version}"
    store.replace(
        spark.createDataFrame(
            [(version, alias, k, t, float(w)) for k, t, w in model.coefficient_rows()],
            "model_version int, alias string, class_id int, term string, weight double",
        ),
        f"{base}/pricing_model",
    )
    store.replace(
        spark.createDataFrame(
            [(version, f, c, code) for f, m in model.codes.items() for c, code in m.items()],
            "model_version int, feature string, category string, code int",
        ),
        f"{base}/category_codes",
    )
    store.replace(
        spark.createDataFrame(
            [(version, k, n, float(lo), float(hi)) for k, (n, lo, hi) in sorted(model.bands.items())],
            "model_version int, class_id int, band_name string, low double, high double",
        ),
        f"{base}/price_bands",
    )
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [
        (r.model_version, None if r.alias == alias else r.alias, r.path, r.created_at, r.accuracy,
         r.weighted_f1, r.params)
        for r in previous
    ]
    rows.append(
        (version, alias, store.path(base), now, metrics.get("accuracy"), metrics.get("weighted_f1"),
         repr(sorted(params.items())))
    )
    store.replace(
        spark.createDataFrame(
            rows,
            "model_version int, alias string, path string, created_at timestamp, accuracy double, "
            "weighted_f1 double, params string",
        ),
        REGISTRY,
    )
    return version


def load_published(store: TableStore, alias: str = "Production", version: int | None = None) -> P.PriceBandModel:
    """Load the saved model carrying ``alias``, or the given ``version``."""
    found = [r for r in registry(store) if (r.alias == alias if version is None else r.model_version == version)]
    if len(found) != 1:
        raise LookupError(f"no single saved model with {f'alias {alias!r}' if version is None else f'version {version}'}")
    base = f"price_band_models/v{found[0].model_version}"
    return P.PriceBandModel.load(
        store.read(f"{base}/pricing_model"),
        store.read(f"{base}/category_codes"),
        store.read(f"{base}/price_bands"),
        version=found[0].model_version,
    )


def publish_price_band_model(spark: SparkSession, data_dir: str,
                             fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Train, save the model with codes and p1/p33/p66/p99 bands as the production version.

    Returns the three published band rows with their label text.
    """
    store = TableStore.for_source(spark, data_dir)
    model, metrics = train(store, keyed_sample(spark, data_dir, fraction))
    bounds = [model.bands[0][1], model.bands[0][2], model.bands[1][2], model.bands[2][2]]
    publish(store, model, metrics, params={"C": C_REG, "max_iter": MAX_ITER,
                                            "fraction": fraction, "seed": SEED})
    bands = R.band_rows(spark, bounds)
    store.replace(bands, "published_price_bands")
    return store.read("published_price_bands")


# -- production model over the given tables ---------------------------------------------


def production_model(spark: SparkSession, data_dir: str, alias: str = "Production",
                     version: int | None = None) -> P.PriceBandModel:
    """The given model tables' version carrying ``alias`` (or ``version``)."""
    return P.PriceBandModel.load(
        read_table(spark, data_dir, "pricing_model"),
        read_table(spark, data_dir, "category_codes"),
        read_table(spark, data_dir, "price_bands"),
        alias=alias,
        version=version,
    )


def labelled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole model frame with fare labels from its own p33 and p66."""
    frame = model_frame(spark, data_dir)
    p33, p66 = R.exact_quantiles(frame, "fare_per_mile", [0.33, 0.66])
    return R.fare_labels(frame, p33, p66)


def evaluate_price_band_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted F1 and per-class metrics of the production model on labelled trips."""
    model = production_model(spark, data_dir)
    scored = model.predict_frame(labelled_frame(spark, data_dir))
    return P.metrics_frame(spark, P.classification_metrics(scored))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, scored rows, accuracy and weighted F1 of every model version on the same trips.

    The labelled frame is computed once and kept (memory and disk) for the
    per-version passes; the versions are few and each pass is a projection
    plus a tiny confusion-count aggregate.
    """
    models = P.PriceBandModel.load_all(
        read_table(spark, data_dir, "pricing_model"), read_table(spark, data_dir, "category_codes")
    )
    frame = labelled_frame(spark, data_dir).persist()
    try:
        rows = []
        for v, model in models.items():
            m = P.classification_metrics(model.predict_frame(frame))
            rows.append((v, model.alias, m["rows"], m["scored"], m["accuracy"], m["weighted_f1"]))
    finally:
        frame.unpersist()
    return spark.createDataFrame(
        rows,
        "model_version int, alias string, rows bigint, scored bigint, accuracy double, weighted_f1 double",
    )


# -- scoring -------------------------------------------------------------------------


def scored_trips(model: P.PriceBandModel, silver: DataFrame) -> DataFrame:
    """Predicted class and band text per distinct silver record.

    Rows sharing trip_id and received_at are identical copies.  Each row is
    scored where it lies (a projection), then only the keys, the class and
    the two calendar columns (all fixed-width) are de-duplicated: a hash
    aggregate with partial aggregation and a narrow shuffle.  The band text
    is attached after, from the class.
    """
    scored = model.predict_frame(silver, "price_class").select(
        "trip_id", "received_at", "price_class", "pickup_dayofweek", "pickup_hour"
    )
    records = scored.dropDuplicates(["trip_id", "received_at"])
    return records.select(
        "trip_id",
        "received_at",
        F.lit(model.version).cast("int").alias("model_version"),
        "price_class",
        model.band_text(F.col("price_class")).alias("price_band"),
        "pickup_dayofweek",
        "pickup_hour",
    )


SCORED_COLUMNS = ["trip_id", "received_at", "model_version", "price_class", "price_band"]


def score_trips_batch(spark: SparkSession, data_dir: str, trained_version: int | None = None) -> DataFrame:
    """Score every cleaned trip and store the scored table.

    The model is the production version of the given model tables or, with
    ``trained_version``, one that training saved here.
    """
    store = TableStore.for_source(spark, data_dir)
    if trained_version is None:
        model = production_model(spark, data_dir)
    else:
        model = load_published(store, version=trained_version)
    scored = scored_trips(model, silver_from_raw(spark, data_dir)).select(*SCORED_COLUMNS)
    store.replace(scored, "scored_trips")
    return store.read("scored_trips")


def price_band_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored trips in each price band, by day of week and hour.

    One aggregate per (day, hour) counts every class at once; the counts
    are then unpivoted to one row per class present, so the shares need no
    second aggregate, window or join.
    """
    model = production_model(spark, data_dir)
    scored = scored_trips(model, silver_from_raw(spark, data_dir)).filter(F.col("price_class").isNotNull())
    counts = scored.groupBy("pickup_dayofweek", "pickup_hour").agg(
        F.count(F.lit(1)).alias("all_trips"),
        *[F.count_if(F.col("price_class") == k).alias(f"c{k}") for k in range(P.N_CLASSES)],
    )
    per_class = F.array(*[
        F.struct(F.lit(k).alias("price_class"), F.col(f"c{k}").alias("trips")) for k in range(P.N_CLASSES)
    ])
    return (
        counts.select("pickup_dayofweek", "pickup_hour", "all_trips", F.inline(per_class))
        .filter(F.col("trips") > 0)
        .select(
            "pickup_dayofweek",
            "pickup_hour",
            F.col("price_class").cast("int").alias("price_class"),
            model.band_name(F.col("price_class")).alias("band_name"),
            "trips",
            (F.col("trips") / F.col("all_trips")).alias("share"),
        )
    )


def explode_fare_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, validated row per record of each well-formed logged request.

    Malformed bodies are written with their request_id to a quarantine table.
    """
    store = TableStore.for_source(spark, data_dir)
    model = production_model(spark, data_dir)
    requests = read_table(spark, data_dir, "fare_requests")
    quarantine(store, requests)
    return P.explode_records(model, requests)


def quarantine(store: TableStore, requests: DataFrame) -> None:
    """Store the distinct malformed requests (id, time, client, body)."""
    bad = P.parse_requests(requests.distinct()).filter(~F.col("well_formed"))
    store.replace(bad.select("request_id", "sent_at", "client_ref", "body"), "fare_requests_quarantine")


def score_fare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to every logged request: status and one band text per record, in record order.

    Bodies are parsed once: the replies table keeps the body of malformed
    requests only, and the quarantine table is cut from it.
    """
    store = TableStore.for_source(spark, data_dir)
    model = production_model(spark, data_dir)
    requests = read_table(spark, data_dir, "fare_requests")
    malformed_body = F.when(~F.col("well_formed"), F.col("body")).alias("malformed_body")
    replies = P.answer_requests(model, requests, keep=("sent_at", "client_ref", malformed_body))
    store.replace(replies, "fare_request_replies")
    stored = store.read("fare_request_replies")
    store.replace(
        stored.filter(F.col("status") == "malformed").select(
            "request_id", "sent_at", "client_ref", F.col("malformed_body").alias("body")
        ),
        "fare_requests_quarantine",
    )
    return stored.select("request_id", "status", "predictions")


# -- distribution reports ---------------------------------------------------------------


def robust_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, mid and high fare-per-mile bands from p1, p33, p66 and p99 of the model frame."""
    return R.robust_price_bands(R.model_frame(silver_from_raw(spark, data_dir), keys=()))


def fare_per_mile_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution profile of fare per mile and counts above $20 and $100 per mile."""
    return R.outlier_report(R.model_frame(silver_from_raw(spark, data_dir), keys=()))


def total_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three ranges of total amount over silver, split at p33 and p67."""
    return R.total_amount_bands(silver_from_raw(spark, data_dir))


def approx_fare_per_mile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare-per-mile percentiles per pickup month."""
    return R.approx_quantiles_by_month(silver_from_raw(spark, data_dir))


# -- DuckDB statements of the same results -------------------------------------


_FEATURES = R.MODEL_FEATURES
_NOT_MISSING = " AND ".join(f"{c} IS NOT NULL" for c in ["fare_per_mile", *_FEATURES])

MODEL_FRAME_SQL = f"""
SELECT trip_id, received_at, fare_per_mile, {", ".join(_FEATURES)}
FROM ({SILVER_TRIPS_SQL})
WHERE {_NOT_MISSING} AND NOT isnan(fare_per_mile)
"""

LABELLED_FRAME_SQL = f"""
SELECT f.*, CAST(CASE WHEN fare_per_mile <= q.p33 THEN 0 WHEN fare_per_mile <= q.p66 THEN 1 ELSE 2 END
                 AS INTEGER) AS fare_label, q.p33, q.p66
FROM ({MODEL_FRAME_SQL}) f,
     (SELECT quantile_cont(fare_per_mile, 0.33) AS p33, quantile_cont(fare_per_mile, 0.66) AS p66
      FROM ({MODEL_FRAME_SQL})) q
"""

FARE_LABEL_COUNTS_SQL = f"""
SELECT fare_label, count(*) AS trips, p33, p66 FROM ({LABELLED_FRAME_SQL}) GROUP BY ALL
"""

ENCODE_CATEGORIES_SQL = f"""
WITH f AS ({MODEL_FRAME_SQL})
SELECT feature, category,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS code
FROM ({" UNION ".join(f"SELECT DISTINCT '{c}' AS feature, CAST({c} AS VARCHAR) AS category FROM f"
                      for c in R.CATEGORY_FEATURES)})
"""


def _band_label_sql(name: str, low: str, high: str) -> str:
    return (f"rpad({name}, 12, ' ') || ' ($' || printf('%.2f', {low}) || ' - $' || "
            f"printf('%.2f', {high}) || ')'")


ROBUST_PRICE_BANDS_SQL = f"""
WITH q AS (SELECT quantile_cont(fare_per_mile, [0.01, 0.33, 0.66, 0.99]) AS b FROM ({MODEL_FRAME_SQL}))
SELECT CAST(k AS INTEGER) AS class_id, name AS band_name, b[k + 1] AS low, b[k + 2] AS high,
       {_band_label_sql('name', 'b[k + 1]', 'b[k + 2]')} AS label
FROM q, (VALUES (0, 'Tarifa Baja'), (1, 'Tarifa Media'), (2, 'Tarifa Alta')) AS n(k, name)
"""

TOTAL_AMOUNT_BANDS_SQL = f"""
WITH q AS (SELECT min(total_amount) AS lo, quantile_cont(total_amount, 0.33) AS p33,
                  quantile_cont(total_amount, 0.67) AS p67, max(total_amount) AS hi
           FROM ({SILVER_TRIPS_SQL}))
SELECT 0 AS class_id, lo AS low, p33 AS high FROM q
UNION ALL SELECT 1, p33, p67 FROM q
UNION ALL SELECT 2, p67, hi FROM q
"""

FARE_PER_MILE_OUTLIER_REPORT_SQL = f"""
SELECT count(*) AS rows, min(fare_per_mile) AS min_value,
       quantile_cont(fare_per_mile, 0.25) AS p25, quantile_cont(fare_per_mile, 0.5) AS p50,
       quantile_cont(fare_per_mile, 0.75) AS p75, quantile_cont(fare_per_mile, 0.99) AS p99,
       max(fare_per_mile) AS max_value,
       count(*) FILTER (WHERE fare_per_mile > 20) AS above_20,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fare_per_mile > 20) * 100e0 / count(*) END
           AS pct_above_20,
       count(*) FILTER (WHERE fare_per_mile > 100) AS above_100,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fare_per_mile > 100) * 100e0 / count(*) END
           AS pct_above_100
FROM ({MODEL_FRAME_SQL})
"""


def _weights_sql(version: str) -> str:
    terms = ["intercept", *_FEATURES]
    cols = ", ".join(
        f"max(weight) FILTER (WHERE class_id = {k} AND term = '{t}') AS w{k}_{t}"
        for k in range(3) for t in terms
    )
    return f"(SELECT model_version AS wv, {cols} FROM pricing_model GROUP BY model_version)"


def _encoded_sql(rows: str, version: str) -> str:
    """Rows with the four categories replaced by the codes of ``version`` (NULL when unknown)."""
    joins = " ".join(
        f"LEFT JOIN category_codes c_{c} ON c_{c}.model_version = {version} "
        f"AND c_{c}.feature = '{c}' AND c_{c}.category = r.{c}"
        for c in R.CATEGORY_FEATURES
    )
    other = [c for c in _FEATURES if c not in R.CATEGORY_FEATURES]
    codes = ", ".join(f"c_{c}.code AS {c}" for c in R.CATEGORY_FEATURES)
    return (f"SELECT r.* EXCLUDE ({', '.join(R.CATEGORY_FEATURES)}), {codes} "
            f"FROM ({rows}) r {joins}")


def _predicted_sql(weights: str = "w") -> str:
    scores = []
    for k in range(3):
        s = f"{weights}.w{k}_intercept"
        for f in _FEATURES:
            s = f"({s} + {weights}.w{k}_{f} * CAST({f} AS DOUBLE))"
        scores.append(s)
    present = " AND ".join(f"{f} IS NOT NULL" for f in _FEATURES)
    s0, s1, s2 = scores
    return (f"CAST(CASE WHEN NOT ({present}) THEN NULL WHEN {s0} >= {s1} AND {s0} >= {s2} THEN 0 "
            f"WHEN {s1} >= {s2} THEN 1 ELSE 2 END AS INTEGER)")


_PRODUCTION_SQL = "(SELECT DISTINCT model_version FROM pricing_model WHERE alias = 'Production')"

_SCORED_TRIPS_SQL = f"""
SELECT e.*, {_predicted_sql()} AS price_class
FROM ({_encoded_sql(f"SELECT DISTINCT ON (trip_id, received_at) *, {_PRODUCTION_SQL} AS model_version FROM ({SILVER_TRIPS_SQL})", "r.model_version")}) e
JOIN {_weights_sql('e.model_version')} w ON w.wv = e.model_version
"""

SCORE_TRIPS_BATCH_SQL = f"""
SELECT s.trip_id, s.received_at, CAST(s.model_version AS INTEGER) AS model_version, s.price_class,
       {_band_label_sql('b.band_name', 'b.low', 'b.high')} AS price_band
FROM ({_SCORED_TRIPS_SQL}) s
LEFT JOIN price_bands b ON b.model_version = s.model_version AND b.class_id = s.price_class
"""

PRICE_BAND_MIX_BY_HOUR_SQL = f"""
WITH m AS (
  SELECT pickup_dayofweek, pickup_hour, price_class, model_version, count(*) AS trips
  FROM ({_SCORED_TRIPS_SQL}) WHERE price_class IS NOT NULL GROUP BY ALL
)
SELECT m.pickup_dayofweek, m.pickup_hour, m.price_class, b.band_name, m.trips,
       m.trips / sum(m.trips) OVER (PARTITION BY m.pickup_dayofweek, m.pickup_hour) AS share
FROM m LEFT JOIN price_bands b ON b.model_version = m.model_version AND b.class_id = m.price_class
"""

_VERSION_SCORED_SQL = f"""
SELECT e.model_version, e.fare_label, {_predicted_sql()} AS prediction
FROM ({_encoded_sql(f"SELECT l.*, v.model_version FROM ({LABELLED_FRAME_SQL}) l, (SELECT DISTINCT model_version FROM pricing_model) v", "r.model_version")}) e
JOIN {_weights_sql('e.model_version')} w ON w.wv = e.model_version
"""

_PER_CLASS_SQL = f"""
WITH s AS ({_VERSION_SCORED_SQL}),
k AS (SELECT DISTINCT model_version, c AS class_id FROM s, (VALUES (0), (1), (2)) t(c)),
pc AS (
  SELECT k.model_version, k.class_id,
         count(*) FILTER (WHERE s.fare_label = k.class_id AND s.prediction = k.class_id) AS tp,
         count(*) FILTER (WHERE s.prediction = k.class_id) AS predicted,
         count(*) FILTER (WHERE s.fare_label = k.class_id) AS support
  FROM k JOIN s ON s.model_version = k.model_version
  GROUP BY ALL
), m AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0e0 END AS precision,
            CASE WHEN support > 0 THEN tp / support ELSE 0e0 END AS recall
  FROM pc
)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0e0 END
          AS f1
FROM m
"""

COMPARE_MODEL_VERSIONS_SQL = f"""
WITH s AS ({_VERSION_SCORED_SQL}), c AS ({_PER_CLASS_SQL}),
t AS (SELECT model_version, count(*) AS rows, count(prediction) AS scored,
             count(*) FILTER (WHERE prediction = fare_label) AS correct FROM s GROUP BY ALL),
a AS (SELECT DISTINCT model_version, alias FROM pricing_model)
SELECT CAST(t.model_version AS INTEGER) AS model_version, a.alias, t.rows, t.scored,
       t.correct / t.rows AS accuracy,
       (SELECT sum(c.f1 * c.support) FROM c WHERE c.model_version = t.model_version) / t.rows
           AS weighted_f1
FROM t JOIN a ON a.model_version = t.model_version
"""

EVALUATE_PRICE_BAND_MODEL_SQL = f"""
WITH s AS (SELECT * FROM ({_VERSION_SCORED_SQL}) WHERE model_version = {_PRODUCTION_SQL}),
c AS (SELECT * FROM ({_PER_CLASS_SQL}) WHERE model_version = {_PRODUCTION_SQL}),
t AS (SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = fare_label) AS correct FROM s)
SELECT 'accuracy' AS metric, CAST(NULL AS INTEGER) AS class_id, correct / rows AS value FROM t
UNION ALL SELECT 'weighted_f1', NULL, (SELECT sum(f1 * support) FROM c) / (SELECT rows FROM t)
UNION ALL SELECT 'precision', class_id, precision FROM c
UNION ALL SELECT 'recall', class_id, recall FROM c
UNION ALL SELECT 'f1', class_id, f1 FROM c
UNION ALL SELECT 'support', class_id, CAST(support AS DOUBLE) FROM c
"""
