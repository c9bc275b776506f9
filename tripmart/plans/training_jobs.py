"""Jobs that train a model on all trips and put it to use in the same run.

Both save the model first and then score with what they load again, so that the
scores are those which any later job gets from the saved files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import pricing as P
from tripmart.operators import quotes as Q
from tripmart.operators import reports as R
from tripmart.operators import sampling as S
from tripmart.plans import pricing_jobs as PJ
from tripmart.plans.layers import silver_from_raw
from tripmart.sources.store import TableStore

TREES = 200
TREE_DEPTH = 6
FOREST_RUNS = "price_forest_runs"
QUOTE_TREES = 40
QUOTE_DEPTH = 10
QUOTE_RUNS = "fare_quote_runs"
#: Rows times trees in one partition of a forest's training rows.
COUNTS_IN_ONE_TASK = 25_000_000


class SavedModelDiffersError(AssertionError):
    """A saved model does not predict what it did before saving."""


# -- linear model: train, save, load, score -------------------------------------------


def check_saved_model(fitted: P.PriceBandModel, loaded: P.PriceBandModel, trips: DataFrame) -> None:
    """Raise unless both models give every trip the same class and label text."""
    both = loaded.predict_frame(fitted.predict_frame(trips, "_before"), "_after")
    texts = fitted.band_text(F.col("_before")), loaded.band_text(F.col("_after"))
    same = F.col("_before").eqNullSafe(F.col("_after")) & texts[0].eqNullSafe(texts[1])
    differing = both.agg(F.count_if(~same)).first()[0]
    if differing:
        raise SavedModelDiffersError(f"{differing} trips get another band from the saved model")


def train_and_score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare-band classifier on all labelled trips and give every cleaned trip its band.

    Coefficients, codes and bands are saved together as a new version without an
    alias.  The version is loaded again and must predict what the fitted model
    does before its scores are written.  Trips left out of training are scored
    too; a category that the model does not know gives a NULL band.
    """
    store = TableStore.for_source(spark, data_dir)
    fitted = PJ.fit_on_all_trips(PJ.model_frame(spark, data_dir))
    params = {"C": PJ.C_REG, "max_iter": PJ.MAX_ITER, "fraction": 1.0}
    version = PJ.publish(store, fitted, {}, params, alias=None)
    loaded = PJ.load_published(store, version=version)
    trips = silver_from_raw(spark, data_dir).select(*S.RECORD_KEY, *R.MODEL_FEATURES)
    trips = trips.dropDuplicates(list(S.RECORD_KEY)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_saved_model(fitted, loaded, trips)
        scored = loaded.predict_frame(trips, "price_class").select(
            *S.RECORD_KEY, "price_class", loaded.band_text(F.col("price_class")).alias("price_band")
        )
        store.replace(scored, "newly_scored_trips")
    finally:
        trips.unpersist()
    return store.read("newly_scored_trips")


# -- random forest -------------------------------------------------------------------


def dealt_for_trees(train: DataFrame, trees: int, order: list[str] = ()) -> DataFrame:
    """``train`` in so many partitions that no task holds too much while ``trees`` trees grow.

    Each row then carries a number for every tree, which takes far more memory
    than its features and than the files it came from.  Rows dealt anew are sorted by
    ``order``: like rows side by side take the same way through most trees, which
    spares the processor's cache.
    """
    parts = -(-train.count() * trees // COUNTS_IN_ONE_TASK)
    if parts <= train.rdd.getNumPartitions():
        return train
    dealt = train.repartition(parts)
    return dealt.sortWithinPartitions(*order) if order else dealt


def fit_forest(train: DataFrame, trees: int = TREES, depth: int = TREE_DEPTH, seed: int = PJ.SEED) -> RandomForestClassificationModel:
    """Random forest over the encoded features of all ``train`` rows.

    Trees grow together, level by level: each pass over the rows collects split
    statistics per feature value, so their size depends on the trees and not on the
    rows.  Shallow trees are walked anew for each row, which is cheaper than to store
    every row's place in every tree.
    """
    rows = train.select("features", F.col("fare_label").cast("double").alias("label"))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=1.0, seed=seed, maxMemoryInMB=512
    )
    return forest.fit(rows)


def train_forest_price_model(spark: SparkSession, data_dir: str, trees: int = TREES, depth: int = TREE_DEPTH) -> DataFrame:
    """Train a random forest on all labelled trips outside the test set and predict every labelled trip.

    Labels, cut points and codes are those of the whole model frame.  The test set
    is a fifth of the record keys, drawn by seed and key; copies of a record go
    together.  The forest is saved with its codes, and its accuracy and weighted F1
    on the test trips are added to the table of forest runs.
    """
    store = TableStore.for_source(spark, data_dir)
    frame = PJ.model_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labelled, _, _, codes, _ = PJ.label_and_encode(frame)
        flagged = labelled.withColumn("is_test", S.split_flag(PJ.TEST_FRACTION, PJ.SEED))
        store.replace(flagged.select(*S.RECORD_KEY, *R.MODEL_FEATURES, "fare_label", "is_test"), "forest_trips")
        run = f"price_forests/{uuid.uuid4().hex}"
        store.replace(codes, f"{run}/category_codes")
    finally:
        frame.unpersist()
    trips = VectorAssembler(inputCols=R.MODEL_FEATURES, outputCol="features").transform(store.read("forest_trips"))
    train = dealt_for_trees(trips.filter(~F.col("is_test")), trees, R.MODEL_FEATURES)
    train = train.select("features", "fare_label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit_forest(train, trees, depth).save(store.path(f"{run}/forest"))
    finally:
        train.unpersist()
    forest = RandomForestClassificationModel.load(store.path(f"{run}/forest"))
    predicted = forest.transform(trips.dropDuplicates(list(S.RECORD_KEY))).select(
        *S.RECORD_KEY, "fare_label", "is_test", F.col("prediction").cast("int").alias("predicted_label")
    )
    store.replace(predicted, "forest_predictions")
    result = store.read("forest_predictions")
    metrics = P.classification_metrics(result.filter("is_test"), prediction="predicted_label")
    now = _dt.datetime.now(_dt.timezone.utc)
    store.append(
        spark.createDataFrame(
            [(store.path(run), now, metrics["rows"], metrics["accuracy"], metrics["weighted_f1"], metrics["majority_share"])],
            "path string, created_at timestamp, test_trips long, accuracy double, weighted_f1 double, majority_share double",
        ),
        FOREST_RUNS,
    )
    return result


# -- fare quotes -----------------------------------------------------------------------


def quote_trip_fares(spark: SparkSession, data_dir: str, trees: int = QUOTE_TREES, depth: int = QUOTE_DEPTH) -> DataFrame:
    """Learn fares from where, when and with how many passengers trips start and where they end, and quote every trip.

    A fifth of the trip ids is held out.  The model is saved and loaded again
    before it quotes.  Its median absolute error on held-out trips, and that of
    quoting each the median fare, are added to the table of quote runs.
    """
    store = TableStore.for_source(spark, data_dir)
    silver = silver_from_raw(spark, data_dir).withColumn("is_test", S.split_flag(PJ.TEST_FRACTION, PJ.SEED, keys=["trip_id"]))
    trips = Q.with_quote_inputs(silver).select(*S.RECORD_KEY, "is_test", "fare_amount", "quote_inputs")
    has_fare = F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount")
    path = store.path(f"fare_quotes/{uuid.uuid4().hex}")
    train = trips.filter(~F.col("is_test") & has_fare).select("quote_inputs", "fare_amount")
    train = Q.by_length(dealt_for_trees(train, trees)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usual = train.agg(F.percentile_approx("fare_amount", 0.5)).first()[0]
        if usual is None:
            raise ValueError("no trip outside the test set has a fare to learn from")
        Q.fit_quotes(train, trees, depth, PJ.SEED).save(path)
    finally:
        train.unpersist()
    quoted = RandomForestRegressionModel.load(path).transform(trips.dropDuplicates(list(S.RECORD_KEY)))
    store.replace(quoted.select(*S.RECORD_KEY, "is_test", "fare_amount", "quoted_fare"), "quoted_fares")
    result = store.read("quoted_fares")
    error = lambda quote: F.percentile_approx(F.abs(F.col("fare_amount") - quote), 0.5)
    run = result.filter(F.col("is_test") & has_fare).agg(
        F.lit(path).alias("path"), F.current_timestamp().alias("created_at"), F.count("*").alias("test_trips"),
        error(F.col("quoted_fare")).alias("median_error"), error(F.lit(usual)).alias("median_error_of_usual_fare"),
    )
    store.append(run, QUOTE_RUNS)
    return result
