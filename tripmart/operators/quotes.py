"""Fare quotes: what a trip should cost, from what is known before the ride."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Miles to one degree of latitude.
DEGREE_MILES = 69.0
POSITIONS = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
CALENDAR = ["pickup_year", "pickup_month", "pickup_dayofweek", "pickup_hour"]
QUOTE_INPUTS = [*POSITIONS, *CALENDAR, "passenger_count", "north_miles", "east_miles", "direct_miles"]


def with_quote_inputs(silver: DataFrame) -> DataFrame:
    """Add the vector ``quote_inputs``: positions, miles between them, pickup calendar and passengers.

    Metered distance, duration and payment are not known before the ride and take no part.
    """
    north = F.abs(F.col("dropoff_latitude") - F.col("pickup_latitude")) * DEGREE_MILES
    east = F.abs(F.col("dropoff_longitude") - F.col("pickup_longitude")) * DEGREE_MILES * F.cos(F.radians("pickup_latitude"))
    placed = silver.withColumns({"north_miles": north, "east_miles": east})
    placed = placed.withColumn("direct_miles", F.hypot("north_miles", "east_miles"))
    inputs = VectorAssembler(inputCols=QUOTE_INPUTS, outputCol="quote_inputs").transform(placed)
    return inputs.drop("north_miles", "east_miles", "direct_miles")


def by_length(trips: DataFrame) -> DataFrame:
    """``trips`` with those of like length side by side in each partition.

    They fall into the same nodes of most trees, so while a forest grows a task
    mostly updates statistics that the processor still has at hand.
    """
    return trips.sortWithinPartitions(vector_to_array("quote_inputs")[QUOTE_INPUTS.index("direct_miles")])


def fit_quotes(train: DataFrame, trees: int, depth: int, seed: int) -> RandomForestRegressionModel:
    """Random forest of ``fare_amount`` over ``quote_inputs``; every row of ``train`` must have a fare."""
    forest = RandomForestRegressor(
        featuresCol="quote_inputs", labelCol="fare_amount", predictionCol="quoted_fare", numTrees=trees, maxDepth=depth,
        maxBins=64, featureSubsetStrategy="0.6", minInstancesPerNode=5, seed=seed, maxMemoryInMB=512,
    )
    return forest.fit(train.select("quote_inputs", "fare_amount"))
