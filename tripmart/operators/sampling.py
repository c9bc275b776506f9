"""Row caps, keyed samples and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.draws import SAMPLE_SALT, SPLIT_SALT, keyed_uniform

RECORD_KEY = ("trip_id", "received_at")


def row_cap(df: DataFrame, n: int, order_by=None, spread: int | None = None) -> DataFrame:
    """At most ``n`` rows of ``df``; the first ``n`` in ``order_by`` when given.

    A global limit sends all its rows through one task.  Here the rows of each
    partition are counted first, which tells where row ``n`` lies, and every task
    keeps its own rows up to there.  So ``df`` is read twice and must hold the same
    rows in the same partitions each time, as a stored table does; ordered rows are
    kept in between.  The capped rows are spread round-robin over ``spread``
    partitions (default: the session's shuffle width) before anything downstream,
    such as a write, runs.
    """
    if order_by:
        df = df.orderBy(*order_by).localCheckpoint()
    counts = df.groupBy(F.spark_partition_id().alias("part")).count().orderBy("part").collect()
    width = spread or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = n
    for part, rows in counts:
        if rows > left:
            # Row numbers hold the partition in their upper bits and count from 0 in each.
            position = F.monotonically_increasing_id()
            df = df.withColumn("_position", position).filter(F.col("_position") < (part << 33) + left).drop("_position")
            break
        left -= rows
    return df.repartition(width)


def sample_rows(df: DataFrame, fraction: float = 0.82, seed: int = 42, keys=RECORD_KEY,
                salt: str = SAMPLE_SALT) -> DataFrame:
    """Keep each key with probability ``fraction``, decided by seed and key only."""
    return df.filter(keyed_uniform(seed, keys, salt) < F.lit(float(fraction)))


def split_flag(test_fraction: float = 0.2, seed: int = 42, keys=RECORD_KEY,
               salt: str = SPLIT_SALT):
    """Boolean Column: True for keys drawn into the test set."""
    return keyed_uniform(seed, keys, salt) < F.lit(float(test_fraction))


def train_test_split(sample: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                     keys=RECORD_KEY) -> DataFrame:
    """One row per distinct key of the sample with ``is_test``; 80/20 by default, not stratified."""
    return (
        sample.select(*keys)
        .dropDuplicates(list(keys))
        .withColumn("is_test", split_flag(test_fraction, seed, keys))
    )


def union_all(frames) -> DataFrame:
    """Concatenate frames by column position, keeping duplicates."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out
