"""Keyed pseudo-random draws.

A draw is a uniform number in [0, 1) computed from a salt, a seed and the
row's key columns only, with Spark's built-in 64-bit xxHash.  The same key
always gets the same number, whatever the partitioning, the run or the order
of rows, and identical copies of a row are drawn together.  Different salts
give independent draws, so a sample and a split made from it do not
correlate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_SALT = "tripmart.sample"
SPLIT_SALT = "tripmart.split"

_TWO_POW_53 = float(2**53)


def keyed_uniform(seed: int, keys, salt: str) -> Column:
    """Uniform [0, 1) value from ``salt``, ``seed`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
