"""Join helpers that keep broadcasts bounded and hot keys off single tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of hot keys ever broadcast by ``hot_key_join``.
MAX_HOT_KEYS = 10_000


def hot_key_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 min_rows: int = 100_000, max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """Join ``big`` to ``small`` (one row per key) without a skewed task.

    The keys of ``big`` with the most rows, ``max_hot`` at most and each with at least
    ``min_rows``, are served from a broadcast of their ``small`` rows, so their rows never
    meet in one reducer; all other keys use an ordinary shuffle join, where no key
    has more than one ``max_hot``-th of all rows.  Finding the keys reads ``big`` once, so pass a
    stored table if it is costly to compute.  ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("hot_key_join supports inner and left joins")
    weights = big.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= min_rows)
    keys = weights.orderBy(F.desc("_rows")).limit(max_hot).select(*on).toArrow()
    if not len(keys):
        return big.join(small, on, how)
    hot = F.broadcast(big.sparkSession.createDataFrame(keys, big.select(*on).schema))
    hot_small = small.join(hot, on, "left_semi")
    hot_part = big.join(hot, on, "left_semi").join(F.broadcast(hot_small), on, how)
    cold_part = big.join(hot, on, "left_anti").join(small, on, how)
    return hot_part.unionByName(cold_part)
