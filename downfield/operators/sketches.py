"""Approximate statistics with bounded error: quantiles and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str]) -> DataFrame:
    """Per group: exact count of non-null ``value`` and approximate quantiles.

    Mergeable sketches are built per partition and combined, so a group of any
    size never has to be sorted in one task.
    """
    qs = F.percentile_approx(value, list(probs), QUANTILE_ACCURACY)
    agg = (df.filter(F.col(value).isNotNull()).groupBy(*keys)
           .agg(F.count(value).alias("n_plays"), qs.alias("_q")))
    return agg.select(*keys, "n_plays", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Per group: exact row count and an approximate distinct count of ``column``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                 F.approx_count_distinct(column, DISTINCT_RSD).alias("distinct_plays"))
