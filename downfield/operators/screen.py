"""Feature screening: absolute correlation with the targets, then top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions.columns import abs_pearson

TARGETS = (("home", "home_score"), ("away", "away_score"))


def feature_correlations(games: DataFrame, candidates: Sequence[str],
                         targets: Sequence[tuple[str, str]] = TARGETS) -> DataFrame:
    """(feature, corr_<t>..., max_corr) for candidates with a positive sample std.

    Every game gives one row per candidate, and one grouped aggregation computes the standard
    deviation and the pairwise-complete |r| with each target. Its few sums stay the same
    however many candidates there are. Candidates with std 0 or NULL are omitted.
    """
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in candidates])
    long = games.select(*[F.col(target).cast("double").alias(f"_{label}") for label, target in targets], F.inline(values))
    scored = long.groupBy("feature").agg(
        F.stddev_samp("value").alias("std"), *[abs_pearson(F.col(f"_{label}"), F.col("value")).alias(f"corr_{label}") for label, _ in targets])
    corr_cols = [f"corr_{label}" for label, _ in targets]
    return (scored.filter(F.col("std").isNotNull() & (F.col("std") > 0))
            .select("feature", *corr_cols, F.greatest(*[F.col(c) for c in corr_cols]).alias("max_corr")))


def select_top_features(correlations: DataFrame, min_correlation: float = 0.35, k: int = 6) -> DataFrame:
    """The k strongest candidates with max_corr >= min_correlation, ranked from 1.

    Ranked on max_corr rounded to 9 decimals, then feature name, so ties that
    differ only in floating-point noise are broken the same way everywhere.
    """
    order = [F.round(F.col("max_corr"), 9).desc(), F.col("feature").asc()]
    top = (correlations.filter(F.col("max_corr") >= min_correlation)
           .orderBy(*order).limit(k))
    return top.select("feature", "max_corr",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
