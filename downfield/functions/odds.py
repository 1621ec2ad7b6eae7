"""Odds formats as column expressions: American and fractional from decimal odds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest denominator used when writing fractional odds.
MAX_FRACTION_DENOMINATOR = 100


def american_from_decimal(d: Column) -> Column:
    """100 (d - 1) for d >= 2, else -100 / (d - 1); rounded half-to-even to an integer. NULL for d = 1."""
    raw = F.when(d >= 2, F.lit(100.0) * (d - F.lit(1.0))).otherwise(F.try_divide(F.lit(-100.0), d - F.lit(1.0)))
    return F.when(d.isNotNull(), F.bround(raw, 0).cast("bigint"))


def american_from_probability(p: Column) -> Column:
    """-100 p / (1 - p) for a favourite (p > 0.5), else 100 (1 - p) / p; rounded half-to-even."""
    raw = F.when(p > 0.5, F.lit(-100.0) * p / (F.lit(1.0) - p)).otherwise(F.lit(100.0) * (F.lit(1.0) - p) / p)
    return F.when(p.isNotNull(), F.bround(raw, 0).cast("bigint"))


def closest_fraction(x: Column, max_denominator: int = MAX_FRACTION_DENOMINATOR) -> Column:
    """'n/d': the fraction closest to ``x`` with 1 <= d <= max_denominator, in lowest terms.

    Tries every denominator once; equal rationals give bit-identical errors, so
    keeping the first (smallest) denominator on ties yields lowest terms.
    """
    init = F.struct(F.lit(float("inf")).alias("err"), F.lit(0).cast("bigint").alias("n"),
                    F.lit(1).cast("bigint").alias("d"))

    def step(best, q):
        qd = q.cast("double")
        n = F.round(x * qd, 0)
        err = F.abs(x - n / qd)
        better = err < best["err"]
        return F.when(better, F.struct(err.alias("err"), n.cast("bigint").alias("n"),
                                       q.cast("bigint").alias("d"))).otherwise(best)

    found = F.aggregate(F.sequence(F.lit(1), F.lit(max_denominator)), init, step)
    return F.when(x.isNotNull(), F.concat_ws("/", found["n"].cast("string"), found["d"].cast("string")))
