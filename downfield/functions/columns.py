"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Distance-to-go bins: upper edges (inclusive) and labels; beyond the last edge is 'xlplus'.
YDSTOGO_EDGES = (3, 7, 10, 15)
YDSTOGO_LABELS = ("short", "med", "long", "xl", "xlplus")

# Field-position bins on yards from the opponent goal line: upper edges (inclusive)
# and labels; beyond the last edge is 'deep'.
YARDLINE_EDGES = (20, 40, 60, 80)
YARDLINE_LABELS = ("red", "front", "mid", "back", "deep")

UNKNOWN_BIN = "unk"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so averages skip it (Spark's avg would propagate NaN)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def nulls_for_nans(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: every double) column, keeping order."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)}
    return df.select([nan_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def bin_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``value`` by right-closed bins: the first edge it does not exceed; NULL -> 'unk'."""
    expr = F.when(value.isNull(), F.lit(UNKNOWN_BIN))
    for edge, label in zip(edges, labels):
        expr = expr.when(value <= edge, F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def ydstogo_bin(c: Column | str = "ydstogo") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return bin_label(nan_to_null(col), YDSTOGO_EDGES, YDSTOGO_LABELS)


def yardline_bin(c: Column | str = "yardline_100") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return bin_label(nan_to_null(col), YARDLINE_EDGES, YARDLINE_LABELS)


def flag_set(c: Column | str) -> Column:
    """A 0/1 double flag as boolean: non-null and non-zero; NULL is false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.isNotNull() & (col != 0), F.lit(False))


def flag_is_one(c: Column | str) -> Column:
    """True where the flag equals 1 exactly; NULL counts as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col == 1, F.lit(False))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the divisor is zero or NULL (never an ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def abs_pearson(y: Column, x: Column) -> Column:
    """|Pearson r| over rows where both are non-null; NULL for a constant side.

    Built from the pairwise-complete ``regr_*`` sums, so a zero variance gives
    NULL rather than a division-by-zero error under ANSI mode.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.abs(F.try_divide(sxy, F.sqrt(sxx * syy)))


def clip(c: Column, low: float, high: float) -> Column:
    """Clamp ``c`` into [low, high], keeping NULL as NULL."""
    return F.when(c.isNull(), c).otherwise(F.least(F.greatest(c, F.lit(low)), F.lit(high)))
