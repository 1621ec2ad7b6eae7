"""Point-in-time form: prior expanding, rolling and exponentially weighted means.

All three look only at earlier rows of a (season, team) series ordered by
week, counted as rows (not calendar weeks), and exclude the current row, so a
team-week's form never depends on its own or later data. Windows partition by
(season, team): a series has at most one row per week of a season, so no
window partition grows with the play count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EWM_ALPHA = 0.3
ROLL_ROWS = 3


def series_window(entity: str = "team", period: str = "week", group: str = "season"):
    return Window.partitionBy(group, entity).orderBy(period)


def ewm_of_prior(history: Column, field: str, alpha: float = EWM_ALPHA) -> Column:
    """Recursive EWMA (no bias adjustment) over an array of structs, read at its end.

    Seeded by the first non-null value. A value after ``g`` null rows updates
    m <- (d*m + alpha*x) / (d + alpha) with d = (1 - alpha)^(g + 1); a null row
    leaves m unchanged. NULL when the array holds no non-null value.
    """
    decay = 1.0 - alpha
    init = F.struct(F.lit(None).cast("double").alias("m"), F.lit(0).alias("gap"))

    def step(acc, item):
        x = item[field]
        m = acc["m"]
        d = F.pow(F.lit(decay), (acc["gap"] + 1).cast("double"))
        new_m = (F.when(x.isNull(), m)
                 .when(m.isNull(), x)
                 .otherwise((d * m + F.lit(alpha) * x) / (d + F.lit(alpha))))
        new_gap = F.when(x.isNull() & m.isNotNull(), acc["gap"] + 1).otherwise(F.lit(0))
        return F.struct(new_m.alias("m"), new_gap.alias("gap"))

    return F.aggregate(history, init, step, lambda acc: acc["m"])


def prior_form(panel: DataFrame, measures: Sequence[str], kinds: Sequence[str] = ("cume", "roll3", "ewm"),
               entity: str = "team") -> DataFrame:
    """Adds ``<kind>_<measure>`` columns for each requested kind and measure.

    cume: mean of all earlier non-null values; roll3: mean of the non-null
    values among the three preceding rows; ewm: the alpha 0.3 recursion.
    Columns are added in kind-major order, then measure order.
    """
    w = series_window(entity=entity)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    recent = w.rowsBetween(-ROLL_ROWS, -1)
    out = [F.col(c) for c in panel.columns]
    if "ewm" in kinds:
        history = F.collect_list(F.struct(*[F.col(m) for m in measures])).over(before)
        staged = panel.withColumn("_history", history)
    else:
        staged = panel
    exprs = []
    for kind in kinds:
        for m in measures:
            if kind == "cume":
                exprs.append(F.avg(m).over(before).alias(f"cume_{m}"))
            elif kind == "roll3":
                exprs.append(F.avg(m).over(recent).alias(f"roll3_{m}"))
            elif kind == "ewm":
                exprs.append(ewm_of_prior(F.col("_history"), m).alias(f"ewm_{m}"))
            else:
                raise ValueError(f"unknown form kind {kind!r}")
    return staged.select(*out, *exprs)


def form_before(slots: DataFrame, panel: DataFrame, measure: str, entity: str = "team") -> DataFrame:
    """``cume`` and ``roll3`` of each (season, week, team) of ``slots``, with or without a panel row that week.

    The same means as in :func:`prior_form`, over the panel rows of earlier weeks. Each row
    carries the means up to and including itself, and a slot takes those of the last row before it.
    """
    w = series_window(entity=entity)
    after = panel.select("season", "week", entity, F.struct(
        F.avg(measure).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cume"),
        F.avg(measure).over(w.rowsBetween(1 - ROLL_ROWS, 0)).alias("roll3")).alias("_after"), F.lit(False).alias("_slot"))
    asked = slots.select("season", "week", entity).distinct().withColumns({"_after": F.lit(None).cast(after.schema["_after"].dataType), "_slot": F.lit(True)})
    last = F.last("_after", ignorenulls=True).over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("_last")
    return after.unionByName(asked).select("season", "week", entity, "_slot", last).where("_slot").select("season", "week", entity, "_last.cume", "_last.roll3")
