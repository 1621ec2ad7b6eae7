"""Team ratings by ridge regression: each play's EPA as offense effect plus defense effect.

The ratings of a week minimise the squared error over all earlier plays of the league's season
plus a penalty on the squared ratings. Only the counts and sums of each pair of teams enter, so
plays are aggregated once and added up week by week. The sparse normal equations of all leagues,
seasons and weeks are solved together by preconditioned conjugate gradients, in which every step
is one join of the pairs with the current direction; no league is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.session import reliable_checkpoint

PENALTY = 100.0
LAST_WEEK = 18
SYSTEM = ["league_id", "season", "week"]
NODE = [*SYSTEM, "team", "side"]
TOLERANCE = 1e-22  # of the squared residual, weighted like the ratings' squared error
MOST_STEPS = 500


def earlier_pairs(plays: DataFrame, last_week: int = LAST_WEEK) -> DataFrame:
    """Plays ``n`` and summed EPA ``s`` of each offense against each defense before each week of its league's season."""
    known = plays.where(F.col("week").between(1, last_week) & F.col("posteam").isNotNull() & F.col("defteam").isNotNull()
                        & F.col("epa").isNotNull() & ~F.isnan("epa"))
    weekly = known.groupBy(*SYSTEM, "posteam", "defteam").agg(F.count("*").alias("n"), F.sum("epa").alias("s"))
    later = weekly.where(F.col("week") < last_week).withColumn("week", F.explode(F.sequence(F.col("week") + 1, F.lit(last_week))))
    return later.groupBy(*SYSTEM, "posteam", "defteam").agg(F.sum("n").cast("double").alias("n"), F.sum("s").alias("s"))


def ridge_ratings(plays: DataFrame, penalty: float = PENALTY, last_week: int = LAST_WEEK) -> DataFrame:
    """(league_id, season, week, team, off_rating, def_rating) for weeks 2 to ``last_week``.

    ``def_rating`` is EPA allowed: lower is better. Teams of the earlier plays have a row for every
    later week. Both ratings sum to 0 per league, season and week.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    ends = F.array(F.struct(F.col("posteam").alias("team"), F.lit(0).alias("side"), F.col("defteam").alias("other")),
                   F.struct(F.col("defteam").alias("team"), F.lit(1).alias("side"), F.col("posteam").alias("other")))
    edges = reliable_checkpoint(earlier_pairs(plays, last_week).select(*SYSTEM, "n", "s", F.inline(ends)))
    # The league's mean is no rating of its own: it follows from the others and is eliminated.
    nodes = edges.groupBy(*NODE).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    totals = nodes.where("side = 0").groupBy(*SYSTEM).agg(F.sum("n").alias("total"), F.sum("s").alias("epa"))
    # Numbers stand for systems and nodes in the steps, which shuffle little else.
    totals = reliable_checkpoint(totals.withColumn("system", F.monotonically_increasing_id()))
    named = reliable_checkpoint(nodes.join(totals, SYSTEM).withColumn("node", F.monotonically_increasing_id()))
    facing = named.select(*SYSTEM, F.col("team").alias("other"), (1 - F.col("side")).alias("side"), F.col("node").alias("to"))
    links = reliable_checkpoint(edges.select(*NODE, "other", "n").join(named.select(*NODE, "node"), NODE).join(facing, [*SYSTEM, "other", "side"]).select("node", "to", "n"))
    weight = F.col("n") + penalty
    state = (named.withColumn("r", F.col("s") - F.col("n") * F.col("epa") / F.col("total"))
             .select("node", "system", "n", "total", F.lit(0.0).alias("x"), "r", (F.col("r") / weight).alias("p")))
    state = reliable_checkpoint(state.join(state.groupBy("system").agg(F.sum(F.col("r") * F.col("p")).alias("rz")), "system"))

    for _ in range(MOST_STEPS):
        if state.where(F.col("rz") > TOLERANCE * penalty).isEmpty():
            break
        pulled = links.join(state.select(F.col("node").alias("to"), "p"), "to").groupBy("node").agg(F.sum(F.col("n") * F.col("p")).alias("pull"))
        moved = state.join(pulled, "node").withColumn("q", weight * F.col("p") + F.col("pull"))
        sums = moved.groupBy("system").agg(F.sum(F.col("n") * F.col("p")).alias("np"), F.sum(F.col("p") * F.col("q")).alias("pq"))
        length = F.coalesce(F.try_divide("rz", F.col("pq") - F.col("np") * F.col("np") / F.col("total")), F.lit(0.0))
        moved = moved.join(sums, "system").withColumn("length", length).select(
            "node", "system", "n", "total", "rz", "p", (F.col("x") + F.col("length") * F.col("p")).alias("x"),
            (F.col("r") - F.col("length") * (F.col("q") - F.col("n") * F.col("np") / F.col("total"))).alias("r"))
        left = moved.groupBy("system").agg(F.sum(F.col("r") * F.col("r") / weight).alias("left"))
        turn = F.coalesce(F.try_divide("left", "rz"), F.lit(0.0))
        state = reliable_checkpoint(moved.join(left, "system").select(
            "node", "system", "n", "total", "x", "r", (F.col("r") / weight + turn * F.col("p")).alias("p"), F.col("left").alias("rz")))
    else:
        raise RuntimeError(f"ratings did not settle within {MOST_STEPS} steps")
    sides = [F.coalesce(F.max(F.when(F.col("side") == side, F.col("x"))), F.lit(0.0)).alias(name) for side, name in enumerate(("off_rating", "def_rating"))]
    return state.select("node", "x").join(named.select(*NODE, "node"), "node").groupBy(*SYSTEM, "team").agg(*sides)
