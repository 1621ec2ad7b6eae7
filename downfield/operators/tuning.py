"""Cross-validation of booster settings: all folds of all candidates grow in one run of Spark jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.operators import boosting
from downfield.operators.holdout import HASH_BUCKET_BITS, seeded_hash

FOLDS = 5
LEAST_PREDICTION = 0.01
WHOLE = -1  # stands for the fit that leaves no fold out


def with_folds(rows: DataFrame, group: str, key: str, seed: int, folds: int = FOLDS) -> DataFrame:
    """Adds ``fold``: each group's rows in seeded order are dealt out one by one, so folds differ by one row at most.

    The order is counted in buckets of hashes; no task sorts a whole group.
    """
    hashed = rows.withColumn("_h", seeded_hash(seed, F.col(key))).withColumn("_bucket", F.shiftright("_h", 63 - HASH_BUCKET_BITS))
    sizes = hashed.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy("_h", key)) + F.col("_start")
    return hashed.join(starts, [group, "_bucket"]).withColumn("fold", (place % folds).cast("int")).select(*rows.columns, "fold")


def poisson_deviance(y: Column, mu: Column) -> Column:
    return F.lit(2.0) * (F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0)) - (y - mu))


def candidate_key(model: Column, candidate: Column, left_out: Column) -> Column:
    return F.concat_ws("|", model, candidate.cast("string"), left_out.cast("string"))


def fit_candidates(rows: DataFrame, features: Sequence[str], candidates: Sequence[boosting.BoostParams], folds: int = FOLDS) -> boosting.Booster:
    """Every candidate for every model of ``rows`` (model, row_key, label, fold, features), once per left-out fold and once on all rows.

    Candidates share all sampling settings. Their rounds may differ: the longest run holds the shorter ones.
    """
    ways = F.array(*[F.struct(F.lit(c).alias("candidate"), F.lit(f).alias("left_out")) for c in range(len(candidates)) for f in (WHOLE, *range(folds))])
    used = F.explode(F.filter(ways, lambda way: way["left_out"] != F.col("fold")))
    train = rows.withColumn("_way", used).withColumn("model", candidate_key(F.col("model"), F.col("_way.candidate"), F.col("_way.left_out")))
    longest = replace(candidates[0], rounds=max(c.rounds for c in candidates))
    return boosting.fit(train, list(features), longest, params_for=lambda key: candidates[int(key.split("|")[1])])


def cross_validated(rows: DataFrame, booster: boosting.Booster, candidates: int, rounds: Sequence[int], x: Column) -> DataFrame:
    """Predictions of each row by the models that did not see its fold: (model, row_key, label, candidate, rounds, prediction)."""
    asked = rows.withColumn("candidate", F.explode(F.sequence(F.lit(0), F.lit(candidates - 1))))
    key = candidate_key(F.col("model"), F.col("candidate"), F.col("fold"))
    for n in rounds:
        asked = booster.predict(asked, key, x, f"_p{n}", rounds=n)
    found = F.inline(F.array(*[F.struct(F.lit(n).alias("rounds"), F.col(f"_p{n}").alias("prediction")) for n in rounds]))
    return asked.select("model", "row_key", "label", "candidate", found)


def left_out_means(rows: DataFrame) -> DataFrame:
    """Mean label of the other folds for each (model, fold)."""
    folds = rows.groupBy("model", "fold").agg(F.sum("label").alias("s"), F.count("*").alias("n"))
    whole = rows.groupBy("model").agg(F.sum("label").alias("all_s"), F.count("*").alias("all_n"))
    return folds.join(whole, "model").select("model", "fold", (F.col("all_s") - F.col("s")).cast("double").alias("s"), (F.col("all_n") - F.col("n")).alias("n")).select(
        "model", "fold", F.try_divide("s", F.col("n").cast("double")).alias("mean"))
