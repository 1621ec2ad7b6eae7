"""Ridge ratings against a dense solve of the same equations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from downfield.operators import ratings
from downfield.plans import play_jobs
from tests.conftest import data_dir

COLUMNS = ["league_id", "season", "week", "posteam", "defteam", "epa"]


def dense(rows, penalty):
    """rows: (league, season, week, offense, defense, epa)"""
    out = {}
    for league, season in {r[:2] for r in rows}:
        own = [r for r in rows if r[:2] == (league, season) and 1 <= r[2] <= 18 and None not in r[3:] and not np.isnan(r[5])]
        for week in range(2, 19):
            known = [r for r in own if r[2] < week]
            if not known:
                continue
            teams = sorted({t for r in known for t in r[3:5]})
            at, k = {t: i for i, t in enumerate(teams)}, len(teams)
            x = np.zeros((len(known), 2 * k + 1))
            for i, r in enumerate(known):
                x[i, [0, 1 + at[r[3]], 1 + k + at[r[4]]]] = 1
            found = np.linalg.solve(x.T @ x + np.diag([0.0] + [penalty] * 2 * k), x.T @ np.array([r[5] for r in known]))
            out |= {(league, season, week, t): (found[1 + i], found[1 + k + i]) for t, i in at.items()}
    return out


def solved(df, **options):
    return {tuple(r[:4]): tuple(r[4:]) for r in ratings.ridge_ratings(df, **options).collect()}


def compare(got, want):
    assert set(got) == set(want)
    assert max((abs(a - b) for k in want for a, b in zip(got[k], want[k])), default=0) < 1e-9


def test_equals_a_dense_solve_and_ignores_the_level_of_a_league(spark):
    plays = play_jobs.current_plays(spark, data_dir("sf0.01"), COLUMNS).select(*COLUMNS).cache()
    want = dense([tuple(r) for r in plays.collect()], 100)
    compare({tuple(r[:4]): tuple(r[4:]) for r in play_jobs.ridge_team_ratings(spark, data_dir("sf0.01")).collect()}, want)
    compare(solved(plays.withColumn("epa", F.col("epa") + F.when(F.col("league_id") == "LG0000", 5.0).otherwise(0.0))), want)


def test_larger_league_weak_penalty_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    # Invented plays of one league with 30 teams, and a few that don't count.
    rows = [("A", 2020, int(rng.integers(0, 20)), *[f"t{t}" for t in rng.choice(30, 2, replace=False)], float(rng.normal())) for _ in range(1500)]
    rows += [("A", 2020, 3, None, "t1", 1.0), ("A", 2020, 3, "t1", "t2", float("nan")), ("A", 2020, 3, "t1", "t2", None), ("B", 2020, 17, "x", "y", 2.0), ("C", 2020, 18, "x", "y", 2.0)]
    df = spark.createDataFrame(rows, "league_id string, season int, week int, posteam string, defteam string, epa double")
    got = solved(df, penalty=2.0)
    compare(got, dense(rows, 2.0))
    assert not [k for k in got if k[0] == "C"] and not solved(df.limit(0))
    with pytest.raises(ValueError):
        ratings.ridge_ratings(df, penalty=0)
