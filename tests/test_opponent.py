"""Schedule-adjusted efficiency: leagues stand apart, and games to come have a row."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from downfield.operators import games as game_ops
from downfield.operators import opponent
from downfield.plans import game_jobs, play_jobs
from tests.conftest import data_dir


def adjusted(plays, games):
    return {tuple(r[:4]): r for r in opponent.opponent_adjusted_epa(plays, games).collect()}


def test_level_of_one_league_and_later_weeks(spark):
    folder = data_dir("sf0.01")
    plays = play_jobs.current_plays(spark, folder, ("game_id", "league_id", "week", "posteam", "defteam", "epa")).cache()
    games = game_jobs.current_games(spark, folder).where(game_ops.is_regular_game()).cache()
    before = adjusted(plays, games)
    teams = games.select("league_id", "season", "week", F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    assert set(before) == {tuple(r) for r in teams.collect()}

    league = games.groupBy("league_id").count().orderBy(F.desc("count")).first()[0]
    raised = adjusted(plays.withColumn("epa", F.col("epa") + F.when(F.col("league_id") == league, 5.0).otherwise(0.0)), games)
    for key, row in before.items():
        for side in ("off", "def"):
            if row[f"{side}_epa"] is None:
                assert raised[key][f"{side}_epa"] is None
            else:  # the adjustment itself stays, whatever the league's level
                gap = [r[key][f"adj_{side}_epa"] - r[key][f"{side}_epa"] for r in (before, raised)]
                assert math.isclose(*gap, abs_tol=1e-9)

    changed = adjusted(plays.withColumn("epa", F.when(F.col("week") < 9, F.col("epa"))), games)
    early = [k for k in before if k[2] <= 9]
    assert early and all(math.isclose(a or 0, b or 0, abs_tol=1e-12) for k in early for a, b in zip(before[k][4:], changed[k][4:]))
