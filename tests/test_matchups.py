"""Matchup differences equal offense form minus the opposing defense form, game by game."""

from __future__ import annotations

import math

from downfield.plans import game_jobs, play_jobs
from tests.conftest import data_dir


def test_edges_match_form_blocks(spark):
    folder = data_dir("odd")
    edges = {r["game_id"]: r for r in game_jobs.matchup_differences(spark, folder).collect()}
    off = {(r["season"], r["week"], r["team"]): r for r in play_jobs.team_week_offense_form(spark, folder).collect()}
    de = {(r["season"], r["week"], r["team"]): r for r in play_jobs.team_week_defense_form(spark, folder).collect()}
    games = game_jobs.regular_season_games(spark, folder).collect()
    assert len(edges) == len(games)
    checked = 0
    for g in games:
        row = edges[g["game_id"]]
        for side, team, other in (("home", g["home_team"], g["away_team"]), ("away", g["away_team"], g["home_team"])):
            o = off.get((g["season"], g["week"], team))
            d = de.get((g["season"], g["week"], other))
            for kind in ("cume", "roll3", "ewm"):
                for m in game_jobs.EDGE_MEASURES:
                    got = row[f"{side}_edge_{kind}_{m}"]
                    a = o[f"{kind}_{m}"] if o else None
                    b = d[f"{kind}_{m}_def"] if d else None
                    if a is None or b is None:
                        assert got is None
                    else:
                        assert math.isclose(got, a - b, rel_tol=1e-9, abs_tol=1e-12)
                        checked += 1
    assert checked > 0
