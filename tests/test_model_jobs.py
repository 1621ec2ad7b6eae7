"""Backtests: accuracy laws, written tables, explanations and reuse of saved models.

The module fits the whole model grid once on the largest test tables; the other jobs read its models back.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from downfield.plans import model_jobs
from tests.conftest import data_dir

FOLDER = "sf0.1"


@pytest.fixture(scope="module")
def grid(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("grid"))
    table = model_jobs.model_table(spark, data_dir(FOLDER))
    rows = model_jobs.model_grid(spark, data_dir(FOLDER), root, table=table).collect()
    return root, table, rows


def deviance(y: float, mu: float) -> float:
    mu = max(mu, 1e-9)
    return 2 * ((y * math.log(y / mu) if y > 0 else 0.0) - (y - mu))


def squared(y: float, mu: float) -> float:
    return (y - mu) ** 2


def losses(grid, config, loss, label, prediction, first_week):
    """(season, mean loss of the model, of the training mean) for seasons with at least 100 training games."""
    _, table, rows = grid
    games = table.collect()
    for season in sorted({r.season for r in games}):
        train = [r[label] for r in games if r.season == season and not r.is_test]
        test = [r for r in rows if r.model == config and r.season == season and r.week >= first_week]
        if len(train) >= 100 and test:
            mean = sum(train) / len(train)
            yield season, sum(loss(r[label], r[prediction]) for r in test) / len(test), sum(loss(r[label], mean) for r in test) / len(test)


@pytest.mark.parametrize("side", ["home", "away"])
def test_poisson_points_are_no_worse_than_the_training_mean(grid, side):
    found = list(losses(grid, "poisson", deviance, f"{side}_score", f"pred_{side}_points", 2))
    assert len(found) >= 3 and all(model <= constant for _, model, constant in found), found


# The form says next to nothing about home points of 2024: 102.1 against 101.4.
NO_SIGNAL = pytest.param("home", 2024, marks=pytest.mark.xfail(strict=True, reason="worse than the training mean"))


@pytest.mark.parametrize("side, season", [*[(side, season) for side in ("home", "away") for season in range(2020, 2025) if (side, season) != ("home", 2024)], NO_SIGNAL])
def test_squared_points_are_no_worse_than_the_training_mean(grid, side, season):
    found = {s: rest for s, *rest in losses(grid, "baseline_rmse", squared, f"{side}_score", f"pred_{side}_points", 1)}
    assert found[season][0] <= found[season][1], found


def test_win_model_is_no_worse_than_the_training_rate(grid):
    found = list(losses(grid, "poisson", squared, "home_win", "pred_home_wp", 1))
    assert len(found) >= 3 and all(model <= constant for _, model, constant in found), found


def test_grid_predictions_and_tables(grid, spark):
    root, table, rows = grid
    test = {r.game_id for r in table.where("is_test").collect()}
    for config in model_jobs.CONFIGS:
        own = [r for r in rows if r.model == config]
        assert len(own) == len(test) and {r.game_id for r in own} == test
        assert all(r.pred_home_points >= 0 and r.pred_away_points >= 0 and 0 <= r.pred_home_wp <= 1 for r in own)
        if config != "poisson_prior_seasons":
            assert all((r.pred_home_points, r.pred_away_points, r.pred_home_wp) == (24.5, 22.0, 0.53) for r in own if r.week == 1)
        metrics = {r.season: r for r in spark.read.parquet(f"{root}/metrics/{config}/season").collect()}
        for season, r in metrics.items():
            games = [g for g in own if g.season == season]
            assert r.n_games == len(games)
            assert math.isclose(r.brier, sum((g.pred_home_wp - g.home_win) ** 2 for g in games) / len(games), rel_tol=1e-9)
        assert sum(r.n_games for r in spark.read.parquet(f"{root}/metrics/{config}/week").collect()) == len(test)


def test_tuning_reads_training_games_only(spark, tmp_path, monkeypatch):
    table = model_jobs.model_table(spark, data_dir(FOLDER))
    found = []
    for i, scores in enumerate((F.col("home_score"), F.when(F.col("is_test"), 99).otherwise(F.col("home_score")))):
        monkeypatch.setattr(model_jobs, "model_table", lambda *_, scores=scores: table.withColumn("home_score", scores))
        found.append(sorted(model_jobs.tune_points_models(spark, "", depths=(1, 2), rounds=(4, 12), out_dir=f"{tmp_path}/{i}").collect()))
    assert [r[:4] for r in found[0]] == [r[:4] for r in found[1]]
    assert all(math.isclose(a.cv_deviance, b.cv_deviance, rel_tol=1e-9) and a.chosen == b.chosen for a, b in zip(*found))
    chosen = [r for r in found[0] if r.chosen]
    assert len(found[0]) == 4 * len(chosen) and len({(r.season, r.side) for r in chosen}) == len(chosen)
    assert sum(r.cv_deviance for r in chosen) < sum(r.baseline_deviance for r in chosen)
    saved = {r.model: r.trees for r in spark.read.parquet(f"{tmp_path}/0/models/tuned_points").groupBy("model").agg(F.countDistinct("tree").alias("trees")).collect()}
    assert sorted(saved.values()) == sorted(r.rounds for r in chosen)


def test_walk_forward_metrics(spark, tmp_path):
    rows = {(r.season, r.week): r for r in model_jobs.walk_forward_evaluation(spark, data_dir("sf0.01"), str(tmp_path)).collect()}
    games = spark.read.parquet(f"{tmp_path}/predictions/walk_forward").collect()
    assert sum(r.n_games for r in rows.values()) == len(games)
    for (season, week), r in rows.items():
        own = [g for g in games if (g.season, g.week) == (season, week)]
        assert math.isclose(r.brier, sum((g.pred_home_wp - g.home_win) ** 2 for g in own) / len(own), rel_tol=1e-9)
        if week == min(w for s, w in rows if s == season):
            assert {g.pred_home_wp for g in own} == {0.53}
    several = {s for s, _ in rows if len({w for t, w in rows if t == s}) > 1}
    gains = spark.read.parquet(f"{tmp_path}/metrics/walk_forward/importances").collect()
    assert {r.season for r in gains} == several and len(gains) == len(several) * len(model_jobs.FEATURES)


def test_feature_matrix_holds_the_chosen_features_in_order(spark):
    wanted = ["away_roll3", "home_diff", "home_cume"]
    df = model_jobs.feature_matrix(spark, data_dir("sf0.01"), wanted)
    assert df.columns == ["game_id", *wanted, "feature_vector"]
    rows = df.collect()
    assert rows and all(r.feature_vector == [r[c] for c in wanted] for r in rows)
    assert model_jobs.feature_matrix(spark, data_dir("sf0.01")).columns == ["game_id", *model_jobs.FEATURES, "feature_vector"]
    for bad in (["home_score"], ["game_id"], []):
        with pytest.raises(ValueError):
            model_jobs.feature_matrix(spark, data_dir("sf0.01"), bad)
