"""Forecasts of games still to be played."""

from __future__ import annotations

from pyspark.sql import functions as F

from downfield.plans import model_jobs
from tests.conftest import data_dir

LIVE = ("live_plays", "live_games")


def forecasts(spark, folder, out):
    rows = model_jobs.score_upcoming_games(spark, str(folder), str(out)).collect()
    found = {r.game_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_later_weeks_and_other_seasons_never_change_a_forecast(spark, tmp_path):
    # A made-up state of the season: a third of the results isn't known yet.
    source = data_dir("sf0.1")
    plays = spark.read.parquet(f"{source}/live_plays.parquet")
    games = spark.read.parquet(f"{source}/live_games.parquet").where("status != 'final' or crc32(game_id) % 3 > 0")
    folder = tmp_path / "feeds"
    for name, table in zip(LIVE, (plays, games)):
        table.write.parquet(f"{folder}/{name}.parquet")
    before = forecasts(spark, folder, tmp_path / "a")
    latest = games.groupBy("game_id").agg(F.max_by(F.struct("status", "week", "game_type"), "updated_at").alias("g")).select("game_id", "g.*")
    open_games = latest.where("status != 'final' and week between 1 and 18 and (game_type is null or game_type in ('REG', 'Regular'))")
    assert set(before) == {r.game_id for r in open_games.collect()}
    assert all(r.pred_home_points >= 0 and r.pred_away_points >= 0 and 0 <= r.pred_home_wp <= 1 for r in before.values())
    assert all((r.pred_home_points, r.pred_away_points, r.pred_home_wp) == (24.5, 22.0, 0.53) for r in before.values() if r.week == 1)
    assert len({r.pred_home_points for r in before.values()}) > 10

    # From week 7 on, everything turns out differently, and one more season appears.
    late = F.col("week") >= 7
    changed = plays.withColumn("epa", F.when(late, F.col("epa") * -3 + 1).otherwise(F.col("epa")))
    other = games.where("week < 7").withColumns({"season": F.col("season") - 1, "game_id": F.concat(F.lit("x"), "game_id"), "home_score": F.lit(70)})
    games = games.withColumn("home_score", F.when(late, F.col("home_score") + 30).otherwise(F.col("home_score"))).unionByName(other)
    for name, table in zip(LIVE, (changed, games)):
        table.write.parquet(f"{tmp_path}/changed/{name}.parquet")
    after = forecasts(spark, tmp_path / "changed", tmp_path / "b")
    early = [g for g, r in before.items() if r.week <= 7]
    assert len(early) > 10
    for g in early:
        assert all(abs(a - b) < 1e-9 for a, b in zip(before[g][5:], after[g][5:])), g
    assert any(abs(before[g].pred_home_points - after[g].pred_home_points) > 0.5 for g, r in before.items() if r.week > 7)


def test_small_and_dirty_feeds(spark, tmp_path):
    for name in ("sf0.01", "odd"):
        found = forecasts(spark, data_dir(name), tmp_path / name)
        assert found and all(None not in tuple(r) for r in found.values())
    for name in LIVE:
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert not forecasts(spark, tmp_path / "none", tmp_path / "none_out")
