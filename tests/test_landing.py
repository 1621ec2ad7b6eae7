"""Landing chosen seasons only."""

from __future__ import annotations

from pyspark.sql import functions as F

from downfield.plans import landing_jobs
from tests.conftest import data_dir


def landed(spark, root):
    return {name: sorted(map(str, spark.read.parquet(f"{root}/landing/{name}").collect())) for name in ("plays", "schedule")}


def test_seasons_one_by_one_equal_all_at_once(spark, tmp_path):
    folder = data_dir("sf0.01")
    together = landing_jobs.ingest_seasons(spark, folder, out_dir=str(tmp_path / "a")).collect()
    assert [r.season for r in sorted(together)] == list(range(2020, 2025))
    one_by_one = []
    for season in (2023, 2020, 2024, 2021, 2022, 2020):
        one_by_one += landing_jobs.ingest_seasons(spark, folder, [season, season], out_dir=str(tmp_path / "b")).collect()
    assert set(one_by_one) == set(together) and len(one_by_one) == 6
    tables = landed(spark, tmp_path / "a")
    assert landed(spark, tmp_path / "b") == tables

    whole = landing_jobs.ingest_plays(spark, folder, out_dir=str(tmp_path / "c")).groupBy("season").agg(F.count("*"), F.count_if(F.col("source") == "backup"))
    assert sorted(map(tuple, whole.collect())) == sorted((r.season, r.plays, r.backup_plays) for r in together)
    games = landing_jobs.ingest_schedule(spark, folder, out_dir=str(tmp_path / "c")).groupBy("season").count()
    assert sorted(map(tuple, games.collect())) == sorted((r.season, r.games) for r in together)
    assert landed(spark, tmp_path / "c") == tables


def test_other_seasons_stay_and_vanished_ones_become_empty(spark, tmp_path):
    folder, root = data_dir("sf0.01"), str(tmp_path / "out")
    landing_jobs.ingest_seasons(spark, folder, [2020, 2021], out_dir=root)
    before = landed(spark, root)
    for name in ("plays", "backup_plays", "games"):  # made-up feeds that no longer hold any row
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/feeds/{name}.parquet")
    rows = landing_jobs.ingest_seasons(spark, f"{tmp_path}/feeds", [2021, 1999], out_dir=root).collect()
    assert sorted(map(tuple, rows)) == [(1999, 0, 0, 0), (2021, 0, 0, 0)]
    assert landed(spark, root) == {name: [r for r in found if "season=2020" in r] for name, found in before.items()}
