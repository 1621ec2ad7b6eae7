"""Physical plans: relational jobs stay JVM-side, windows are partitioned, scans are pruned."""

from __future__ import annotations

import re

import pytest

from downfield.plans import forecast_jobs, game_jobs, market_jobs, play_jobs, quality_jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

RELATIONAL = [
    play_jobs.team_week_offense, play_jobs.team_week_offense_form, play_jobs.team_week_defense_form,
    play_jobs.plays_with_expected_pass, game_jobs.pregame_matchup_form, game_jobs.upcoming_game_form,
    game_jobs.impute_season_mean, game_jobs.opponent_adjusted_epa, forecast_jobs.latest_forecasts,
    forecast_jobs.calibration_bins, forecast_jobs.skellam_win_probability, market_jobs.price_shin,
    market_jobs.quote_board, quality_jobs.validate_schedule, quality_jobs.approx_epa_quantiles,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=lambda j: j.__name__)
def test_no_python_and_partitioned_windows(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert re.search(r"\], \[[^\]]+\], \[", line), line


def test_play_scan_reads_only_used_columns(spark):
    plan = plan_text(play_jobs.team_week_offense(spark, data_dir("sf0.01")))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    cols = {c.split("#")[0] for c in read.split(",")}
    assert cols == {"play_uid", "ingested_at", "season", "week", "posteam", "epa", "pass", "rush"}


def test_ingest_reduces_both_feeds_in_one_shuffle_on_play_uid(spark):
    plan = plan_text(_canonical(spark))
    assert plan.count("hashpartitioning(play_uid") == 1


def _canonical(spark):
    from downfield.sources import ingest, tables

    d = data_dir("sf0.01")
    return ingest.canonical_plays(tables.plays(spark, d), tables.backup_plays(spark, d), tables.games(spark, d))


def test_report_reads_metric_files(spark, tmp_path):
    from downfield.plans import pipeline
    from downfield.sources import tables

    # Invented metric rows for the test.
    rows = [("poisson", 2021, 10, 6.1049, 70.0, 8.3, 5.0, 40.0, 4.0, 30.0, 0.2501, None)]
    df = spark.createDataFrame(rows, pipeline.METRIC_CSV_SCHEMA)
    tables.write_csv(df, str(tmp_path / "p"))
    dirs = {"poisson": str(tmp_path / "p"), "other": str(tmp_path / "missing")}
    out = pipeline.comparison_report(spark, dirs, primary="poisson").collect()
    assert len(out) == 1 and out[0]["mae_margin"] == "6.10" and out[0]["log_loss"] == "N/A"
    assert out[0]["brier"] == "0.250"
    with pytest.raises(FileNotFoundError):
        pipeline.comparison_report(spark, {"poisson": str(tmp_path / "none")}, primary="poisson")


def test_conform_columns_prefers_canonical_names(spark):
    from downfield.operators.current import conform_columns

    # Made-up feed rows for the test: one canonical and one older name for the team.
    df = spark.createDataFrame([(1, "A", "B", 3.0)], "play_uid long, posteam string, pos_team string, yardline double")
    out = conform_columns(df)
    assert out.columns == ["play_uid", "posteam", "pos_team", "yardline_100", "epa", "down", "ydstogo"]
    row = out.first()
    assert row["posteam"] == "A" and row["epa"] == 0.0 and row["down"] is None


def test_feature_table_shapes(spark):
    from downfield.operators import current
    from downfield.plans import pipeline
    from downfield.sources import tables

    d = data_dir("sf0.01")
    plays = play_jobs.current_plays(spark, d, play_jobs.PANEL_INPUT)
    games = current.current_games(tables.games(spark, d))
    _, full = pipeline.game_features(plays, games)
    _, pre = pipeline.game_features(plays, games, feature_set="pregame")
    assert len(full.columns) == 103
    assert all(c.startswith(("home_", "away_")) and any(p in c for p in pipeline.FORM_PREFIXES) or
               c in pipeline.ID_COLUMNS or c == "home_field" for c in pre.columns)
    assert len(pre.columns) == 8 + 2 * (18 + 12) + 1
    candidates = pipeline.candidate_features(full)
    assert len(candidates) == 94 + 1


def test_valid_only_panels_count_fewer_plays(spark):
    from downfield.operators import current
    from downfield.plans import pipeline
    from downfield.sources import tables

    d = data_dir("sf0.01")
    plays = play_jobs.current_plays(spark, d, play_jobs.PANEL_INPUT + pipeline.VALIDITY_INPUT)
    _, all_off, _ = pipeline.team_blocks(plays, min_plays=1)
    _, valid_off, _ = pipeline.team_blocks(plays, min_plays=1, valid_only=True)
    total = {(r["season"], r["week"], r["team"]): r["plays"] for r in all_off.collect()}
    valid = {(r["season"], r["week"], r["team"]): r["plays"] for r in valid_off.collect()}
    assert valid and all(v <= total[k] for k, v in valid.items())
    assert sum(valid.values()) < sum(total.values())
    games = current.current_games(tables.games(spark, d))
    _, table = pipeline.game_features(plays, games, valid_only=True)
    assert len(table.columns) == 103
