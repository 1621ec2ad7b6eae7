"""Composed jobs: the whole feature build and the end-to-end run.

``game_features`` turns current plays and the current schedule into one wide
row per regular game: both teams' same-week offense and defense panels and
their prior form, prefixed ``home_off_``, ``home_def_``, ``away_off_``,
``away_def_``, plus ``home_field``. Missing feature values are filled with
their season mean over games (scores are never imputed). The panels have one
row per team and week and are checkpointed, because both sides of a game and the
season means read them; the plays are read once for each panel. The wide table is
checkpointed once before screening reads it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import current, form, games as game_ops, plays as play_ops, screen, team_week
from downfield.operators import forecasts as fc
from downfield.plans import landing_jobs, model_jobs, play_jobs
from downfield.session import output_dir, reliable_checkpoint
from downfield.sources import tables
from downfield.sources.schemas import EXCLUSION_FLAGS

OFFENSE_BLOCK = ("plays", "epa_per_play", "pass_plays", "rush_plays", "pass_epa", "rush_epa", "pass_rate",
                 "exp_pass_rate", "proe", "rroe",
                 *[f"{k}_{m}" for k in ("cume", "roll3", "ewm") for m in team_week.OFFENSE_FORM_MEASURES])
# Raw defensive rates lose their suffix in the game table; counts and form columns keep it.
DEFENSE_RENAMES = {"epa_per_play_def": "epa_per_play", "pass_epa_def": "pass_epa",
                   "rush_epa_def": "rush_epa", "pass_rate_def": "pass_rate"}
DEFENSE_BLOCK = ("plays_def", "epa_per_play_def", "pass_plays_def", "rush_plays_def", "pass_epa_def",
                 "rush_epa_def", "pass_rate_def",
                 *[f"{k}_{m}" for k in ("cume", "roll3", "ewm") for m in team_week.DEFENSE_FORM_MEASURES])
# Play columns the validity flag reads.
VALIDITY_INPUT = ("season_type", "play_type", *EXCLUSION_FLAGS)
ID_COLUMNS = ("season", "week", "home_team", "away_team", "home_score", "away_score", "game_type", "game_id")


def team_blocks(plays: DataFrame, min_plays: int = play_jobs.MIN_PLAYS,
                valid_only: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(baseline, offense block, defense block) from current plays.

    The situational baseline always uses every play. With ``valid_only`` the
    team-week panels count only valid modelling plays (regular season,
    scrimmage, no exclusion flag); ``plays`` must then carry the flag inputs.
    """
    baseline = reliable_checkpoint(play_ops.expected_pass_table(plays))
    if valid_only:
        plays = plays.filter(play_ops.valid_play_expr())
    offense = team_week.qualified(team_week.team_week_offense_with_expected(plays, baseline), "plays", min_plays)
    offense = form.prior_form(offense, team_week.OFFENSE_FORM_MEASURES).select("season", "week", "team",
                                                                               *OFFENSE_BLOCK)
    defense = team_week.qualified(team_week.team_week_defense(plays), "plays_def", min_plays)
    defense = form.prior_form(defense, team_week.DEFENSE_FORM_MEASURES).select(
        "season", "week", "team", *[F.col(c).alias(DEFENSE_RENAMES.get(c, c)) for c in DEFENSE_BLOCK])
    return baseline, offense, defense


FORM_PREFIXES = ("cume_", "roll3_", "ewm_")


def game_features(plays: DataFrame, games: DataFrame, min_plays: int = play_jobs.MIN_PLAYS,
                  feature_set: str = "all", valid_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """(baseline, wide game table): one row per regular game, imputed by season mean.

    ``feature_set='all'`` carries both teams' same-week statistics as well as
    their prior form (103 columns). Same-week statistics describe the game
    being predicted, so ``'pregame'`` keeps only prior form and ``home_field``
    for models that must not see the result.
    """
    if feature_set not in ("all", "pregame"):
        raise ValueError("feature_set must be 'all' or 'pregame'")
    baseline, offense, defense = team_blocks(plays, min_plays, valid_only)
    offense, defense = reliable_checkpoint(offense), reliable_checkpoint(defense)
    regular = game_ops.regular_season_games(games)
    off_cols = list(OFFENSE_BLOCK)
    def_cols = [DEFENSE_RENAMES.get(c, c) for c in DEFENSE_BLOCK]
    if feature_set == "pregame":
        off_cols = [c for c in off_cols if c.startswith(FORM_PREFIXES)]
        def_cols = [c for c in def_cols if c.startswith(FORM_PREFIXES)]
    wide = game_ops.attach_sides(regular, offense, off_cols, prefix_fmt="{side}_off_{col}")
    wide = game_ops.attach_sides(wide, defense, def_cols, prefix_fmt="{side}_def_{col}")
    wide = wide.withColumn("home_field", F.lit(1.0))
    feature_cols = [c for c in wide.columns if c not in ID_COLUMNS]
    imputed = game_ops.impute_season_mean(wide, feature_cols)
    return baseline, imputed.select(*ID_COLUMNS, *feature_cols)


def candidate_features(table: DataFrame) -> list[str]:
    numeric = {"double", "float", "int", "bigint", "smallint"}
    return [c for c, t in table.dtypes if t in numeric and c not in ID_COLUMNS]


def build_features(spark: SparkSession, plays: DataFrame, games: DataFrame, out_dir: str | None = None,
                   min_correlation: float = 0.35, k: int = 6, feature_set: str = "all",
                   valid_only: bool = False) -> DataFrame:
    """Writes baseline, game features, correlations and the slim table; returns the game features."""
    root = output_dir(spark, out_dir)
    baseline, features = game_features(plays, games, feature_set=feature_set, valid_only=valid_only)
    tables.write_parquet(baseline, f"{root}/features/expected_pass_table")
    features = reliable_checkpoint(features)
    tables.write_parquet(features, f"{root}/features/game_features")
    scored = features.filter(game_ops.has_result())
    corr = screen.feature_correlations(scored, candidate_features(features))
    corr_path = f"{root}/features/feature_correlations"
    tables.write_parquet(corr, corr_path)
    top = screen.select_top_features(spark.read.parquet(corr_path), min_correlation, k)
    names = [r["feature"] for r in top.orderBy("rank").collect()]
    tables.write_parquet(features.select("game_id", "season", "week", *names, "home_score", "away_score"),
                         f"{root}/features/game_features_slim")
    return spark.read.parquet(f"{root}/features/game_features")


def build_game_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        valid_only: bool = False) -> DataFrame:
    """Whole feature build from the raw feeds: baseline, wide game table, correlations, slim table."""
    columns = play_jobs.PANEL_INPUT + (VALIDITY_INPUT if valid_only else ())
    plays = play_jobs.current_plays(spark, data_dir, columns)
    games = current.current_games(tables.games(spark, data_dir))
    return build_features(spark, plays, games, out_dir, valid_only=valid_only)


# Season-metric columns a report reads from each model's CSV table.
METRIC_CSV_SCHEMA = ("model_name string, season int, n_games bigint, mae_margin double, mse_margin double, "
                     "rmse_margin double, mae_home double, mse_home double, mae_away double, mse_away double, "
                     "brier double, log_loss double")


def comparison_report(spark: SparkSession, metric_dirs: dict[str, str], primary: str) -> DataFrame:
    """Publication table stacking every model's season metrics read from CSV.

    The primary model's table must exist; other models are skipped when theirs
    is missing. Errors are written with 2 decimals, probability scores with 3,
    and an empty metric as 'N/A'.
    """
    if not tables.path_exists(spark, metric_dirs[primary]):
        raise FileNotFoundError(f"season metrics of {primary!r} not found at {metric_dirs[primary]}")
    stacked = None
    for name, path in metric_dirs.items():
        if not tables.path_exists(spark, path):
            continue
        part = tables.read_csv(spark, path, METRIC_CSV_SCHEMA).withColumn("model_name", F.lit(name))
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    return stacked.select(
        "season", "model_name", "n_games",
        fc.fixed_or_na(F.col("mae_margin"), 2).alias("mae_margin"),
        fc.fixed_or_na(F.col("mse_margin"), 2).alias("mse_margin"),
        fc.fixed_or_na(F.col("brier"), 3).alias("brier"),
        fc.fixed_or_na(F.col("log_loss"), 3).alias("log_loss"),
    ).orderBy("season", "model_name")


def build_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest, feature build, model grid and comparison report, each stage replacing its outputs.

    The report is built from the season-metric CSV tables the grid wrote.

    Later stages read what the earlier ones wrote: the feature build and the
    model table read the landed play and schedule tables, so both feeds feed
    the models.
    """
    root = output_dir(spark, out_dir)
    landed_plays = landing_jobs.ingest_plays(spark, data_dir, out_dir)
    landed_games = landing_jobs.ingest_schedule(spark, data_dir, out_dir)
    build_features(spark, landed_plays, landed_games, out_dir)
    table = model_jobs.model_table_from(landed_plays, landed_games)
    model_jobs.model_grid(spark, data_dir, out_dir, table=table)
    metric_dirs = {name: f"{root}/metrics_csv/{name}/season" for name in model_jobs.CONFIGS}
    report = comparison_report(spark, metric_dirs, primary="poisson")
    path = f"{root}/reports/model_comparison"
    tables.write_parquet(report, path)
    return spark.read.parquet(path).orderBy("season", "model_name")
