"""Jobs joining the schedule to the play panels: matchups, imputation, screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downfield.operators import current, form, games as game_ops, opponent, screen, team_week
from downfield.plans import play_jobs
from downfield.session import output_dir
from downfield.sources import tables

MATCHUP_FORM_COLUMNS = ("home_cume", "home_roll3", "away_cume", "away_roll3")


def current_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.current_games(tables.games(spark, data_dir))


def regular_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_ops.regular_season_games(current_games(spark, data_dir))


def regular_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season games of the current schedule."""
    return regular_games(spark, data_dir)


def game_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win and home margin of every finished current game."""
    return game_ops.outcome_labels(current_games(spark, data_dir))


def offense_cume_roll(spark: SparkSession, data_dir: str, min_plays: int) -> DataFrame:
    panel = play_jobs.offense_epa_panel(spark, data_dir, min_plays)
    return form.prior_form(panel, ["epa_per_play"], kinds=["cume", "roll3"])


def matchup_form(spark: SparkSession, data_dir: str, min_plays: int = play_jobs.MIN_PLAYS) -> DataFrame:
    return game_ops.pregame_matchup_form(regular_games(spark, data_dir),
                                         offense_cume_roll(spark, data_dir, min_plays))


def pregame_matchup_form(spark: SparkSession, data_dir: str, min_plays: int = play_jobs.MIN_PLAYS) -> DataFrame:
    """Each regular game with both sides' season-to-date and three-week offensive form."""
    return matchup_form(spark, data_dir, min_plays).select(
        "game_id", "season", "week", "home_team", "away_team", *MATCHUP_FORM_COLUMNS)


def imputed_matchup_form(spark: SparkSession, data_dir: str, min_plays: int = play_jobs.MIN_PLAYS) -> DataFrame:
    return game_ops.impute_season_mean(matchup_form(spark, data_dir, min_plays), MATCHUP_FORM_COLUMNS)


def impute_season_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pregame form with missing values filled by their season mean over games."""
    return imputed_matchup_form(spark, data_dir).select("game_id", "season", *MATCHUP_FORM_COLUMNS)


def upcoming_game_form(spark: SparkSession, data_dir: str, min_plays: int = play_jobs.MIN_PLAYS) -> DataFrame:
    """Point-in-time offensive form of both sides for every regular game, played or not."""
    panel = play_jobs.offense_epa_panel(spark, data_dir, min_plays)
    return game_ops.upcoming_game_form(regular_games(spark, data_dir), panel)


SAME_WEEK_MEASURES = ("epa_per_play", "pass_epa", "rush_epa", "pass_rate")


def screening_table(spark: SparkSession, data_dir: str, min_plays: int = play_jobs.MIN_PLAYS) -> tuple[DataFrame, list[str]]:
    """Finished regular games with same-week offense values and pregame form: the candidates."""
    p = play_jobs.current_plays(spark, data_dir, play_jobs.OFFENSE_INPUT)
    offense = team_week.team_week_offense(p)
    panel = team_week.qualified(offense, "plays", min_plays)
    cume_roll = form.prior_form(panel, ["epa_per_play"], kinds=["cume", "roll3"])
    games = regular_games(spark, data_dir).filter(game_ops.has_result())
    with_form = game_ops.pregame_matchup_form(games, cume_roll)
    scored = games.select("game_id", "home_score", "away_score").join(with_form, "game_id")
    wide = game_ops.attach_sides(scored, offense, SAME_WEEK_MEASURES, prefix_fmt="{side}_off_{col}")
    candidates = ([f"home_off_{m}" for m in SAME_WEEK_MEASURES]
                  + [f"away_off_{m}" for m in SAME_WEEK_MEASURES] + list(MATCHUP_FORM_COLUMNS))
    return wide, candidates


def feature_correlations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Absolute correlation of each candidate feature with home and away points; written."""
    wide, candidates = screening_table(spark, data_dir)
    corr = screen.feature_correlations(wide, candidates)
    path = f"{output_dir(spark, out_dir)}/features/feature_correlations"
    tables.write_parquet(corr, path)
    return spark.read.parquet(path)


def select_top_features(spark: SparkSession, data_dir: str, min_correlation: float = 0.35,
                        k: int = 6, out_dir: str | None = None) -> DataFrame:
    """The strongest screened features; also writes the slim feature table."""
    wide, candidates = screening_table(spark, data_dir)
    wide = wide.cache()
    corr = screen.feature_correlations(wide, candidates)
    top = screen.select_top_features(corr, min_correlation, k).cache()
    names = [r["feature"] for r in top.orderBy("rank").select("feature").collect()]
    slim = wide.select("game_id", "season", "week", *names, "home_score", "away_score")
    tables.write_parquet(slim, f"{output_dir(spark, out_dir)}/features/game_features_slim")
    wide.unpersist()
    return top


def opponent_adjusted_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule-adjusted offense and defense EPA per play of each team entering every week it plays in."""
    plays = play_jobs.current_plays(spark, data_dir, ("game_id", "posteam", "defteam", "epa"))
    return opponent.opponent_adjusted_epa(plays, current_games(spark, data_dir).where(game_ops.is_regular_game()))


# Measures compared between an offense and the defense it faces.
EDGE_MEASURES = ("epa_per_play", "pass_epa", "rush_epa", "pass_rate")


def matchup_differences(spark: SparkSession, data_dir: str, min_plays: int = play_jobs.MIN_PLAYS) -> DataFrame:
    """Per regular game: each side's prior offensive form minus the opposing defense's prior form."""
    p = play_jobs.current_plays(spark, data_dir, ("season", "week", "posteam", "defteam", "epa", "pass", "rush"))
    off = form.prior_form(team_week.qualified(team_week.team_week_offense(p), "plays", min_plays), EDGE_MEASURES)
    de = form.prior_form(team_week.qualified(team_week.team_week_defense(p), "plays_def", min_plays),
                         [f"{m}_def" for m in EDGE_MEASURES])
    games = regular_games(spark, data_dir).select("game_id", "season", "week", "home_team", "away_team")
    return game_ops.matchup_differences(games, off, de, EDGE_MEASURES)


def pregame_game_table(spark: SparkSession, data_dir: str, min_plays: int = play_jobs.MIN_PLAYS, out_dir: str | None = None) -> DataFrame:
    """Opponent-adjusted and situational efficiency of both sides going into every regular game; written."""
    plays = play_jobs.current_plays(spark, data_dir, ("season", "week", "posteam", "defteam", "epa", "down", "ydstogo", "yardline_100"))
    games = current_games(spark, data_dir).where(game_ops.is_regular_game())
    table = opponent.pregame_efficiency(plays, games, tables.teams(spark, data_dir), min_plays)
    path = f"{output_dir(spark, out_dir)}/features/pregame_game_table"
    tables.write_parquet(table, path)
    return spark.read.parquet(path)
