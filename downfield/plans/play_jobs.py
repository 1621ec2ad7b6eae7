"""Jobs over the play feed: one function per published table.

Each job takes a session and the folder holding the feed tables, reads what it
needs with declared schemas (so only the used columns are scanned) and returns
the result as a DataFrame. Jobs that publish a table write it under the output
folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import current, form, plays as play_ops, ratings, team_week
from downfield.session import output_dir
from downfield.sources import tables
from downfield.sources.schemas import EXCLUSION_FLAGS

# Columns of the play feed that the modelling jobs use (the wide ``desc`` text is never read).
MODEL_PLAY_COLUMNS = ("play_uid", "ingested_at", "game_id", "league_id", "season", "week",
                      "season_type", "posteam", "defteam", "down", "ydstogo", "yardline_100",
                      "play_type", "pass", "rush", "epa", "xpass", "special_teams_play",
                      "timeout", "penalty", "qb_spike", "qb_kneel")

MIN_PLAYS = 20

# Columns each family of jobs needs from the current plays. The latest-version
# aggregate carries its payload inside one struct, which Catalyst cannot prune,
# so every job asks for exactly what it reads.
OFFENSE_INPUT = ("season", "week", "posteam", "epa", "pass", "rush")
DEFENSE_INPUT = ("season", "week", "defteam", "epa", "pass", "rush")
SITUATION_INPUT = ("season", "down", "ydstogo", "yardline_100", "xpass")
PANEL_INPUT = ("season", "week", "posteam", "defteam", "epa", "pass", "rush", "down", "ydstogo",
               "yardline_100", "xpass")


def current_plays(spark: SparkSession, data_dir: str, columns=MODEL_PLAY_COLUMNS) -> DataFrame:
    return current.current_plays(tables.plays(spark, data_dir), columns=columns)


def conform_backup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backup feed rows in canonical column names, duplicates kept."""
    out = current.conform_backup_plays(tables.backup_plays(spark, data_dir))
    return out.select("play_uid", "game_id", "season", "week", "posteam", "defteam", "down",
                      "ydstogo", "yardline_100", "play_type", "pass", "rush", "epa", "xpass")


def valid_play_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current play: is it a valid modelling play."""
    p = current_plays(spark, data_dir, ("season_type", "play_type", *EXCLUSION_FLAGS))
    return p.select("play_uid", play_ops.valid_play_expr().alias("is_valid"))


def situation_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current play: down and its distance and field-position bins."""
    p = play_ops.with_situation_bins(current_plays(spark, data_dir, ("down", "ydstogo", "yardline_100")))
    return p.select("play_uid", "down", "ydstogo_bin", "yardline_bin")


def play_kind_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current play: boolean pass and rush flags."""
    p = play_ops.with_kind_flags(current_plays(spark, data_dir, ("pass", "rush")))
    return p.select("play_uid", "is_pass", "is_rush")


def expected_pass_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Situational pass-probability baseline, written as a table and returned."""
    baseline = play_ops.expected_pass_table(current_plays(spark, data_dir, SITUATION_INPUT))
    path = f"{output_dir(spark, out_dir)}/features/expected_pass_table"
    tables.write_parquet(baseline, path)
    return spark.read.parquet(path).select("season", "down", "ydstogo_bin", "yardline_bin",
                                           "exp_pass_prob")


def plays_with_expected_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current play with its situation and baseline pass probability."""
    p = current_plays(spark, data_dir, SITUATION_INPUT)
    baseline = play_ops.expected_pass_table(p)
    joined = play_ops.attach_expected_pass(play_ops.with_situation_bins(p), baseline)
    return joined.select("play_uid", "season", "down", "ydstogo_bin", "yardline_bin", "exp_pass_prob")


OFFENSE_COLUMNS = ("season", "week", "team", "plays", "epa_per_play", "pass_plays", "rush_plays",
                   "pass_epa", "rush_epa", "pass_rate")
DEFENSE_COLUMNS = ("season", "week", "team", "plays_def", "epa_per_play_def", "pass_plays_def",
                   "rush_plays_def", "pass_epa_def", "rush_epa_def", "pass_rate_def")


def team_week_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive panel per (season, week, team)."""
    return team_week.team_week_offense(current_plays(spark, data_dir, OFFENSE_INPUT)).select(*OFFENSE_COLUMNS)


def team_week_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defensive panel per (season, week, team)."""
    return team_week.team_week_defense(current_plays(spark, data_dir, DEFENSE_INPUT)).select(*DEFENSE_COLUMNS)


def offense_panel_with_expected(spark: SparkSession, data_dir: str, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Qualified offense team-weeks with pass-over-expected measures."""
    full = team_week.team_week_offense_with_expected(current_plays(spark, data_dir, PANEL_INPUT))
    return team_week.qualified(full, "plays", min_plays)


def team_week_pass_over_expected(spark: SparkSession, data_dir: str, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Pass and rush rate over the situational expectation per qualified team-week."""
    panel = team_week.team_week_offense_with_expected(current_plays(spark, data_dir, PANEL_INPUT))
    panel = panel.filter(F.col("plays") >= min_plays)
    return panel.select("season", "week", "team", "pass_rate", "exp_pass_rate", "proe", "rroe")


def qualified_team_weeks(spark: SparkSession, data_dir: str, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Team-weeks with enough plays per side of the ball."""
    p = current_plays(spark, data_dir, ("season", "week", "posteam", "defteam"))
    return team_week.qualified_team_weeks(p, min_plays)


def offense_epa_panel(spark: SparkSession, data_dir: str, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Qualified offense team-weeks (plays >= min_plays, known team)."""
    return team_week.qualified(team_week.team_week_offense(current_plays(spark, data_dir, OFFENSE_INPUT)),
                               "plays", min_plays)


def prior_expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-to-date mean EPA per play before each qualified team-week."""
    panel = offense_epa_panel(spark, data_dir)
    out = form.prior_form(panel, ["epa_per_play"], kinds=["cume"])
    return out.select("season", "week", "team", "cume_epa_per_play")


def prior_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean EPA per play over the three previous qualified team-weeks."""
    panel = offense_epa_panel(spark, data_dir)
    out = form.prior_form(panel, ["epa_per_play"], kinds=["roll3"])
    return out.select("season", "week", "team", "roll3_epa_per_play")


def prior_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted (alpha 0.3) EPA per play before each qualified team-week."""
    panel = offense_epa_panel(spark, data_dir)
    out = form.prior_form(panel, ["epa_per_play"], kinds=["ewm"])
    return out.select("season", "week", "team", "ewm_epa_per_play")


def _form_columns(measures) -> list[str]:
    return [f"{k}_{m}" for k in ("cume", "roll3", "ewm") for m in measures]


def offense_form(panel: DataFrame) -> DataFrame:
    return form.prior_form(panel, team_week.OFFENSE_FORM_MEASURES)


def defense_form(panel: DataFrame) -> DataFrame:
    return form.prior_form(panel, team_week.DEFENSE_FORM_MEASURES)


def team_week_offense_form(spark: SparkSession, data_dir: str, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Offensive form block: prior cume, roll3 and ewm of six measures."""
    panel = offense_panel_with_expected(spark, data_dir, min_plays)
    out = offense_form(panel)
    return out.select("season", "week", "team", *_form_columns(team_week.OFFENSE_FORM_MEASURES))


def team_week_defense_form(spark: SparkSession, data_dir: str, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Defensive form block: prior cume, roll3 and ewm of four measures."""
    panel = team_week.qualified(team_week.team_week_defense(current_plays(spark, data_dir, DEFENSE_INPUT)),
                                "plays_def", min_plays)
    out = defense_form(panel)
    return out.select("season", "week", "team", *_form_columns(team_week.DEFENSE_FORM_MEASURES))


def situational_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive EPA per play and pass rate per team-week and game situation."""
    p = play_ops.with_situation_bins(current_plays(spark, data_dir, PANEL_INPUT))
    return team_week.situational_efficiency(p).select(
        "season", "week", "team", "down", "ydstogo_bin", "yardline_bin", "plays", "epa_per_play", "pass_rate")


def turnover_adjusted_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency of both sides of every team-week without the plays that ended in a turnover."""
    plays = current_plays(spark, data_dir, ["play_uid", "season", "week", "posteam", "defteam", "epa", "pass", "rush"])
    rulings = current.latest_by_key(tables.turnovers(spark, data_dir), ["play_uid"], ["charted_at"])
    return team_week.turnover_adjusted_efficiency(plays, rulings.drop("charted_at"))


def ridge_team_ratings(spark: SparkSession, data_dir: str, penalty: float = ratings.PENALTY) -> DataFrame:
    """Every team's offense and defense effect on EPA per play before each week, estimated jointly per league and season."""
    plays = current_plays(spark, data_dir, ["league_id", "season", "week", "posteam", "defteam", "epa"])
    return ratings.ridge_ratings(plays, penalty)
