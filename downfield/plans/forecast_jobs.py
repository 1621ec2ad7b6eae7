"""Jobs scoring logged forecasts against results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import current, forecasts as fc, markets as mk
from downfield.session import output_dir
from downfield.sources import tables


def selected_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    games = current.current_games(tables.games(spark, data_dir))
    return fc.latest_forecasts(tables.forecasts(spark, data_dir), games)


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last pre-kickoff forecast per model and game."""
    return selected_forecasts(spark, data_dir).select(*fc.FORECAST_COLUMNS)


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    games = current.current_games(tables.games(spark, data_dir))
    selected = fc.latest_forecasts(tables.forecasts(spark, data_dir), games)
    return fc.forecast_outcomes(selected, fc.scored_games(games))


def season_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy per model and season; written as the season metrics table."""
    metrics = fc.accuracy_metrics(outcomes(spark, data_dir), ["model_name", "season"])
    path = f"{output_dir(spark, out_dir)}/metrics/season_metrics"
    tables.write_parquet(metrics, path)
    return spark.read.parquet(path)


def week_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy per model, season and week; written as the week metrics table."""
    metrics = fc.accuracy_metrics(outcomes(spark, data_dir), ["model_name", "season", "week"])
    path = f"{output_dir(spark, out_dir)}/metrics/week_metrics"
    tables.write_parquet(metrics, path)
    return spark.read.parquet(path)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability of home win probabilities in ten equal-width bins, per model."""
    return fc.calibration_bins(outcomes(spark, data_dir))


def skellam_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win probability implied by each forecast's two Poisson point means."""
    f = tables.forecasts(spark, data_dir)
    return f.select("forecast_id", fc.skellam_home_win(F.col("pred_home_points"),
                                                      F.col("pred_away_points")).alias("pred_home_wp_skellam"))


def prediction_fair_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair decimal odds of the home side per forecast."""
    f = tables.forecasts(spark, data_dir)
    return f.select("forecast_id", fc.decimal_odds(F.col("pred_home_wp")).alias("home_decimal_odds"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication table of season metrics for every model, formatted as text."""
    metrics = fc.accuracy_metrics(outcomes(spark, data_dir), ["season", "model_name"])
    return metrics.select(
        "season", "model_name", "n_games",
        fc.fixed_or_na(F.col("mae_margin"), 2).alias("mae_margin"),
        fc.fixed_or_na(F.col("mse_margin"), 2).alias("mse_margin"),
        fc.fixed_or_na(F.col("brier"), 3).alias("brier"),
        fc.fixed_or_na(F.col("log_loss"), 3).alias("log_loss"),
    ).orderBy("season", "model_name")


def forecast_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score and log loss of each model and of the bookmakers over the same games, per season.

    The market's probability of a home win is the mean over all markets quoted before kickoff.
    """
    games = current.current_games(tables.games(spark, data_dir))
    quotes = mk.dedupe(tables.markets(spark, data_dir))
    fair = mk.normalize(quotes).where("status = 'ok'").select("market_id", "outcome", "prob_norm")
    kickoffs = games.select("game_id", F.col("home_team").alias("outcome"), "kickoff_at")
    market = (quotes.join(kickoffs, ["game_id", "outcome"]).where("quoted_at <= kickoff_at").join(fair, ["market_id", "outcome"])
              .groupBy("game_id").agg(F.avg("prob_norm").alias("market")))
    selected = fc.latest_forecasts(tables.forecasts(spark, data_dir), games).where("pred_home_wp is not null")
    both = selected.join(fc.scored_games(games), "game_id").join(market, "game_id").withColumnRenamed("pred_home_wp", "model")
    scores = [F.avg(score(F.col(side), F.col("home_win"))).alias(f"{side}_{name}")
              for name, score in (("brier", fc.squared_miss), ("log_loss", fc.log_loss)) for side in ("model", "market")]
    return both.groupBy("model_name", "season").agg(F.count("*").alias("n_games"), *scores)
