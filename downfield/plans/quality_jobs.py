"""Feed quality jobs: rule validation and approximate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import current, sketches, validate
from downfield.plans.play_jobs import MODEL_PLAY_COLUMNS
from downfield.session import output_dir
from downfield.sources import tables


def validate_plays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine current plays that break a feed rule; clean plays are written apart."""
    raw = current.current_plays(tables.plays(spark, data_dir), columns=MODEL_PLAY_COLUMNS,
                                nan_as_null=False)
    checked = validate.play_violations(raw, tables.teams(spark, data_dir))
    root = output_dir(spark, out_dir)
    checked = checked.cache()
    quarantine_path = f"{root}/quality/plays_quarantine"
    clean_path = f"{root}/quality/plays_clean"
    tables.write_parquet(checked.filter(F.col("reason").isNotNull()), quarantine_path)
    tables.write_parquet(checked.filter(F.col("reason").isNull()).drop("reason"), clean_path)
    checked.unpersist()
    return spark.read.parquet(quarantine_path).select("play_uid", "game_id", "reason")


def validate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current games with unknown or identical teams, or a team booked twice in a week."""
    games = current.current_games(tables.games(spark, data_dir))
    return validate.schedule_violations(games, tables.teams(spark, data_dir))


def approx_epa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th EPA percentiles per league and season."""
    plays = current.current_plays(tables.plays(spark, data_dir),
                                  columns=["league_id", "season", "epa"])
    return sketches.approx_quantiles(plays, ["league_id", "season"], "epa", [0.1, 0.5, 0.9],
                                     ["epa_p10", "epa_p50", "epa_p90"])


def approx_distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered rows and approximate distinct plays per league and season."""
    plays = tables.plays(spark, data_dir).select("league_id", "season", "play_uid")
    return sketches.approx_distinct(plays, ["league_id", "season"], "play_uid")
