"""Landing the feeds: canonical play table and current schedule.

Both jobs overwrite their output as one job commit, so a stopped run is fixed
by running again, and running twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions.columns import nulls_for_nans
from downfield.operators.current import current_games, latest_by_key, rename_backup

CANONICAL_PLAY_COLUMNS = (
    "play_uid", "game_id", "league_id", "season", "week", "season_type", "posteam", "defteam",
    "down", "ydstogo", "yardline_100", "play_type", "pass", "rush", "epa", "xpass",
    "special_teams_play", "timeout", "penalty", "qb_spike", "qb_kneel")

SCHEDULE_COLUMNS = ("game_id", "league_id", "season", "week", "game_type", "home_team", "away_team",
                    "home_score", "away_score", "status", "kickoff_at", "venue", "updated_at")


def canonical_plays(plays: DataFrame, backup: DataFrame, games: DataFrame) -> DataFrame:
    """One row per play_uid from both feeds, preferring the primary feed's current row.

    Backup rows first take ``league_id`` from the current schedule (a join of
    the smaller feed only). Both feeds are then stacked with a source rank and
    reduced by one ``groupBy(play_uid)`` taking the max of (rank, revision
    time, payload): the primary's latest revision wins, otherwise any backup
    copy (they are identical). The large feed is shuffled once.
    """
    payload = [c for c in CANONICAL_PLAY_COLUMNS if c != "play_uid"]
    primary = plays.select("play_uid", *payload, F.lit(1).alias("_rank"),
                           F.col("ingested_at").alias("_rev"))
    leagues = current_games(games, ["game_id", "league_id"]).select("game_id", "league_id")
    renamed = rename_backup(backup).join(leagues, "game_id", "left")
    secondary = renamed.select("play_uid", *payload, F.lit(0).alias("_rank"),
                               F.col("source_updated_at").alias("_rev"))
    winners = latest_by_key(primary.unionByName(secondary), ["play_uid"], ["_rank", "_rev"])
    source = F.when(F.col("_rank") == 1, F.lit("primary")).otherwise(F.lit("backup"))
    return nulls_for_nans(winners.select(*CANONICAL_PLAY_COLUMNS, source.alias("source")))


def current_schedule(games: DataFrame) -> DataFrame:
    """Latest revision per game, every column kept."""
    return current_games(games).select(*SCHEDULE_COLUMNS)
