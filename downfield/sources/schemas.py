"""Declared schemas of the input feeds.

Every read goes through one of these, so a file whose physical types drift
fails loudly instead of silently changing a plan, and Spark never has to
infer types from data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()

# The five 0/1 flags that mark a play as not a normal scrimmage play.
EXCLUSION_FLAGS = ("special_teams_play", "timeout", "penalty", "qb_spike", "qb_kneel")

PLAYS = _schema(
    ("play_uid", L), ("game_id", S), ("league_id", S), ("season", I), ("week", I),
    ("season_type", S), ("posteam", S), ("defteam", S), ("play_seq", I), ("qtr", I),
    ("down", D), ("ydstogo", D), ("yardline_100", D), ("play_type", S),
    ("pass", D), ("rush", D), ("epa", D), ("xpass", D),
    *[(f, D) for f in EXCLUSION_FLAGS],
    ("desc", S), ("event_ts", T), ("ingested_at", T),
)

# The older secondary feed: same plays, older column names, no league or timestamps
# other than the batch time.
BACKUP_PLAYS = _schema(
    ("play_uid", L), ("game_id", S), ("season_year", I), ("game_week", I),
    ("season_type", S), ("pos_team", S), ("def_team", S),
    ("down", D), ("ydstogo", D), ("yardline", D), ("play_type", S),
    ("pass_attempt", D), ("rush_attempt", D), ("epa", D), ("xpass", D),
    *[(f, D) for f in EXCLUSION_FLAGS],
    ("source_updated_at", T),
)

GAMES = _schema(
    ("game_id", S), ("league_id", S), ("season", I), ("week", I), ("game_type", S),
    ("home_team", S), ("away_team", S), ("home_score", I), ("away_score", I),
    ("status", S), ("kickoff_at", T), ("venue", S), ("updated_at", T),
)

TEAMS = _schema(
    ("team_code", S), ("league_id", S), ("team_name", S), ("city", S),
    ("conference", S), ("joined_season", I),
)

LEAGUES = _schema(
    ("league_id", S), ("league_name", S), ("level", S), ("regular_weeks", I),
    ("playoff_weeks", I), ("founded", I),
)

TURNOVERS = _schema(
    ("play_uid", L), ("interception", D), ("fumble_lost", D), ("charted_at", T),
)

MARKETS = _schema(
    ("market_id", S), ("game_id", S), ("league_id", S), ("market_type", S),
    ("book", S), ("outcome", S), ("prob", D), ("quoted_at", T),
)

FORECASTS = _schema(
    ("forecast_id", L), ("model_name", S), ("game_id", S), ("issued_at", T),
    ("pred_home_points", D), ("pred_away_points", D), ("pred_home_wp", D),
)

BY_NAME: dict[str, StructType] = {
    "plays": PLAYS,
    "backup_plays": BACKUP_PLAYS,
    "games": GAMES,
    "live_plays": PLAYS,
    "live_games": GAMES,
    "teams": TEAMS,
    "leagues": LEAGUES,
    "markets": MARKETS,
    "turnovers": TURNOVERS,
    "forecasts": FORECASTS,
}
