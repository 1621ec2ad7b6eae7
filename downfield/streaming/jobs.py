"""Streaming jobs: keep play, schedule, team-week and accuracy tables current.

Each job reads its feed with ``readStream`` (declared schema), processes
everything available, and returns the maintained table. Progress lives in a
checkpoint next to the table, so a stopped job restarts where it left off and
a replayed micro-batch rewrites only its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import forecasts as fc
from downfield.operators.current import latest_by_key
from downfield.sources import schemas
from downfield.sources.tables import table_path
from downfield.streaming import tables as st

PLAY_UPSERT_COLUMNS = ("play_uid", "game_id", "season", "week", "posteam", "defteam", "play_type", "epa",
                       "ingested_at")
PLAY_UPSERT_SCHEMA = ("play_uid bigint, game_id string, season int, week int, posteam string, defteam string, "
                      "play_type string, epa double, ingested_at timestamp_ntz")
SCHEDULE_COLUMNS = ("game_id", "league_id", "season", "week", "game_type", "home_team", "away_team",
                    "home_score", "away_score", "status", "kickoff_at", "venue", "updated_at")
SCHEDULE_SCHEMA = ("game_id string, league_id string, season int, week int, game_type string, home_team string, "
                   "away_team string, home_score int, away_score int, status string, kickoff_at timestamp_ntz, "
                   "venue string, updated_at timestamp_ntz")
FORECAST_SCHEMA = ("forecast_id bigint, model_name string, game_id string, issued_at timestamp_ntz, "
                   "pred_home_points double, pred_away_points double, pred_home_wp double")


def stream_path(data_dir: str, name: str) -> str:
    """The feed as a one-match glob: the file source then accepts a single file or a folder of files."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The feed as a stream. All files that wait are one micro-batch: a batch is merged with the whole
    table, so one batch per file would cost files times table."""
    return spark.readStream.schema(schemas.BY_NAME[name]).parquet(stream_path(data_dir, name))


def _upsert_stream(spark: SparkSession, data_dir: str, feed: str, name: str, columns, keys, order,
                   out_dir: str | None, schema: str) -> str:
    """Land a feed stream as a keyed changelog (latest row per key within each batch), compacted periodically."""
    root = st.stream_root(spark, name, data_dir, out_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns)
        if "epa" in columns:
            rows = st.nan_free(rows, "epa")
        st.write_batch(latest_by_key(rows, keys, order), root, batch_id)
        st.maybe_compact(spark, root, schema, keys, order, batch_id)

    writer = _stream(spark, data_dir, feed).writeStream.foreachBatch(merge)
    st.run_available(writer, f"{root}/_checkpoint")
    return root


def stream_play_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current play table maintained from the play stream, upserted by play_uid."""
    root = _upsert_stream(spark, data_dir, "plays", "play_upsert", PLAY_UPSERT_COLUMNS, ["play_uid"],
                          ["ingested_at"], out_dir, PLAY_UPSERT_SCHEMA)
    view = st.current_view(spark, root, PLAY_UPSERT_SCHEMA, ["play_uid"], ["ingested_at"])
    return view.select(*PLAY_UPSERT_COLUMNS)


def stream_schedule_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current schedule maintained from the game-revision stream; older revisions never win."""
    root = _upsert_stream(spark, data_dir, "games", "schedule_upsert", SCHEDULE_COLUMNS, ["game_id"],
                          ["updated_at"], out_dir, SCHEDULE_SCHEMA)
    view = st.current_view(spark, root, SCHEDULE_SCHEMA, ["game_id"], ["updated_at"])
    return view.select("game_id", "status", "home_score", "away_score", "updated_at")


# Counted version of each play: what its contribution to the team-week sums is.
COUNTED_SCHEMA = ("play_uid bigint, ingested_at timestamp_ntz, season int, week int, team string, has_epa int, "
                  "epa double, is_pass int, is_rush int")
CONTRIBUTION = ("season", "week", "team", "has_epa", "epa", "is_pass", "is_rush")
SUMS_SCHEMA = ("season int, week int, team string, plays bigint, epa_n bigint, epa_sum double, pass_plays bigint, "
               "rush_plays bigint, pass_n bigint, pass_sum double, rush_n bigint, rush_sum double")


def _team_week_deltas(changes: DataFrame) -> DataFrame:
    """Signed contributions summed per (season, week, team)."""
    s, e = F.col("sign"), F.col("has_epa")
    return changes.groupBy("season", "week", "team").agg(
        F.sum(s).cast("long").alias("plays"), F.sum(s * e).cast("long").alias("epa_n"),
        F.sum(s * e * F.col("epa")).alias("epa_sum"),
        F.sum(s * F.col("is_pass")).cast("long").alias("pass_plays"),
        F.sum(s * F.col("is_rush")).cast("long").alias("rush_plays"),
        F.sum(s * e * F.col("is_pass")).cast("long").alias("pass_n"),
        F.sum(s * e * F.col("is_pass") * F.col("epa")).alias("pass_sum"),
        F.sum(s * e * F.col("is_rush")).cast("long").alias("rush_n"),
        F.sum(s * e * F.col("is_rush") * F.col("epa")).alias("rush_sum"))


def stream_team_week_offense(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Team-week offense kept current from the play stream, corrections and late plays included.

    Each micro-batch reduces its rows to the latest version per play and joins
    them to the versions already counted (the play changelog as of the
    previous batch). A play seen for the first time adds its contribution; a
    later revision retracts the counted version and adds the new one; copies
    and older revisions change nothing. The signed contributions are summed
    per team-week and added to the previous version of the aggregate table.
    Everything runs as JVM-side joins and aggregations, and every read is
    bounded to earlier batch ids, so a replayed batch gives the same result.
    """
    root = st.stream_root(spark, "team_week_offense", data_dir, out_dir)
    epa = F.when(F.isnan("epa"), F.lit(None).cast("double")).otherwise(F.col("epa"))
    plays = _stream(spark, data_dir, "plays").select(
        "play_uid", "ingested_at", "season", "week", F.col("posteam").alias("team"),
        epa.isNotNull().cast("int").alias("has_epa"), F.coalesce(epa, F.lit(0.0)).alias("epa"),
        F.coalesce(F.col("pass") == 1, F.lit(False)).cast("int").alias("is_pass"),
        F.coalesce(F.col("rush") == 1, F.lit(False)).cast("int").alias("is_rush"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(batch, ["play_uid"], ["ingested_at"])
        counted = st.current_view(spark, root, COUNTED_SCHEMA, ["play_uid"], ["ingested_at"],
                                  through=batch_id - 1)
        previous = counted.select("play_uid", F.col("ingested_at").alias("_prev_at"),
                                  *[F.col(c).alias(f"_prev_{c}") for c in CONTRIBUTION])
        newer = (latest.join(previous, "play_uid", "left")
                 .filter(F.col("_prev_at").isNull() | (F.col("ingested_at") > F.col("_prev_at"))))
        # Written with the versions they replace, the changes are read back instead of joined again.
        newer = spark.read.schema(newer.schema).parquet(st.write_batch(newer, root, batch_id))
        additions = newer.select(*CONTRIBUTION, F.lit(1).alias("sign"))
        retractions = newer.filter(F.col("_prev_at").isNotNull()).select(
            *[F.col(f"_prev_{c}").alias(c) for c in CONTRIBUTION], F.lit(-1).alias("sign"))
        deltas = _team_week_deltas(additions.unionByName(retractions))
        before = st.empty_if_none(spark, st.latest_version(spark, root, batch_id), SUMS_SCHEMA)
        names = [c.split()[0] for c in SUMS_SCHEMA.split(", ")[3:]]
        merged = (before.unionByName(deltas)
                  .groupBy("season", "week", "team").agg(*[F.sum(n).alias(n) for n in names])
                  .filter(F.col("plays") > 0))
        st.write_version(merged, root, batch_id)
        st.maybe_compact(spark, root, COUNTED_SCHEMA, ["play_uid"], ["ingested_at"], batch_id)

    writer = plays.writeStream.foreachBatch(merge)
    st.run_available(writer, f"{root}/_checkpoint")
    current = st.empty_if_none(spark, st.latest_version(spark, root, 1 << 62), SUMS_SCHEMA)

    def mean(total, n):
        return F.when(F.col(n) > 0, F.col(total) / F.col(n))

    return current.select(
        "season", "week", "team", "plays", mean("epa_sum", "epa_n").alias("epa_per_play"),
        "pass_plays", "rush_plays", mean("pass_sum", "pass_n").alias("pass_epa"),
        mean("rush_sum", "rush_n").alias("rush_epa"),
        (F.col("pass_plays") / F.col("plays")).alias("pass_rate"))


def stream_forecast_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per model and season accuracy kept current as forecasts and results stream in.

    Both feeds are landed as keyed changelogs by their streams; the metrics are
    then read from the current forecasts and the current schedule, so a later
    game revision replaces an earlier one and only each model's selected
    forecast counts.
    """
    games_root = _upsert_stream(spark, data_dir, "games", "scoring_games", SCHEDULE_COLUMNS, ["game_id"],
                                ["updated_at"], out_dir, SCHEDULE_SCHEMA)
    fc_root = _upsert_stream(spark, data_dir, "forecasts", "scoring_forecasts", fc.FORECAST_COLUMNS,
                             ["forecast_id"], ["issued_at"], out_dir, FORECAST_SCHEMA)
    games = st.current_view(spark, games_root, SCHEDULE_SCHEMA, ["game_id"], ["updated_at"])
    forecasts = st.current_view(spark, fc_root, FORECAST_SCHEMA, ["forecast_id"], ["issued_at"])
    selected = fc.latest_forecasts(forecasts, games)
    outcomes = fc.forecast_outcomes(selected, fc.scored_games(games))
    metrics = fc.accuracy_metrics(outcomes, ["model_name", "season"])
    return metrics.select("model_name", "season", "n_games", "mae_margin", "brier", "log_loss")
