"""Landing jobs: write the canonical play table and the current schedule."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.session import output_dir
from downfield.sources import ingest, tables


def ingest_plays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both play feeds as one deduplicated table partitioned by season; returns the table."""
    canonical = ingest.canonical_plays(tables.plays(spark, data_dir), tables.backup_plays(spark, data_dir),
                                       tables.games(spark, data_dir))
    path = f"{output_dir(spark, out_dir)}/landing/plays"
    tables.write_parquet(canonical, path, partition_by=["season"])
    return spark.read.parquet(path).select(*ingest.CANONICAL_PLAY_COLUMNS, "source")


def ingest_schedule(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current schedule, one row per game; returns the written table."""
    path = f"{output_dir(spark, out_dir)}/landing/schedule"
    tables.write_parquet(ingest.current_schedule(tables.games(spark, data_dir)), path, partition_by=["season"])
    return spark.read.parquet(path).select(*ingest.SCHEDULE_COLUMNS)


DEFAULT_SEASONS = range(2020, 2025)


def ingest_seasons(spark: SparkSession, data_dir: str, seasons: Iterable[int] = DEFAULT_SEASONS, out_dir: str | None = None) -> DataFrame:
    """Lands plays and schedule of the chosen seasons into the tables of the two jobs above; other seasons stay as they are.

    A play or game belongs to the season of its current row. Returns what was landed per chosen season.
    """
    chosen = sorted(set(seasons))
    root = f"{output_dir(spark, out_dir)}/landing"
    games = tables.games(spark, data_dir)
    plays = ingest.canonical_plays(tables.plays(spark, data_dir), tables.backup_plays(spark, data_dir), games)
    for name, table in (("plays", plays), ("schedule", ingest.current_schedule(games))):
        tables.replace_partitions(table.where(F.col("season").isin(chosen)), f"{root}/{name}", "season", chosen)

    def landed(name: str, *counts) -> DataFrame:
        columns = "season int, source string" if name == "plays" else "season int"
        return spark.read.schema(columns).parquet(f"{root}/{name}").where(F.col("season").isin(chosen)).groupBy("season").agg(*counts)

    found = (spark.createDataFrame([(s,) for s in chosen], "season int")
             .join(landed("plays", F.count("*").alias("plays"), F.count_if(F.col("source") == "backup").alias("backup_plays")), "season", "left")
             .join(landed("schedule", F.count("*").alias("games")), "season", "left"))
    return found.select("season", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("plays", "backup_plays", "games")])
