"""Readers and writers for the feed tables.

A data directory holds one Parquet dataset per table (``<dir>/<name>.parquet``,
a file or a folder). Reads always use the declared schema, so Catalyst can
prune columns and push filters into the Parquet scan from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from downfield.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plays")


def backup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backup_plays")


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games")


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams")


def markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")


def turnovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turnovers")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` with ``df``.

    Overwrite is a whole-job commit: a stopped run leaves the old output or a
    partial one, and rerunning the same job replaces it, so reruns are idempotent.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Replace the partitions ``values`` of the dataset at ``path``; all others keep their rows.

    ``df`` only has rows of these partitions. One that it has no row of becomes empty. Running
    again after a stop completes the replacement.
    """
    rows = Observation()
    counted = df.observe(rows, *[F.count_if(F.col(column) == v).alias(f"n{i}") for i, v in enumerate(values)], F.count(F.lit(1)).alias("n"))
    counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    for i, value in enumerate(values):
        if not rows.get[f"n{i}"] and path_exists(df.sparkSession, f"{path}/{column}={value}"):
            write_parquet(df.drop(column).limit(0), f"{path}/{column}={value}")


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a CSV table at ``path`` (header row, no index)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV table written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
