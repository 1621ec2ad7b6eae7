"""Session settings the jobs rely on.

Jobs never pick machine-local folders themselves. Outputs go under the folder
named by ``downfield.output.dir`` (falling back to the session's warehouse
directory), and lineage is cut with reliable checkpoints in the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "downfield.output.dir"


def local_session(app: str = "downfield", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only read ``spark.checkpoint.dir`` and the output folder from it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` of the session if set,
    else ``_checkpoints`` under the output root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # Unset: use a folder under the output root, which lives on the same shared
        # storage as every table the jobs write.
        configured = f"{output_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor then recomputes from the checkpoint, not from the raw feeds.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_checkpoint(df: DataFrame) -> DataFrame:
    """``reliable_checkpoint`` with the rows dealt to all cores: few bytes may still mean much work for each row."""
    return reliable_checkpoint(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Root folder for written tables: the argument, the session setting, or the warehouse."""
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/downfield"
