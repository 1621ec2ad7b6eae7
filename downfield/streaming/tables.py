"""Idempotent table maintenance for micro-batch streams.

Spark's built-in Parquet sink only appends, so a keyed upsert is kept as
a changelog: each micro-batch writes its reduced rows to its own
``batch=<id>`` folder (replaying a batch after a failure overwrites the same
folder, so nothing is counted twice), and the current table is the latest row
per key across the newest snapshot and the batches after it, reduced with a
map-side-combined ``groupBy``. Every few batches the view is written as a new
snapshot, so reads never scan the whole history. Small aggregate tables are
instead rewritten as a new version per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators.current import latest_by_key
from downfield.session import output_dir


def stream_root(spark: SparkSession, name: str, source_dir: str, out_dir: str | None = None) -> str:
    """Folder of one maintained table, distinct per source so streams never mix inputs."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark, out_dir)}/streams/{name}/{tag}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's rows, one per key, and return their folder; a replayed batch replaces its own folder only.

    The first batch has nothing before it, so its rows are a snapshot.
    """
    path = f"{root}/changes/batch={batch_id:012d}" if batch_id else f"{root}/snapshots/upto={batch_id:012d}"
    df.write.mode("overwrite").parquet(path)
    return path


def _committed(spark: SparkSession, root: str, folder: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of committed sub-folders ``<prefix><number>`` under ``root/folder``, ascending."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        child = status.getPath()
        name = child.getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            out.append((int(name[len(prefix):]), child.toString()))
    return sorted(out)


def changed_folders(spark: SparkSession, root: str, through: int | None = None) -> list[str]:
    """The latest compacted snapshot and every committed batch after it.

    ``through`` limits the view to batches up to that id (used while compacting).
    """
    snapshots = [s for s in _committed(spark, root, "snapshots", "upto=") if through is None or s[0] <= through]
    start, paths = -1, []
    if snapshots:
        start = snapshots[-1][0]
        paths.append(snapshots[-1][1])
    paths += [p for n, p in _committed(spark, root, "changes", "batch=")
              if n > start and (through is None or n <= through)]
    return paths


def current_view(spark: SparkSession, root: str, schema: str, keys: Sequence[str], order: Sequence[str],
                 through: int | None = None) -> DataFrame:
    """The maintained table: the latest row per key across the snapshot and later batches."""
    paths = changed_folders(spark, root, through)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    return rows if len(paths) == 1 else latest_by_key(rows, keys, order)  # a single folder has one row per key


COMPACT_EVERY = 8


def maybe_compact(spark: SparkSession, root: str, schema: str, keys: Sequence[str], order: Sequence[str],
                  batch_id: int, every: int = COMPACT_EVERY) -> None:
    """Every ``every`` batches, fold the snapshot and the batches since into a new snapshot.

    The snapshot for a batch id is a pure function of committed batches up to
    it, so a replayed batch rewrites the same snapshot.
    """
    if (batch_id + 1) % every:
        return
    view = current_view(spark, root, schema, keys, order, through=batch_id)
    view.write.mode("overwrite").parquet(f"{root}/snapshots/upto={batch_id:012d}")


def latest_version(spark: SparkSession, root: str, before: int) -> str | None:
    """Path of the newest committed aggregate version older than batch ``before``."""
    older = [p for v, p in _committed(spark, root, "versions", "v=") if v < before]
    return older[-1] if older else None


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/versions/v={batch_id:012d}")


def empty_if_none(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream over everything available now, wait for it, and stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(str(err))


def nan_free(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.when(F.isnan(F.col(column)), F.lit(None).cast("double")).otherwise(F.col(column)))
