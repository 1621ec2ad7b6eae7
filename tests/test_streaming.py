"""Streams restart from their checkpoints without losing or double-counting rows."""

from __future__ import annotations

import os
import shutil
import tempfile

from downfield.streaming import jobs
from tests.conftest import assert_same_rows, data_dir


def test_restart_does_not_double_count(spark):
    out = tempfile.mkdtemp(prefix="stream-restart-")
    src = data_dir("sf0.01")
    first = jobs.stream_team_week_offense(spark, src, out_dir=out).toPandas()
    again = jobs.stream_team_week_offense(spark, src, out_dir=out)
    assert_same_rows(again, first)
    up1 = jobs.stream_play_upsert(spark, src, out_dir=out).toPandas()
    up2 = jobs.stream_play_upsert(spark, src, out_dir=out)
    assert_same_rows(up2, up1)


def test_new_file_is_merged_incrementally(spark):
    """A feed folder that gains a second file: the second run reads only the new file."""
    work = tempfile.mkdtemp(prefix="stream-feed-")
    feed = os.path.join(work, "plays.parquet")
    os.makedirs(feed)
    source = spark.read.parquet(os.path.join(data_dir("sf0.01"), "plays.parquet"))
    early = source.filter("week < 10")
    late = source.filter("week >= 10")
    early.coalesce(1).write.mode("overwrite").parquet(os.path.join(work, "part1"))
    late.coalesce(1).write.mode("overwrite").parquet(os.path.join(work, "part2"))
    first_file = [f for f in os.listdir(os.path.join(work, "part1")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(work, "part1", first_file), os.path.join(feed, "a.parquet"))
    out = os.path.join(work, "out")
    partial = jobs.stream_team_week_offense(spark, work, out_dir=out)
    assert partial.filter("week >= 10").count() == 0
    second_file = [f for f in os.listdir(os.path.join(work, "part2")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(work, "part2", second_file), os.path.join(feed, "b.parquet"))
    full = jobs.stream_team_week_offense(spark, work, out_dir=out)
    whole = jobs.stream_team_week_offense(spark, data_dir("sf0.01"), out_dir=os.path.join(work, "out2"))
    assert_same_rows(full, whole.toPandas(), tol=1e-9)


def test_many_batches_compact_into_snapshots(spark):
    """A feed of ten files streams as ten batches; snapshots fold them without changing the table."""
    from downfield.plans import sql as reference_sql
    from downfield.streaming import tables as st
    from tests.conftest import duck_for

    work = tempfile.mkdtemp(prefix="stream-many-")
    source = spark.read.parquet(os.path.join(data_dir("sf0.01"), "plays.parquet"))
    source.repartition(10, "play_uid").write.mode("overwrite").parquet(os.path.join(work, "plays.parquet"))
    out = os.path.join(work, "out")
    got = jobs.stream_play_upsert(spark, work, out_dir=out)
    root = st.stream_root(spark, "play_upsert", work, out)
    assert os.path.isdir(os.path.join(root.replace("file:", ""), "snapshots"))
    want = duck_for(data_dir("sf0.01")).execute(reference_sql.load("stream_play_upsert")).df()
    assert_same_rows(got, want)


def test_waiting_files_are_merged_at_once(spark):
    """Six waiting files cost one pass over the table; files that come later, with corrections, are merged into it."""
    from downfield.streaming import tables as st

    work = tempfile.mkdtemp(prefix="stream-waiting-")
    feed, out = os.path.join(work, "plays.parquet"), os.path.join(work, "out")
    source = spark.read.parquet(os.path.join(data_dir("sf0.01"), "plays.parquet"))
    source.where("week < 10").repartition(6).write.parquet(feed)
    jobs.stream_team_week_offense(spark, work, out_dir=out)
    root = st.stream_root(spark, "team_week_offense", work, out).replace("file:", "")
    assert len(os.listdir(os.path.join(root, "versions"))) == 1
    for part in range(2):  # corrections of plays already counted come with the second file
        source.where(f"week >= 10 and play_uid % 2 = {part} or week < 10 and {part} = 1").coalesce(1).write.mode("append").parquet(feed)
        merged = jobs.stream_team_week_offense(spark, work, out_dir=out)
    whole = jobs.stream_team_week_offense(spark, data_dir("sf0.01"), out_dir=os.path.join(work, "out2"))
    assert_same_rows(merged, whole.toPandas(), tol=1e-9)
    assert len(os.listdir(os.path.join(root, "versions"))) == 3
