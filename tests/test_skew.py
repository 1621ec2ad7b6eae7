"""Hot keys: one play id with a third of all rows, one stratum with most games."""

from __future__ import annotations

import datetime as dt
import math

from downfield.operators import current


def test_latest_version_with_a_hot_play(spark):
    """Invented deliveries: play 7 arrives 3000 times with distinct times, others a few times."""
    base = dt.datetime(2024, 9, 1)
    rows = [(7, base + dt.timedelta(seconds=i), float(i)) for i in range(3000)]
    rows += [(k, base + dt.timedelta(seconds=j), float(100 * k + j)) for k in range(1, 2001) if k != 7
             for j in range(3)]
    df = spark.createDataFrame(rows, "play_uid long, ingested_at timestamp_ntz, epa double").repartition(16)
    got = {r["play_uid"]: r["epa"] for r in current.current_plays(df, ["epa"]).collect()}
    assert got[7] == 2999.0
    assert got[3] == 302.0 and len(got) == 2000
