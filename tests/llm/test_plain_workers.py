"""Operators run on workers that have no copy of the library."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from tests.conftest import data_dir

SCRIPT = """
import sys
sys.path.insert(0, {root!r})  # the driver only
import corpus_pipeline
from downfield.llm import chat, quality, toxicity
from downfield.session import local_session

def missing(batches):
    import importlib.util
    for batch in batches:
        yield batch
    assert importlib.util.find_spec("downfield") is None

spark = local_session(cores="4", shuffle_partitions=4, checkpoint_dir="checkpoints")
spark.conf.set("downfield.output.dir", "out")
data = {data!r}
assert spark.range(10).mapInArrow(missing, "id long").count() == 10
turns = spark.read.parquet(data + "/conversations.parquet")
assert chat.conversation_digests(turns, chat.load_template()).count()
assert quality.quality_scores(spark, data).where("score is not null").count()
assert toxicity.toxicity_scores(spark, data).where("score is not null").count()
assert corpus_pipeline.run(spark, data).count()
"""


def test_workers_without_the_library(tmp_path):
    root = str(Path(__file__).parents[2])
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = SCRIPT.format(root=root, data=data_dir("sf0.001"))
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
