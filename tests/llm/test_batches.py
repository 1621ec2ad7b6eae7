"""Values sent to the tasks, and texts handed over in pieces."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from downfield.llm.batches import PIECE, Shared, pieces


def test_shared_arrays_are_not_copied(spark):
    value = {"weights": np.arange(5_000_000.0), "terms": pa.array([b"one", b"two"])}
    tracemalloc.start()
    shared = Shared(spark, value)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < value["weights"].nbytes / 4

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([shared.value["weights"].sum()]), pa.array([len(shared.value["terms"])])], names=["total", "terms"])

    assert spark.range(1, numPartitions=1).mapInArrow(run, "total double, terms long").collect() == [(value["weights"].sum(), 2)]


def test_pieces_hold_every_row_once():
    batches = [pa.RecordBatch.from_arrays([pa.array(range(n), pa.int64())], names=["n"]) for n in (0, 2 * PIECE + 1, 5)]
    found = list(pieces(batches))
    assert max(p.num_rows for p in found) == PIECE
    assert [x for p in found for x in p.column(0).to_pylist()] == [*range(2 * PIECE + 1), *range(5)]
