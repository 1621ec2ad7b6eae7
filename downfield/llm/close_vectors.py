"""Near-duplicate embeddings: an exact similarity join by the pigeonhole principle.

Unit vectors with cosine c have squared distance 2 - 2c. Rotating all of them alike spreads that
distance over all coordinates, which are split into blocks of 8. If the distance of two vectors is
within the limit, then in at least one block it is within that block's share. Each block is joined
on its own: a grid whose cells are as wide as the block's share allows brings vectors only together
with those of neighbouring cells, and cosines are computed for the vectors that are close in the
block. A pair that is close in several blocks counts in the first of them.

Equal vectors are joined once, with the number of their rows. A task compares two parts of bounded
size and returns sums by vector and a tree of the vectors that are linked, never the pairs.
"""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.batches import name
from downfield.llm.near_duplicates import connected
from downfield.session import reliable_checkpoint

SIMILAR = 0.93
BLOCK = 8  # coordinates
PART = 16_384  # vectors that one side of a comparison holds at most, about
ROWS, COLUMNS = 256, 2_048  # vectors compared at a time within a task
SLACK = 1e-9


def rotated(vectors: np.ndarray, seed: int = 3) -> np.ndarray:
    """Unit vectors after a fixed random rotation, with zeros up to a power of two of at least one block.

    Only sums and differences in a fixed order are used, so a vector gives the same bits in every task.
    """
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    width = max(BLOCK, 1 << (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    out *= np.random.default_rng(seed).choice([-1.0, 1.0], width)
    step = 1
    while step < width:
        pairs = out.reshape(len(out), width // (2 * step), 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
        step *= 2
    return out / np.sqrt(width)


def _nodes(rows: DataFrame, reach: float) -> DataFrame:
    """``doc``, ``node``, ``family``, ``unit`` and ``cells`` of each row (doc, label, vector).

    ``node`` identifies a label with a vector, ``family`` a label with a length: only vectors of
    one family are compared. Rows that link with nothing have null in all but ``doc``.
    """

    def run(batches):
        for batch in batches:
            out = [[None] * batch.num_rows for _ in range(4)]
            groups: dict[int, list] = {}
            for i, (label, vector) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                if label is not None and vector and None not in vector:
                    groups.setdefault(len(vector), []).append((i, label, vector))
            for size, found in groups.items():
                vectors = np.array([v for _, _, v in found], float)
                good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
                units = rotated(vectors[good])
                share = np.sqrt(reach * BLOCK / units.shape[1]) * (1 + SLACK)
                cells = np.floor(np.clip(units / share, -1e9, 1e9)).astype(np.int32) if share else np.zeros(units.shape, np.int32)
                for j, k in enumerate(np.flatnonzero(good)):
                    i, label, _ = found[k]
                    family = f"{size}:{label}".encode()
                    out[0][i] = hashlib.md5(family + b"\0" + vectors[k].tobytes()).digest()
                    out[1][i], out[2][i], out[3][i] = family, units[j].tobytes(), cells[j]
            types = [pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(out, types))], names=["doc", "node", "family", "unit", "cells"])

    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, node binary, family binary, unit binary, cells array<int>")


def _joined(classes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Class (smallest member) of each vector after joining the classes of all pairs a, b."""
    while True:
        low, high = np.minimum(classes[a], classes[b]), np.maximum(classes[a], classes[b])
        apart = low != high
        if not apart.any():
            return classes
        a, b, up = a[apart], b[apart], np.arange(len(classes))
        np.minimum.at(up, high[apart], low[apart])
        while (up[up] != up).any():
            up = up[up]
        classes = up[classes]


def _close(units: np.ndarray, a: np.ndarray, b: np.ndarray, block: int, share: float) -> np.ndarray:
    """Whether pairs are within the share of a block. The same bits in every task."""
    total = np.zeros(len(a))
    for k in range(block * BLOCK, (block + 1) * BLOCK):
        total += (units[a, k] - units[b, k]) ** 2
    return total <= share


def links(units: np.ndarray, copies: np.ndarray, right: np.ndarray, blocks: list[int], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked rows of each vector (rows of equal vectors together), and its class, found through ``blocks``.

    If some vectors are on the ``right``, only pairs of a left and a right one count.
    """
    share = (2 - 2 * threshold) * BLOCK / units.shape[1] * (1 + SLACK) + SLACK ** 2
    counts, classes = np.zeros(len(units), np.int64), np.arange(len(units))
    lefts, rights = np.flatnonzero(~right), np.flatnonzero(right)
    within = not len(rights)
    rights = lefts if within else rights
    for block in blocks:
        part = units[:, block * BLOCK:(block + 1) * BLOCK]
        norms = (part * part).sum(axis=1)
        for i in range(0, len(lefts), ROWS):
            rows = lefts[i:i + ROWS]
            for j in range(i // COLUMNS * COLUMNS if within else 0, len(rights), COLUMNS):
                columns = rights[j:j + COLUMNS]
                near = norms[rows][:, None] + norms[columns] - 2 * part[rows] @ part[columns].T <= share + SLACK
                if within:
                    near &= rows[:, None] < columns
                some, others = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                if not len(some):
                    continue
                cosines = units[rows[some]] @ units[columns[others]].T
                x, y = np.nonzero(near[np.ix_(some, others)] & (cosines >= threshold - SLACK))
                a, b, cosine = rows[some[x]], columns[others[y]], cosines[x, y]
                unsure = np.flatnonzero(cosine < threshold + SLACK)  # rounding may depend on the other vectors
                cosine[unsure] = (units[a[unsure]] * units[b[unsure]]).sum(axis=1)
                linked = (cosine >= threshold) & _close(units, a, b, block, share)
                a, b = a[linked], b[linked]
                for earlier in range(block):
                    new = ~_close(units, a, b, earlier, share)
                    a, b = a[new], b[new]
                np.add.at(counts, a, copies[b])
                np.add.at(counts, b, copies[a])
                classes = _joined(classes, a, b)
    return counts, classes


def _neighbour_cells(cells: DataFrame) -> DataFrame:
    """Every cell (family, block, cell) with itself and those of its neighbours (``other``) that come after it."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                cell = batch.column(2)[row].as_py()
                around = [list(o) for o in product(*[(c - 1, c, c + 1) for c in cell]) if list(o) >= cell]
                one = batch.slice(row, 1).take(pa.array([0] * len(around)))
                yield pa.RecordBatch.from_arrays([*one.columns, pa.array(around, pa.list_(pa.int32()))], names=["family", "block", "cell", "parts", "other"])

    return cells.select("family", "block", "cell", "parts").mapInArrow(run, "family binary, block int, cell array<int>, parts long, other array<int>")


def _compared(nodes: DataFrame, threshold: float) -> DataFrame:
    """(a, b, n): partial numbers n of rows linked with vector a, and a vector b of the same component."""
    # A family that fits into one part needs no grid; each further cut coordinate has some four cells with many vectors.
    cuts = F.least(F.lit(BLOCK), F.greatest(F.lit(0), F.ceil(F.log(F.count("*") / PART) / F.log(F.lit(4.0))))).cast("int")
    families = nodes.groupBy("family").agg(cuts.alias("cuts"))
    blocks = F.when(F.col("cuts") == 0, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), (F.size("cells") / BLOCK).cast("int") - 1))
    placed = nodes.join(families, "family").select("family", "node", "unit", "copies", "cells", "cuts", F.explode(blocks).alias("block"))
    placed = placed.withColumn("cell", F.when(F.col("cuts") == 0, F.slice("cells", 1, 0)).otherwise(F.slice("cells", F.col("block") * BLOCK + 1, F.col("cuts"))))
    cells = reliable_checkpoint(placed.groupBy("family", "block", "cell").agg(F.ceil(F.count("*") / PART).alias("parts")))

    theirs = cells.select("family", "block", F.col("cell").alias("other"), F.col("parts").alias("other_parts"))
    pairs = _neighbour_cells(cells).join(theirs, ["family", "block", "other"])
    numbers = [F.sequence(F.lit(0).cast("long"), F.col(c) - 1) for c in ("parts", "other_parts")]
    pairs = pairs.withColumn("part", F.explode(numbers[0])).withColumn("other_part", F.explode(numbers[1])).where("cell != other or part <= other_part")
    sides = F.array_distinct(F.array(F.struct("cell", "part"), F.struct(F.col("other").alias("cell"), F.col("other_part").alias("part"))))
    pair = F.struct("family", "block", "cell", "part", "other", "other_part").alias("pair")
    sent = pairs.select("family", "block", pair, F.posexplode(sides).alias("side", "own")).select("family", "block", "pair", "side", "own.*")

    parts = placed.join(cells, ["family", "block", "cell"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    grouped = parts.join(sent, ["family", "block", "cell", "part"]).select("pair", "block", "side", "node", "unit", "copies")

    def compare(table: pa.Table) -> pa.Table:
        units = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(table.num_rows, -1)
        block = table["block"][0].as_py()
        counts, classes = links(units, table["copies"].to_numpy(), table["side"].to_numpy() == 1,
                                list(range(units.shape[1] // BLOCK)) if block < 0 else [block], threshold)
        found = np.flatnonzero(counts)
        return pa.table({"a": table["node"].take(found), "b": table["node"].take(classes[found]), "n": counts[found]})

    return grouped.groupBy("pair").applyInArrow(compare, "a binary, b binary, n long")


def vector_components(vectors: DataFrame, threshold: float = SIMILAR, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows of the same label whose cosine is at least ``threshold``
    (above 0, below 1), ``component_id`` is the smallest id reachable over such links, and ``kept``
    marks the row that has it. Only vectors of equal length are compared.

    Rows link with nothing if their label or vector is null, or the vector is empty, zero or has a
    null or non-finite component. Repeated rows count each time; a null id is never the
    smallest unless it is alone. Extra columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must be above 0 and below 1")
    rows = vectors.select(name(id_col).alias("doc"), name(label_col).cast("string").alias("label"), name(vector_col).cast("array<double>").alias("vector"))
    signed = reliable_checkpoint(_nodes(rows, 2 - 2 * threshold))
    nodes = reliable_checkpoint(signed.where("node is not null").groupBy("node").agg(
        F.first("family").alias("family"), F.first("unit").alias("unit"), F.first("cells").alias("cells"), F.count("*").alias("copies"), F.min("doc").alias("first_id")))
    found = reliable_checkpoint(_compared(nodes, threshold))
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = connected(found.select("a", "b").where("a != b").distinct())

    classed = nodes.select("node", "copies", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = classed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_node = classed.join(smallest, "root").join(linked, "node", "left").select("node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = signed.select("doc", "node").join(by_node, "node", "left")
    component: Column = F.when(F.col("node").isNull(), F.col("doc")).otherwise(F.col("component_id"))
    return joined.select(F.col("doc").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         component.eqNullSafe(F.col("doc")).alias("kept"))


def embedding_components(spark, data_dir: str) -> DataFrame:
    """Near-duplicates among the table ``embeddings``."""
    return vector_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
