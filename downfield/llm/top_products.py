"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are sorted by length and cut into buckets. A first look at the longest bucket gives
every query a score that its answers must at least reach. For each other bucket that score
becomes a cosine threshold: above 1 the bucket is skipped; near 1 the query's strongest
coordinates bound those of any answer, which rules out most vectors; otherwise only vectors
too short to reach the score are ruled out. What remains is verified by its exact product.
Queries meet vectors in packed blocks, so memory does not depend on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from downfield.llm.batches import name
from downfield.session import reliable_checkpoint

BUCKET = 4096
QUERY_BLOCK = 1024
COORDINATES = 3
STEEP = 0.8  # cosine threshold from which coordinates rule out more than lengths do
SLACK = 1e-9  # for rounding in the bounds; products themselves are exact
BLOCK = "n int, longest double, ids binary, vectors binary"


def _pack(vectors: DataFrame, total: int, rows: int, prefix: str) -> DataFrame:
    """Blocks of up to ``rows`` vectors, longest first, of columns id, length and v.

    Every block meets every query block, so ``total`` vectors get no more partitions than they fill blocks.
    """

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows).sort_by([("length", "descending")])
                lists = part.column("v")
                sizes = np.diff(lists.offsets.to_numpy())
                packed = np.zeros((part.num_rows, max(1, sizes.max(initial=0))))
                packed[np.arange(packed.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.num_rows], pa.int32()), pa.array([part.column("length").to_numpy().max()]),
                     pa.array([part.column("id").to_numpy().tobytes()]), pa.array([packed.tobytes()])],
                    names=["n", "longest", "ids", "vectors"])

    ordered = vectors.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    packed = ordered.select("id", "length", "v").coalesce(max(1, -(-total // rows))).mapInArrow(run, BLOCK)
    return packed.select(*[F.col(c).alias(prefix + c) for c in packed.columns])


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, dtype=np.int64)
    return found, np.frombuffer(vectors, dtype=np.float64).reshape(len(found), -1)


def reach(least: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many of the vectors, given longest first, are long enough for each query's product to reach ``least``."""
    needed = np.divide(least, sizes, out=np.full(len(least), -np.inf), where=(least > 0) & (sizes > 0))
    return np.searchsorted(-lengths, -needed * (1 - SLACK), side="right")


def aligned(query: np.ndarray, least: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of the vectors whose strongest coordinates allow a product of ``least`` (above 0) with the query."""
    size = np.sqrt(query @ query)
    unit = query / size
    places = np.arange(len(vectors))
    cosine = np.minimum(1.0, least / (size * lengths))
    for axis in np.argsort(-np.abs(unit))[:COORDINATES]:
        # cos(a + b) bounds: an answer's coordinate lies within the angle of the threshold around the query's.
        own = vectors[places, axis] / lengths[places]
        middle, spread = unit[axis] * cosine[places], np.sqrt((1 - unit[axis] ** 2) * (1 - cosine[places] ** 2))
        low = np.where(cosine[places] > -unit[axis], middle - spread, -1.0)
        high = np.where(cosine[places] > unit[axis], middle + spread, 1.0)
        places = places[(own >= low - SLACK) & (own <= high + SLACK)]
    return places


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and values of the k highest scores, ties to smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    places = places[np.lexsort((ids[places], -scores[places]))[:k]]
    return ids[places], scores[places]


def _pairs(row: dict, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query of a block that has any, its place and the ids and scores of its best vectors in the other block.

    Only scores that reach the query's ``least`` count. Queries pruned by length are verified
    together in one matrix product: a block's queries are of similar length, so they need
    nearly the same vectors.
    """
    query_ids, queries = _unpack(row["q_ids"], row["q_vectors"])
    ids, vectors = _unpack(row["ids"], row["vectors"])
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    lengths, sizes = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    least = np.frombuffer(row["least"]) if row["least"] else np.full(len(queries), -np.inf)
    enough = reach(least, sizes, lengths)
    steep = (enough > 0) & (least > 0) & (least >= STEEP * sizes * lengths[0])
    flat = np.flatnonzero((enough > 0) & ~steep)
    products = queries[flat] @ vectors[:enough[flat].max(initial=0)].T
    for at, scores in zip(flat, products):
        places = np.flatnonzero((scores >= least[at]) & (ids[:len(scores)] != query_ids[at]))
        yield at, *best(scores[places], ids[places], k)
    for at in np.flatnonzero(steep):
        places = aligned(queries[at], least[at], vectors[:enough[at]], lengths[:enough[at]])
        scores = vectors[places] @ queries[at]
        fit = (scores >= least[at]) & (ids[places] != query_ids[at])
        yield at, *best(scores[fit], ids[places[fit]], k)


def _first_scores(k: int):
    """Adds to each query block the k-th best score of each query in one vector block (no bound if it has fewer)."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                least = np.full(len(row["q_ids"]) // 8, -np.inf)
                for at, _, scores in _pairs(row, k):
                    if len(scores) == k:
                        least[at] = scores[-1]
                yield pa.RecordBatch.from_pylist([{"q_ids": row["q_ids"], "q_vectors": row["q_vectors"], "least": least.tobytes()}])

    return run


def _search(k: int):
    """The best pairs of each query block with each vector block."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                query_ids = np.frombuffer(row["q_ids"], dtype=np.int64)
                found = [(np.full(len(ids), query_ids[at]), ids, scores.astype(np.int64)) for at, ids, scores in _pairs(row, k)]
                if not found:
                    continue
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 names=["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's k highest inner products with the rows of ``vectors`` other than its own id.

    Vectors hold whole numbers; products are exact below 2**53. Vectors that are null or hold
    null, NaN or infinite values take no part; a shorter vector counts as padded by zeros; an id
    that is repeated counts once, by its largest vector; null ids take no part. Returns
    query_id, rank (from 1), vec_id and score, ties by smaller vec_id. Extra columns are ignored.
    """

    def clean(df):
        value = name(vector_col).cast("array<double>")
        whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = df.where(name(id_col).isNotNull() & value.isNotNull() & whole).groupBy(name(id_col).cast("long").alias("id"))
        return rows.agg(F.max(value).alias("v")).withColumn(
            "length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))

    blocks = reliable_checkpoint(_pack(clean(vectors), vectors.count(), BUCKET, ""))
    asked = _pack(clean(queries), queries.count(), QUERY_BLOCK, "q_")
    longest = blocks.orderBy(F.desc("longest"), F.desc("n")).limit(1)
    asked = reliable_checkpoint(
        asked.crossJoin(longest).select("q_ids", "q_vectors", "ids", "vectors", F.lit(None).cast("binary").alias("least"))
        .mapInArrow(_first_scores(k), "q_ids binary, q_vectors binary, least binary"))
    found = (asked.crossJoin(blocks).select("q_ids", "q_vectors", "ids", "vectors", "least")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The five highest products of every fiftieth vector with all others, components in steps of 1/256."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(
            ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * 256).cast("double"))).alias("embedding"))
    return top_products(rows, rows.where(F.col("vec_id") % 50 == 0))
