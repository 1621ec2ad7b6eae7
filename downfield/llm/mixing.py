"""Mixing sources to target weights by pivotal dependent rounding.

Each document of a source should appear target / size times: a whole number of copies plus
a fraction. Fractions are rounded in pairs: words move at random from one document to the
other, never changing their sum, until one of the two fractions is whole. The expected
number of copies of every document stays exact, and the words taken from a source miss its
target by less than its largest document. Documents are dealt to buckets by a seeded hash;
each bucket leaves at most one fraction per source, and those are combined level by level
in a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType
from pyspark.sql.window import Window

from downfield.llm.batches import free_name, name
from downfield.session import reliable_checkpoint

BUCKET_ROWS = 2_000
FAN_IN = 1_000
BROADCAST_SOURCES = 100_000
RESULTS = {"mixed", "source_size", "target", "copies", "kept_source", "kept_bucket", "kept_copies"}
WHOLE = 1e-9


def source_targets(sizes: DataFrame, source_col: str, weights: Sequence[float] = (1, 2, 3),
                   most: float = 3.0) -> DataFrame:
    """Per source its ``source_size`` and ``target`` words.

    ``sizes`` has ``source_col`` and ``source_size``, one row per source; its other columns stay. Sources in code-point
    order, null last, take the weights in turn and share all words by them. A target stops at
    ``most`` times the source's size; what it can't take is shared again among the others.

    A source stops as soon as the common level (words per unit of weight) reaches
    most * size / weight. Leaving out the first sources in that order raises the level while
    they are the ones that stop, so the largest level that its own source can take is the one.
    """
    order = Window.orderBy(F.col(source_col).isNull(), F.col(source_col))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    stop = F.col("cap") / F.col("weight")
    fill = Window.orderBy(stop, "place")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("place", F.row_number().over(order)).withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= stop, F.col("level"))).over(everything))
            .select(*sizes.columns,
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def round_in_pairs(sizes: np.ndarray, parts: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Round the fractions ``parts`` of documents of one source; at most one stays a fraction.

    Two fractions p and q of documents with a and b words trade words: p grows by x / a while
    q shrinks by x / b, or the other way round, x being the most that keeps both within 0..1.
    The odds make both moves cancel on average. Returns the new fractions and the place of
    the one left, or -1.
    """
    parts = parts.copy()
    held = -1
    for k in range(len(parts)):
        if not WHOLE < parts[k] < 1 - WHOLE:
            parts[k] = round(parts[k])
            continue
        if held < 0:
            held = k
            continue
        a, b, p, q = sizes[held], sizes[k], parts[held], parts[k]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        move = up if draws[k] * (up + down) < down else -down
        p, q = p + move / a, q - move / b
        open_p, open_q = WHOLE < p < 1 - WHOLE, WHOLE < q < 1 - WHOLE
        parts[held], parts[k] = p if open_p else round(p), q if open_q else round(q)
        held = held if open_p else k if open_q else -1
    return parts, held


def _round_groups(rows: DataFrame, by: list[str], size: str, order: str, copies: str, still: str) -> DataFrame:
    """Round ``copies`` within each group, in hash order; ``still`` marks the fraction a group keeps."""
    fields = [f for f in rows.schema.fields if f.name != still]
    schema = StructType([*fields, StructField(still, BooleanType())])

    def run(table: pa.Table) -> pa.Table:
        ranks = np.lexsort((table[size].to_numpy(), table[order].to_numpy()))
        table = table.take(pa.array(ranks))
        wanted = table[copies].to_numpy()
        whole = np.floor(wanted)
        draws = (table[order].to_numpy().view(np.uint64) >> np.uint64(11)) / float(1 << 53)
        parts, held = round_in_pairs(table[size].to_numpy().astype(float), wanted - whole, draws)
        opened = np.zeros(len(parts), dtype=bool)
        if held >= 0:
            opened[held] = True
        columns = {f.name: table[f.name] for f in fields} | {copies: pa.array(whole + parts), still: pa.array(opened)}
        return pa.table(columns)

    return rows.groupBy(*[name(c) for c in by]).applyInArrow(run, schema)


def mix_sources(docs: DataFrame, size_col: str, source_col: str = "source", id_col: str = "doc_id",
                weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 7,
                bucket_rows: int = BUCKET_ROWS, fan_in: int = FAN_IN) -> DataFrame:
    """Every row of ``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix repeats it.

    Copies of a document never exceed ``most``, rounded up to a whole number. Null and zero
    sizes get no copies. Documents are taken in the order of a seeded hash of id and size, so
    reruns give the same mix whatever the partitioning; rows that repeat id and size are
    interchangeable. Input columns named like a result column give way to it.
    """
    docs = docs.select(*[name(c) for c in docs.columns if c.lower() not in RESULTS])
    size, order, bucket, group, still = (free_name(docs, c) for c in ("words", "order", "bucket", "group", "open"))
    docs = docs.withColumn(size, F.coalesce(name(size_col).cast("long"), F.lit(0)))
    sums = reliable_checkpoint(docs.groupBy(name(source_col).alias("mixed")).agg(
        F.sum(size).alias("source_size"), F.count("*").alias("n")))
    targets = (source_targets(sums, "mixed", weights, most)
               .select("mixed", "source_size", "target", F.ceil(F.col("n") / bucket_rows).alias(group)))
    if sums.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rows = (docs.join(targets, name(source_col).eqNullSafe(F.col("mixed")))
            .withColumn(order, F.xxhash64(F.lit(seed), name(id_col), name(size)))
            .withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed + 1), name(order)), name(group)))
            .withColumn("copies", F.when(name(size) > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
            .drop(group))

    # The reduction tree sees only the fraction that each bucket keeps.
    slim = rows.select("mixed", *[name(c) for c in (size, order, bucket)], "copies")
    left = reliable_checkpoint(_round_groups(slim, ["mixed", bucket], size, order, "copies", still)
                               .where(name(still)).withColumn(group, name(bucket)))
    settled = []
    while (left.agg(F.max(name(group))).first()[0] or 0) > 0:
        parents = left.withColumn(group, F.floor(name(group) / F.lit(fan_in)))
        level = reliable_checkpoint(_round_groups(parents, ["mixed", group], size, order, "copies", still))
        settled.append(level.where(~name(still)))
        left = level.where(name(still))
    draw = F.pmod(F.xxhash64(F.lit(seed + 2), name(order)), F.lit(1 << 20)) / float(1 << 20)
    part = F.col("copies") - F.floor("copies")
    decided = left.withColumn("copies", F.floor("copies") + F.when(draw < part, 1.0).otherwise(0.0))
    for level in settled:
        decided = decided.unionByName(level)
    decided = decided.select(F.col("mixed").alias("kept_source"), name(bucket).alias("kept_bucket"),
                             F.col("copies").alias("kept_copies"))

    rounded = _round_groups(rows, ["mixed", bucket], size, order, "copies", still)
    match = (name(still) & F.col("mixed").eqNullSafe(F.col("kept_source")) & (name(bucket) == F.col("kept_bucket")))
    return (rounded.join(decided, match, "left")
            .withColumn("copies", F.coalesce("kept_copies", "copies").cast("long"))
            .select(*[name(c) for c in docs.columns if c != size], "source_size", "target", "copies"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`mix_sources` as often as ``copies`` says, numbered by ``copy`` from 1."""
    kept = [name(c) for c in mixed.columns if c.lower() not in {"copies", "copy"}]
    return mixed.where("copies > 0").select(*kept, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))


def count_words(text_col: str = "text"):
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(name(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_mix(spark, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", count_words().alias("size"))
    return mix_sources(reliable_checkpoint(docs), "size").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
