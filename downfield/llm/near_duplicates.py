"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

A document is a weighted set of runs of five words: how often a run occurs times how rare its
words are. Each of 64 samples (improved consistent weighted sampling) picks the same element
from two such sets with the probability of their weighted Jaccard similarity. Samples are
grouped into bands, and only a weighted Jaccard similarity of at least the threshold links
documents that agree on a band. They are first compared with the most central document of a
band, which joins most classes; then every two documents of a band that are still in different
classes are compared. Linked documents form classes. Exact copies collapse before any of this,
so a text counts once however often it occurs.
"""

from __future__ import annotations

import hashlib
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField

from downfield.llm.batches import annotate, free_name, name, pieces, words
from downfield.session import reliable_checkpoint

SHINGLE = 5
SIMILAR = 0.8
SAMPLES, BANDS = 64, 16  # of two texts with similarity 0.8, one pair in 5,000 shares no band
WORD_BINS = 1 << 16
DRAWS = 1 << 14
CHUNK = 4_096
BROADCAST_ROWS = 500_000
BLOCK_TEXTS, BLOCK_BYTES = 256, 1 << 20  # about as many texts of a band are compared in one piece

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of words over all texts, in a fixed number of hashed bins.

    A bin counts the documents of all its words. Rare words share bins evenly at any corpus
    size, so the few frequent words keep their distance from them.
    """

    def run(batches):
        counts, total = np.zeros(WORD_BINS, np.int64), 0
        for batch in pieces(batches):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                found = set(words(text))
                bins = np.fromiter(map(crc32, found), np.int64, len(found)) % WORD_BINS
                counts[np.unique(bins)] += 1
                total += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], total))], names=["bin", "n"])

    found = {r.bin: r.n for r in texts.mapInArrow(run, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect()}
    total = found.pop(-1, 0)
    counts = np.zeros(WORD_BINS)
    counts[list(found)] = list(found.values())
    return np.log((1 + total) / (1 + counts)) + 1


def weighted_shingles(text: bytes | None, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a text's five-word runs and their TF-IDF weights; a shorter text is one run."""
    found = words(text)
    hashes = np.fromiter(map(crc32, found), np.uint64, len(found))
    if not len(hashes):
        return hashes, np.empty(0)
    rare = np.cumsum(np.append(0.0, rarity[(hashes % np.uint64(WORD_BINS)).astype(np.int64)]))
    size = min(SHINGLE, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * _STEP + hashes[k:len(hashes) - size + 1 + k]
    weight = (rare[size:] - rare[:-size]) / size
    keys, first, counts = np.unique(_mixed(runs), return_index=True, return_counts=True)
    return keys, counts * weight[first]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: summed smaller weights over summed larger weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum()
    return float(common / (a[1].sum() + b[1].sum() - common))


class WeightedSampler:
    """Draws the samples of weighted sets. Elements share a table of random draws by hash."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.r = rng.gamma(2.0, size=(DRAWS, SAMPLES)).astype(np.float32)
        self.log_c = np.log(rng.gamma(2.0, size=(DRAWS, SAMPLES))).astype(np.float32)
        self.beta = rng.random((DRAWS, SAMPLES), dtype=np.float32)
        self.inverse = 1 / self.r
        self.columns = np.arange(SAMPLES)

    def bands(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One hash per band from the samples, each an element and its quantised weight."""
        least, sample = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
        logs = np.log(weights).astype(np.float32)[:, None]
        for at in range(0, len(keys), CHUNK):
            part = keys[at:at + CHUNK]
            draw = (part & np.uint64(DRAWS - 1)).astype(np.int64)
            beta = self.beta[draw]
            step = np.floor(logs[at:at + CHUNK] * self.inverse[draw] + beta)
            cost = self.log_c[draw] - self.r[draw] * (step - beta + 1)
            best = cost.argmin(axis=0)
            value, level = cost[best, self.columns], step[best, self.columns]
            better = value < least
            least[better] = value[better]
            sample[better] = (part[best] * _STEP + level.astype(np.int64).astype(np.uint64))[better]
        rows = _mixed(sample).reshape(BANDS, -1)
        out = np.arange(BANDS, dtype=np.uint64)
        for k in range(rows.shape[1]):
            out = out * _STEP + rows[:, k]
        return _mixed(out).view(np.int64)


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _texts(wanted: DataFrame, first_ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Text of every wanted node, as (node, text)."""
    needed = reliable_checkpoint(wanted.distinct().join(first_ids, "node"))
    texts = docs.join(_small(needed, needed.count()), F.col("doc").eqNullSafe(F.col("first_id")) & (F.unhex(F.md5("text")) == F.col("node")))
    return reliable_checkpoint(texts.select("node", "text"))


def _verified(pairs: DataFrame, first_ids: DataFrame, docs: DataFrame, rarity, threshold: float) -> DataFrame:
    """The pairs of texts (a, b) whose weighted Jaccard similarity reaches the threshold."""
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("node")), first_ids, docs)

    def run(batches):
        known, shingles = None, None
        for batch in pieces(batches):
            keep = []
            for a, b, key in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(1).to_pylist()):
                if key != known:
                    known, shingles = key, weighted_shingles(b, rarity.value)
                keep.append(similarity(weighted_shingles(a, rarity.value), shingles) >= threshold)
            yield batch.filter(pa.array(keep, pa.bool_())).select([0, 1])

    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").cast("binary").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").cast("binary").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary").distinct()


def joining_pairs(texts: list[dict], band: int, rarity: np.ndarray, threshold: float):
    """Yields pairs of nodes that reach the threshold, until they join all classes that such pairs connect.

    ``texts`` have node, root (their class so far), bands, weight, text and ``right``. If some are on
    the right, only pairs of a left and a right text count. Pairs that share a band before
    number ``band`` are left to that one.
    """
    right, weight = np.array([t["right"] for t in texts]), np.array([t["weight"] for t in texts])
    earlier = np.array([t["bands"] for t in texts])[:, :band]
    numbers: dict[bytes, int] = {}
    classes = np.array([numbers.setdefault(t["root"], len(numbers)) for t in texts])
    across, least, sets = right.any(), threshold * (1 - 1e-9), None
    for i in np.flatnonzero(~right):
        others = (right if across else np.arange(len(texts)) > i) & (classes != classes[i])
        others &= np.minimum(weight, weight[i]) >= least * np.maximum(weight, weight[i])
        near = np.flatnonzero(others)
        near = near[~(earlier[near] == earlier[i]).any(axis=1)]
        if not len(near):
            continue
        if sets is None:
            sets = [weighted_shingles(t["text"], rarity) for t in texts]
            known, places = np.unique(np.concatenate([keys for keys, _ in sets]), return_inverse=True)
            places = np.split(places, np.cumsum([len(keys) for keys, _ in sets])[:-1])
            own = np.zeros(len(known))
        own[places[i]] = sets[i][1]
        smaller = np.minimum(own[np.concatenate([places[j] for j in near])], np.concatenate([sets[j][1] for j in near]))
        own[places[i]] = 0
        common = np.add.reduceat(smaller, np.cumsum([0, *(len(places[j]) for j in near[:-1])]))
        for j in near[common >= least * (weight[i] + weight[near] - common)]:
            if classes[i] != classes[j] and similarity(sets[i], sets[j]) >= threshold:
                classes[classes == classes[j]] = classes[i]
                yield texts[i]["node"], texts[j]["node"]


def _between_classes(nodes: DataFrame, labels: DataFrame, docs: DataFrame, rarity, threshold: float) -> DataFrame:
    """Pairs of texts (a, b) that share a band, reach the threshold and join all classes that such pairs connect.

    The texts of a band are dealt over blocks by total weight, which differs little between
    similar texts, and each pair of blocks is searched on its own. A large class has blocks of
    its own, which need no comparison with each other.
    """
    level = F.floor(F.log("weight") / float(1e-3 - np.log(threshold))).alias("level")
    members = (nodes.join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
               .select("node", "root", "weight", "size", level, "bands", F.posexplode("bands").alias("at", "band")))
    # Of bands with the same texts only the first is searched.
    several = (members.groupBy("band").agg(F.min("at").alias("at"), F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"),
                                           F.bit_xor(F.xxhash64("node")).alias("mark"))
               .where("low != high").groupBy("low", "high", "n", "mark").agg(F.min(F.struct("at", "band"))["band"].alias("band")))
    members = reliable_checkpoint(members.join(several.select("band"), "band"))
    if members.isEmpty():
        return members.select(F.col("node").alias("a"), F.col("node").alias("b"))

    cells = members.groupBy("band", "level", "root").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    large = (F.col("n") >= BLOCK_TEXTS) | (F.col("bytes") >= BLOCK_BYTES)
    cells = cells.withColumn("own", F.when(large, F.col("root")).otherwise(F.lit(b"")))
    parts = F.ceil(F.greatest(F.sum("n") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES)).alias("parts")
    dealt = cells.select("band", "level", "root", "own").join(cells.groupBy("band", "level", "own").agg(parts), ["band", "level", "own"])
    block = F.struct("band", "level", "own", F.pmod(F.xxhash64("node"), "parts").alias("part")).alias("block")
    placed = reliable_checkpoint(members.join(dealt, ["band", "level", "root"]).select(block, "at", "node", "root", "weight", "bands"))

    blocks = placed.groupBy("block").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    left = blocks.select(F.col("block").alias("a"), F.col("block.band").alias("band"), F.col("block.level").alias("level"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
    right = blocks.select(F.col("block").alias("b"), F.col("block.band").alias("band"), F.explode(F.array("block.level", F.col("block.level") - 1)).alias("level"), "low", "high")
    pairs = (left.join(right, ["band", "level"]).where("b >= a and least(low, low_a) != greatest(high, high_a)")
             .select(F.struct("a", "b").alias("pair"), F.explode(F.array_distinct(F.array("a", "b"))).alias("block")))
    texts = _texts(placed.select("node"), nodes.select("node", "first_id"), docs).dropDuplicates(["node"])
    on_right = ((F.col("pair.a") != F.col("pair.b")) & (F.col("block") == F.col("pair.b"))).alias("right")
    groups = (placed.join(pairs, "block").join(texts, "node").groupBy("pair")
              .agg(F.first("at").alias("at"), F.collect_list(F.struct(on_right, "node", "root", "weight", "bands", F.col("text").cast("binary").alias("text"))).alias("texts")))

    def run(batches):
        for batch in batches:
            for at, texts in zip(batch.column(0), batch.column(1)):
                found = list(joining_pairs(texts.as_py(), at.as_py(), rarity.value, threshold))
                yield pa.RecordBatch.from_arrays([pa.array([pair[end] for pair in found], pa.binary()) for end in (0, 1)], names=["a", "b"])

    return groups.select("at", "texts").mapInArrow(run, "a binary, b binary")


def _roots(parents: DataFrame) -> DataFrame:
    """Top of the tree above each node (node, root), by doubling the steps up; a parent is smaller than its node."""
    roots = reliable_checkpoint(parents.select("node", F.col("parent").alias("root")))
    while True:
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        moved = reliable_checkpoint(roots.join(above, F.col("root") == F.col("up"), "left")
                                    .select("node", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def connected(pairs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Smallest node of the component of every node that occurs in the pairs (a, b), as (node, root).

    Each node hangs below its smallest smaller neighbour; the trees become single nodes, and
    the pairs left between them are treated alike until none is left. ``labels`` are components
    found before; the pairs join them, so only what lies between them is searched.
    """
    if labels is not None:
        pairs = reliable_checkpoint(_between(pairs, labels))
        if pairs.isEmpty():
            return labels
    while True:
        pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
        step = _roots(pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")))
        if labels is None:
            labels = step
        else:
            up = step.select(F.col("node").alias("old"), F.col("root").alias("new"))
            moved = labels.join(up, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
            labels = reliable_checkpoint(moved.unionByName(step))  # a root has no label of its own before it moves
        pairs = reliable_checkpoint(_between(pairs, step))
        if pairs.isEmpty():
            return labels


def _between(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) as pairs of their components, without those inside one."""
    for end in ("a", "b"):
        found = labels.select(F.col("node").alias("n"), F.col("root").alias("r"))
        pairs = pairs.join(found, F.col(end) == F.col("n"), "left").withColumn(end, F.coalesce("r", end)).drop("n", "r")
    return pairs.where("a != b").distinct()


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILAR) -> DataFrame:
    """One row per document: id, ``text_key``, ``class_id`` (smallest id of its class) and ``is_first``.

    ``is_first`` marks the rows of the class's first text. Texts that are null or have no words
    are alone in a class of their own. Null ids come last in a class; repeated rows share all
    values. Extra columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(name(id_col).alias("doc"), name(text_col).cast("string").alias("text"))
    rarity = spark.sparkContext.broadcast(word_rarity(docs.select("text")))

    def start():
        sampler = WeightedSampler()

        def sign(texts):
            signed: dict[bytes, tuple] = {}
            keys = [hashlib.md5(t).digest() if t is not None else None for t in texts]
            for key, text in zip(keys, texts):
                if key is not None and key not in signed:
                    shingles = weighted_shingles(text, rarity.value)
                    signed[key] = (sampler.bands(*shingles), shingles[1].sum(), len(text)) if len(shingles[0]) else (None, None, None)
            return [keys, *([signed[k][i] if k is not None else None for k in keys] for i in range(3))]

        return sign

    fields = [StructField("node", BinaryType()), StructField("bands", ArrayType(LongType())),
              StructField("weight", DoubleType()), StructField("size", LongType())]
    signed = reliable_checkpoint(annotate(docs, "text", fields, start, keep=["doc"]))
    order = F.struct(F.col("doc").isNull().alias("no_id"), F.col("doc").alias("id"))
    nodes = reliable_checkpoint(signed.where("bands is not null").groupBy("node").agg(F.min(order)["id"].alias("first_id"), *[F.first(c).alias(c) for c in ("bands", "weight", "size")]))
    first_ids = nodes.select("node", "first_id")

    # The leader of a band is the text that meets most others over all its bands: the original
    # of a group rather than one of its variants, which may be less similar to each other.
    banded = nodes.select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    banded = reliable_checkpoint(banded.join(sizes, "band"))
    central = banded.groupBy("node").agg(F.sum("n").alias("met"))
    leaders = banded.join(central, "node").groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("leader"))
    pairs = reliable_checkpoint(banded.join(leaders, "band").where("node != leader")
                                .groupBy(F.col("node").alias("a"), F.col("leader").alias("b")).agg(F.count("*").alias("shared")))
    # Most documents join their class through the leader they share most bands with; the other
    # pairs need a comparison only where they could still connect two classes.
    likely = pairs.groupBy("a").agg(F.max(F.struct("shared", "b"))["b"].alias("b"))
    linked = reliable_checkpoint(_verified(likely, first_ids, docs, rarity, threshold))
    labels = connected(linked)
    labels = connected(_between_classes(nodes, labels, docs, rarity, threshold), labels)

    classed = first_ids.join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = F.min(F.struct(F.col("first_id").isNull().alias("no_id"), F.col("first_id").alias("id"), F.col("node").alias("node")))
    classes = classed.groupBy("root").agg(first.alias("first"))
    by_node = classed.join(classes, "root").select("node", "first")
    return (signed.select("doc", "node", "bands").join(by_node, "node", "left")
            .select(F.col("doc").alias(id_col), F.col("node").alias("text_key"),
                    F.when(F.col("first").isNull(), F.col("doc")).otherwise(F.col("first.id")).alias("class_id"),
                    (F.col("first").isNull() | (F.col("first.id").eqNullSafe(F.col("doc")) & (F.col("first.node") == F.col("node")))).alias("is_first")))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILAR) -> DataFrame:
    """The first document of every class, with its own columns; of repeated rows one stays.

    Documents without words all stay.
    """
    found = duplicate_classes(docs, id_col, text_col, threshold)
    firsts = found.where("is_first").groupBy(F.col(id_col).alias("kept_id"), F.col("text_key").alias("kept_key")).agg(F.count("*").alias("kept_rows"))
    key, rows = free_name(docs, "text_key"), free_name(docs, "rows")
    texts = docs.withColumn(key, F.unhex(F.md5(name(text_col).cast("string"))))
    kept = texts.join(firsts.withColumnRenamed("kept_rows", rows), name(id_col).eqNullSafe(F.col("kept_id")) & name(key).eqNullSafe(F.col("kept_key")))
    once = kept.where(name(rows) == 1)
    repeated = kept.where(name(rows) > 1).dropDuplicates([id_col, key])
    return once.unionByName(repeated).select(*[name(c) for c in docs.columns])


def near_duplicate_classes(spark, data_dir: str) -> DataFrame:
    """Class of every document, and whether it is the one to keep."""
    return duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_key")
