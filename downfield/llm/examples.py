"""Bounded samples of labelled documents for the models of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.batches import name
from downfield.session import reliable_checkpoint


def fold(id_col: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``. Null ids are in no fold."""
    return F.crc32(name(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, train: Column, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text", seed: int = 11) -> tuple[DataFrame, dict[int, float]]:
    """Up to ``per_class`` documents of each label (id, label, text) and how many labelled rows each stands for.

    ``train`` selects the label rows to learn from. Null labels are left out, and of several
    labels of one document the most frequent counts (ties: 1). Documents are taken by seeded
    hash of their id. A repeated id brings one text.
    """
    known = (labels.where(train & name(label_col).isin(0, 1) & name(id_col).isNotNull())
             .groupBy(name(id_col).alias("id")).agg((F.avg(name(label_col)) >= 0.5).cast("int").alias("label")))
    known = reliable_checkpoint(known)
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64(F.lit(seed), "id")
    picked = None
    for label in sorted(totals):
        part = known.where(F.col("label") == label).orderBy(order, "id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        return known.limit(0).withColumn("text", F.lit("")), {}
    texts = docs.select(name(id_col).alias("id"), F.coalesce(name(text_col).cast("string"), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(picked), "id").dropDuplicates(["id"])  # at most two labels times per_class ids
    return rows.select("id", "label", "text"), {k: n / min(n, per_class) for k, n in totals.items()}
