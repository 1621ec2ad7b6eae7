"""Training corpus from raw documents: five filters, each written to the output folder before the next one reads it.

``run(spark, data_dir)`` needs the tables documents, labels and benchmark in ``data_dir``. Null and empty
texts pass all filters but have no words to mix, so they aren't in the result; an empty table gives an
empty one. Columns of documents named like a column of the mix give way to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from downfield.llm.decontaminate import drop_contaminated
from downfield.llm.examples import fold
from downfield.llm.mixing import count_words, mix_sources, take_copies
from downfield.llm.near_duplicates import drop_duplicates
from downfield.llm.personal_data import mask_personal_data
from downfield.llm.toxicity import drop_toxic, fit_toxicity
from downfield.session import output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by the labels outside fold 1 of 3."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), fold("doc_id", 3) != 1))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a noticeable share of benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs, length_col="n_chars" if "n_chars" in docs.columns else None)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The final corpus: each document as often as the mix takes it, with its words and its source's target."""
    return take_copies(mix_sources(docs.drop("size").withColumn("size", count_words()), "size"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_text", remove_benchmark_text),
    ("personal_data", mask_people),
    ("source_mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Every run writes to a folder of its own."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{output_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for step, (stage, apply) in enumerate(STAGES, 1):
        path = f"{folder}/{step}_{stage}"
        apply(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
