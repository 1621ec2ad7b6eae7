"""The corpus pipeline keeps what it should and returns usable tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages(spark):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
        result = corpus_pipeline.run(spark, data_dir(folder))
        assert {*docs.columns, "size", "source_size", "target", "copy"} == set(result.columns)
        assert 0.4 * docs.count() < result.select("doc_id").distinct().count() < docs.count()
        assert result.where("copy not between 1 and 3 or size = 0").count() == 0
        # The words of each source in the final table come near its target.
        sources = result.groupBy("source").agg(F.sum("size").alias("words"), F.first("target").alias("target"), F.max("size").alias("longest"))
        assert sources.where("abs(words - target) > longest").count() == 0


def test_empty_tables_and_clashing_columns(spark, tmp_path):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumns({"copies": F.lit("x"), "target": F.lit(1), "Score": F.lit(None).cast("int")})
    for rows in (docs, docs.limit(0)):
        folder = str(tmp_path / str(rows is docs))
        rows.write.parquet(f"{folder}/documents.parquet")
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        result = corpus_pipeline.run(spark, folder)
        assert (result.count() > 0) == (rows is docs) and "Score" in result.columns
