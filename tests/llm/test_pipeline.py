"""The corpus pipeline over a table with nulls, repeated rows and extra columns."""

from pyspark.sql import functions as F

import corpus_pipeline
from eventflow.llm.common import saved


def test_stages_hand_over_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumns({"kept": F.lit(0), "score": F.lit("s")})
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, odd_dir), "stage")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts[0] > counts[1] == counts[2] > counts[3] > 0 and counts[5] == counts[4]


def test_stages_on_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, small_dir), "stage")
        assert docs.count() == 0
