"""From raw documents to token ids for training, in five stages.

Every stage works on all that its predecessor kept.  Stages hand over whole
tables: each result is written as Parquet in the shared checkpoint folder and
read again, so a stage can be repeated without those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import line_dedup, mixing, ngram_join, pieces, quality
from eventflow.llm.common import carried, read, restored, saved


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the plain rules and read like the trusted ones."""
    rated = quality.rated(carried(docs, "doc_id", "text"), quality.trusted_documents(spark, base_dir))
    return restored(rated.where("kept"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    kept = line_dedup.with_kept_lines(carried(docs, "doc_id", "text"))
    size = docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None
    changed = kept.withColumn("text", F.col("kept_text"))
    if size is None:
        return restored(changed, "text").select(*docs.columns)
    return restored(changed.withColumn("n_chars", F.length("text").cast(size)), "text", "n_chars").select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = ngram_join.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    rows = carried(docs, "doc_id")
    return restored(rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept"))))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The ids of every document, with begin and end ids."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = pieces.encode(docs.select("doc_id", "source", "text"), model)
    return ids.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("n-gram join", one_of_near_copies),
    ("source mix", mixed_sources),
    ("sentencepiece", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), f"stage-{name.replace(' ', '-')}")
    return docs
