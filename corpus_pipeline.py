"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept; ``run`` writes its result to the shared folder and
reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.packing import join_pieces, pack_documents
from loanlens.llm.passage_quality import ACCEPT, fit_quality, quality_score
from loanlens.llm.secret_scan import redact_secrets
from loanlens.llm.shingle_join import first_of_groups
from loanlens.llm.source_mix import mix_sources, repeat_documents
from loanlens.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels in ``sf_dir``, accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= ACCEPT)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least doc_id, of each group of near duplicates."""
    return first_of_groups(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets masked and ``n_chars`` brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return repeat_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens: sequence_id, n_tokens, doc_ids in order, and ids."""
    return join_pieces(pack_documents(docs, end_id=1))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("secrets", hide_secrets),
    ("source_mix", weigh_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
