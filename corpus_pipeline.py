"""From raw documents to the token ids of a clean training corpus.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data_dir)`` and works on all
that the step before it kept: low-quality documents go, one document of each near-duplicate
group stays, documents with benchmark passages go, live-looking secrets are replaced, and
what remains is encoded. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.llm.byte_bpe import encoded_documents
from salescope.llm.decontamination import uncontaminated
from salescope.llm.near_duplicates import distinct_documents
from salescope.llm.quality import good_documents
from salescope.llm.secret_scan import without_live_secrets
from salescope.llm.tables import corpus_table, saved


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return distinct_documents(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return uncontaminated(docs, corpus_table(spark, data_dir, "benchmark"))


def secret_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_live_secrets(docs)


def tokenisation(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return encoded_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_removal", secret_removal),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written as Parquet and read again."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
