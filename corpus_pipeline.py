"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns a DataFrame that is written as Parquet and
read again as the next stage's documents.  All stages but the last return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrail.llm.exact_dedup import drop_exact_copies
from tagtrail.llm.quality_rules import drop_low_quality, read_labels
from tagtrail.llm.secret_scan import learn_secrets, redact_secrets
from tagtrail.llm.sequence_packing import pack_documents
from tagtrail.llm.simhash_dedup import drop_near_copies
from tagtrail.llm.texts import read_documents, saved


def quality_rules(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return drop_low_quality(documents, read_labels(spark, data_dir))


def exact_dedup(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id stays."""
    return drop_exact_copies(documents)


def simhash_near_dedup(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return drop_near_copies(documents)


def secret_scans(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Secrets in the texts are replaced; every document stays."""
    return redact_secrets(documents, learn_secrets(documents))


def best_fit_packing(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return pack_documents(documents)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    documents = read_documents(spark, data_dir)
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, data_dir), name)
    return documents
