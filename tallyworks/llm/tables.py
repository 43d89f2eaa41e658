"""Readers for the corpus tables in a source directory: ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.documents import in_fold
from tallyworks.operators.partitions import ensure_min_partitions
from tallyworks.sources.tables import table_path

# The number of folds, and the fold held out when training the quality classifier.
QUALITY_HOLDOUT = (5, 0)


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(source_dir, table_name))


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read document IDs and texts, repartitioning if there are too few input files to use all cores."""
    return ensure_min_partitions(
        read_corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_corpus_table(spark, source_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT)
    )
