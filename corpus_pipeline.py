"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, and every stage except the last preserves the input columns.
Stage outputs are checkpointed to Parquet, so executor loss causes at most one stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks import cli
from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.packing import pack_documents
from tallyworks.llm.quality import drop_low_quality, fit_quality_model
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.llm.tables import read_corpus_table, read_training_labels
from tallyworks.operators.partitions import ensure_min_partitions
from tallyworks.sources.outputs import write_parquet
from tallyworks.sources.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the source's labels and drop low-quality documents. Keep all if there are no labels."""
    docs = ensure_min_partitions(docs)
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and recompute ``n_chars``. Rows are kept even if their text becomes empty."""
    deduplicated_df = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.char_length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=4, max_distance=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the source's benchmark. Null and empty texts never match."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into segments of 1,024-token sequences. Null or empty text yields only the EOS id."""
    return pack_documents(ensure_min_partitions(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the source's ``documents`` table, writing stage outputs to a new scratch directory."""
    return run_into(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_into(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline, write each stage to its own subdirectory of ``output``, and return the packed segments."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    cli.run(cli.build_job_parser("corpus_pipeline.py", {"run": run_into}))
