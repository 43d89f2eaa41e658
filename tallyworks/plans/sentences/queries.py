"""Sentence model queries, each run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.sentences import jobs
from tallyworks.sources.workspace import new_scratch_path


def text_pairs_prepare(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each user/assistant pair in ``conversations`` as fixed-length token IDs and an attention mask."""
    return jobs.prepare_pairs(spark, input_dir, new_scratch_path(spark, "text-pairs"))


def sentence_model_train(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on ``sign_pairs`` and return the saved rules for ordering, inflecting and joining signed words."""
    return jobs.train(spark, input_dir, new_scratch_path(spark, "sentence-model"))
