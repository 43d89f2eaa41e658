"""Decision lists (Yarowsky, 1994): predict each target from the single feature with the highest confidence.

An example is a row with an array of features (``clues``), which may predict several targets. The model is a table with
one row per target and feature, so it grows with the data. Training and inference use only aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import union_all
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.partitions import SHARD

# Smoothing for regular and strong features. Added to a feature's example count, so that a feature seen only once
# ranks below a frequent one that is nearly always correct.
DOUBT, DOUBT_IF_TELLING = 0.5, 0.1

_STRONG_FEATURE_MARKER = "!"


def build_features(namespace: str, *combinations: Sequence[Column | str]) -> Column:
    """Build one feature per combination of values. Features are never shared across namespaces."""
    feature_parts = (
        F.array(F.lit(f"{namespace}{index}"), *values)
        for index, values in enumerate(combinations)
    )
    return F.array(*(F.array_join(parts, "\t", "?") for parts in feature_parts)).alias(
        "clues"
    )


def build_targets(**answers: Column) -> Column:
    """Build the ``answers`` column of training labels, one per target. Null labels are ignored in training."""
    pairs = (
        F.struct(F.lit(target), label.cast("string"))
        for target, label in answers.items()
    )
    return (
        F.array(*pairs)
        .cast("array<struct<question: string, answer: string>>")
        .alias("answers")
    )


def strong_feature(*values: Column | str) -> Column:
    """Build a feature marked as highly predictive, which needs fewer examples to reach high confidence."""
    return F.concat_ws("\t", F.lit(_STRONG_FEATURE_MARKER), *values)


def learn_rules(example_dfs: Sequence[DataFrame], num_shards: int) -> DataFrame:
    """Return the most frequent label and its confidence (``trust``) per target (``question``) and feature (``clue``).

    Examples also need ``answers``, an occurrence ``count`` and a ``shard``. Each shard is pre-aggregated locally, so
    the single shuffle moves one row per feature, shard and distinct ``answers``, regardless of the number of examples.
    """
    count = F.col("count")
    exploded_dfs = (df.withColumn("clue", F.explode("clues")) for df in example_dfs)
    shard_counts = union_all(
        [
            df.groupBy(SHARD, "clue", "answers").agg(F.sum(count).alias("count"))
            for df in exploded_dfs
        ]
    )
    # Sorting puts similar rows together, which greatly improves shuffle compression.
    shuffled_df = (
        shard_counts.drop(SHARD)
        .sortWithinPartitions(F.xxhash64("answers"), "clue")
        .repartition(num_shards, "clue")
    )
    labels_df = shuffled_df.select("clue", "count", F.inline("answers")).dropna()
    label_counts = labels_df.groupBy("question", "clue", "answer").agg(
        F.sum(count).alias("count")
    )
    smoothing = F.when(
        F.col("clue").startswith(_STRONG_FEATURE_MARKER), DOUBT_IF_TELLING
    ).otherwise(DOUBT)
    return label_counts.groupBy("question", "clue").agg(
        F.min_by("answer", F.struct(-count, "answer")).alias("answer"),
        (F.max(count) / (F.sum(count) + smoothing)).alias("trust"),
    )


def apply_rules(
    examples: DataFrame, rules: DataFrame, targets: Sequence[str], num_shards: int
) -> DataFrame:
    """Replace ``clues`` with one prediction column per target, null if no rule matches. Examples must be distinct.

    Examples are not shuffled. Each shard looks up its distinct features and receives only the matching rules.
    """
    predictions = (
        F.when(F.col("question") == target, F.struct("trust", "answer"))
        for target in targets
    )
    target_rules = rules.filter(F.col("question").isin(*targets))
    key_columns = examples.drop("clues").columns
    exploded_df = examples.select(*key_columns, F.explode("clues").alias("clue"))
    shard_rules = target_rules.join(
        broadcast_if_small(exploded_df.select(SHARD, "clue").distinct()), "clue"
    )
    lookup_df = (
        shard_rules.groupBy(SHARD, "clue")
        .agg(*map(F.max, predictions))
        .toDF(SHARD, "clue", *targets)
    )
    joined_df = exploded_df.join(
        lookup_df.repartitionById(num_shards, SHARD).hint("shuffle_hash"),
        [SHARD, "clue"],
        "left",
    )
    return joined_df.groupBy(*key_columns).agg(
        *(F.max(target)["answer"].alias(target) for target in targets)
    )
