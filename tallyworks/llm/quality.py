"""Document quality classification using an additive model over text-only features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.additive import AdditiveModel, BoostingSettings
from tallyworks.llm.blocks import block_slices
from tallyworks.llm.characters import CharacterTable
from tallyworks.llm.documents import valid_utf8_text, doc_id
from tallyworks.llm.text_signals import compute_text_signals
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.sources import files
from tallyworks.sources.versions import VersionedDirectory
from tallyworks.sources.workspace import materialize

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) on at most ``max_rows`` labelled documents.

    Sampling uses a hash of the id, so it is deterministic across clusters. Null ids and labels other than 0 and 1
    are ignored, and duplicate ids count once, with their lowest label. With no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("quality").alias("label"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
    )
    # The max_rows smallest hashes almost certainly fall below this cutoff, so filter first to avoid sorting the rest.
    id_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    cutoff = (2 * max_rows + 100) / max(matched_labels.count(), 1)
    sample = broadcast_if_small(
        matched_labels.filter(id_hash < cutoff)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )

    @F.arrow_udf("array<double>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _iter_feature_matrices(batches):
            yield pa.ListArray.from_arrays(
                np.arange(len(features) + 1) * features.shape[1], features.ravel()
            )

    train_df = (
        docs.select(doc_id(), "text")
        .join(sample, "doc_id")
        .withColumn("signals", featurize(valid_utf8_text()))
    )
    rows = (
        train_df.groupBy("doc_id", "label")
        .agg(F.min("signals").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    return AdditiveModel.fit(
        np.array(list(rows["signals"].to_numpy())), rows["label"].to_numpy(), settings
    )


def save_quality_model(
    spark: SparkSession, model: AdditiveModel, model_dir: str
) -> None:
    """Save the model as a new version under ``model_dir``, so later crawls can be scored with the same model."""
    with VersionedDirectory(spark, model_dir).new_version() as path:
        files.write_text(spark, f"{path}/tables.json", model.to_json())


def load_quality_model(spark: SparkSession, model_dir: str) -> AdditiveModel:
    """Load the latest model version from ``model_dir``."""
    return AdditiveModel.from_json(
        files.read_text(
            spark, f"{VersionedDirectory(spark, model_dir).latest()}/tables.json"
        )
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the full text, so duplicate texts get the same score. Null text is scored as empty.
    """
    scored = docs.select(doc_id(), _quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` classifies as high quality, unchanged and without a shuffle."""
    return docs.filter(_quality_score(model) >= threshold)


def _quality_score(model: AdditiveModel) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _iter_feature_matrices(batches):
            yield pa.array(model.probabilities(features))

    return score(valid_utf8_text())


def _iter_feature_matrices(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    char_table = CharacterTable()
    for texts in batches:
        block_signals = (
            compute_text_signals(texts[rows].to_pylist(), char_table)
            for rows in block_slices(texts)
        )
        yield np.concatenate(
            [np.column_stack(list(signals.values())) for signals in block_signals]
        )
