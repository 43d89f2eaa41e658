"""An MLlib softmax classifier with one hidden layer. Examples are rows with an array column ``inputs``."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.labels import with_class_index, with_label
from tallyworks.operators.partitions import training_partitions
from tallyworks.sources.versions import VersionedDirectory
from tallyworks.sources.workspace import materialize

HIDDEN_UNITS = 64
SEED = 42

_ROWS_PER_TASK = 500
# Keeps the loss finite when a class probability underflows to zero.
_MIN_PROBABILITY = 1e-300


class EpochMetrics(NamedTuple):
    """Mean training and validation cross-entropy, and validation accuracy, after one epoch."""

    epoch: int
    train_loss: float
    val_loss: float
    val_accuracy: float


@dataclass(frozen=True)
class Perceptron:
    """A fitted network and the lookup table that maps its outputs to class labels."""

    classes: DataFrame
    network: MultilayerPerceptronClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Perceptron:
        """Load the latest model version from ``model_dir``."""
        path = VersionedDirectory(spark, model_dir).latest()
        classes = spark.read.parquet(f"{path}/classes")
        return cls(
            classes, MultilayerPerceptronClassificationModel.load(f"{path}/network")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save a new model version. The previous version stays current until the write completes."""
        with VersionedDirectory(spark, model_dir).new_version() as path:
            self.classes.write.parquet(f"{path}/classes", mode="overwrite")
            self.network.write().overwrite().save(f"{path}/network")

    def probabilities(self, examples: DataFrame) -> DataFrame:
        """Replace ``inputs`` with the ``probabilities`` of all classes."""
        output = self.network.transform(
            examples.withColumn("features", array_to_vector("inputs"))
        )
        return output.select(
            *examples.drop("inputs").columns,
            vector_to_array("probability").alias("probabilities"),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace ``inputs`` with the ``predicted`` class and its ``probability``. Ties go to the first class."""
        max_probability = F.array_max("probabilities")
        argmax = (F.array_position("probabilities", max_probability) - 1).cast("int")
        labeled_df = with_label(
            self.probabilities(examples).withColumn("best", argmax),
            "best",
            self.classes,
            "predicted",
        )
        return labeled_df.withColumn("probability", max_probability).drop(
            "probabilities"
        )


def fit_incrementally(
    train_df: DataFrame, label_col: str, classes: DataFrame, steps: int
) -> Iterator[Perceptron]:
    """Yield models indefinitely, each warm-started from the last for ``steps`` full-batch L-BFGS iterations."""
    num_rows, num_features = train_df.agg(F.count("*"), F.max(F.size("inputs"))).first()
    if not num_rows:
        raise ValueError("There are no examples to train on")
    indexed_df = with_class_index(train_df, label_col, classes)
    examples = indexed_df.select(
        array_to_vector("inputs").alias("features"), F.col("class_index").alias("label")
    )
    examples = materialize(
        examples.repartition(training_partitions(num_rows, _ROWS_PER_TASK))
    )
    layers = [num_features, HIDDEN_UNITS, classes.count()]
    trainer = MultilayerPerceptronClassifier(layers=layers, maxIter=steps, seed=SEED)
    while True:
        network = trainer.fit(examples)
        # The initial weights would otherwise be saved with the model, as text.
        network.clear(network.initialWeights)
        yield Perceptron(classes, network)
        trainer.setInitialWeights(network.weights)


def train_with_early_stopping(
    train_df: DataFrame,
    val_df: DataFrame,
    label_col: str,
    classes: DataFrame,
    model_dir: str,
    max_epochs: int = 50,
    patience: int = 5,
    steps_per_epoch: int = 5,
) -> list[EpochMetrics]:
    """Train until validation loss has not improved for ``patience`` consecutive epochs; return the metrics history.

    The model is checkpointed whenever validation accuracy improves, so an interrupted run keeps its best model.
    """
    eval_df = train_df.withColumn("is_train", F.lit(True)).unionByName(
        val_df.withColumn("is_train", F.lit(False))
    )
    eval_df = materialize(with_class_index(eval_df, label_col, classes))
    true_class_probability = F.get("probabilities", F.col("class_index"))
    predicted_index = (
        F.array_position("probabilities", F.array_max("probabilities")) - 1
    )
    loss = F.avg(
        -F.log(F.greatest(true_class_probability, F.lit(_MIN_PROBABILITY)))
    ).alias("loss")
    accuracy = F.avg((predicted_index == F.col("class_index")).cast("int")).alias(
        "accuracy"
    )

    history: list[EpochMetrics] = []
    models = fit_incrementally(train_df, label_col, classes, steps_per_epoch)
    for epoch, model in zip(range(1, max_epochs + 1), models, strict=False):
        metrics_df = (
            model.probabilities(eval_df).groupBy("is_train").agg(loss, accuracy)
        )
        by_split = {row.is_train: row for row in metrics_df.collect()}
        metrics = EpochMetrics(
            epoch, by_split[True].loss, by_split[False].loss, by_split[False].accuracy
        )
        if metrics.val_accuracy > max(
            (previous.val_accuracy for previous in history), default=-math.inf
        ):
            model.save(train_df.sparkSession, model_dir)
        history.append(metrics)
        if epoch - min(history, key=lambda entry: entry.val_loss).epoch == patience:
            break
    return history
