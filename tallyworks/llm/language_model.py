"""Score documents with a gated recurrent language model trained on the corpus itself.

The network predicts units. Each of the most frequent words has its own unit; all other words map to a unit by shape
(their first two characters and their last). A unit's probability is split among its words by corpus count, so the
model covers every training word regardless of vocabulary size.

Training runs for one epoch. Tokens are sharded by document. In each round, tasks train on their shards from the same
initial weights and Spark averages the results. Shards and rounds depend only on the data.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import recurrent
from tallyworks.llm.blocks import (
    EncodedWords,
    to_binary_array,
    lower_words,
    to_byte_buffer,
)
from tallyworks.llm.documents import valid_utf8_text, doc_id
from tallyworks.llm.recurrent import END_UNIT_ID, UNIT_TYPE, Weights
from tallyworks.llm.word_tables import (
    COMMON_WORD_BYTES,
    WordTableAggregator,
    count_words,
)
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.running import row_number, running
from tallyworks.sources import files
from tallyworks.sources.versions import VersionedDirectory
from tallyworks.sources.workspace import materialize

# Weights are averaged as fixed-point integers at this scale, so the result does not depend on summation order.
_RESOLUTION = 2.0**40
_UNUSED_MASS = 1e-6


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters.

    Attributes:
        hidden_size: Dimension of the hidden state and the unit embeddings.
        classes, class_size: Shape of the two-level softmax, which predicts a class and then a unit within it.
        window: Number of steps for truncated backpropagation through time.
        learning_rate: Initial Adam learning rate for each shard.
        shard_tokens: Average number of training tokens per task.
        wave_growth: Factor by which the shard count grows each round. The first round has one shard.
    """

    hidden_size: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 16
    learning_rate: float = 0.02
    shard_tokens: int = 2_000_000
    wave_growth: int = 6
    seed: int = 42

    def __post_init__(self) -> None:
        if not 4 <= self.classes * self.class_size <= np.iinfo(UNIT_TYPE).max:
            raise ValueError(
                f"The classes must hold from 4 to {np.iinfo(UNIT_TYPE).max} units in all"
            )


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps words to unit ids: 0 is end-of-text, followed by ``words``, ``shapes`` and one unit for all other shapes.

    A unit's mass is the sum of count + 1 over its words. Units that unseen words can map to count one extra word.
    """

    words: pa.Array
    shapes: pa.Array
    masses: np.ndarray

    @classmethod
    def fit(
        cls, counts: DataFrame, n_docs: int, word_mass: int, vocab_size: int
    ) -> UnitVocabulary:
        short_words = counts.filter(F.octet_length("word") <= COMMON_WORD_BYTES)
        words = dict(
            short_words.orderBy(F.desc("count"), "word")
            .select("word", F.col("count") + 1)
            .take(vocab_size // 2 - 1)
        )
        shape = F.concat(F.substring("word", 1, 2), F.substring("word", -1, 1)).alias(
            "shape"
        )
        shape_groups = counts.filter(~F.col("word").isin(list(words))).groupBy(shape)
        shape_masses = shape_groups.agg(F.sum(F.col("count") + 1).alias("mass"))
        shapes = dict(
            shape_masses.orderBy(F.desc("mass"), "shape").take(
                vocab_size - len(words) - 2
            )
        )
        remaining_mass = word_mass - sum(words.values()) - sum(shapes.values())
        masses = np.array(
            [
                n_docs + 1,
                *words.values(),
                *(mass + 1 for mass in shapes.values()),
                remaining_mass + 1,
            ],
            float,
        )
        padded = np.pad(
            masses, (0, vocab_size - len(masses)), constant_values=_UNUSED_MASS
        )
        return cls(pa.array(words, pa.string()), pa.array(shapes, pa.string()), padded)

    def encode(self, words: EncodedWords) -> pa.Array:
        """Encode each text as a byte string of unit ids, terminated by the end-of-text unit."""
        prefixes = pc.utf8_slice_codeunits(words.distinct, 0, 2)
        suffixes = pc.utf8_slice_codeunits(words.distinct, -1)
        shapes = pc.index_in(
            pc.binary_join_element_wise(prefixes, suffixes, ""), self.shapes
        ).fill_null(len(self.shapes))
        indices = pc.coalesce(
            pc.index_in(words.distinct, self.words), pc.add(shapes, len(self.words))
        )
        units = np.insert(
            (indices.to_numpy() + 1).astype(UNIT_TYPE).take(words.codes),
            words.offsets[1:],
            END_UNIT_ID,
        )
        offsets = words.offsets + np.arange(len(words.offsets))
        return to_binary_array(units.view(np.uint8), offsets * UNIT_TYPE.itemsize).cast(
            pa.binary()
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language model: training word ``counts``, corpus totals, the unit vocabulary and the network weights."""

    counts: DataFrame
    ends: int
    train_tokens: int
    distinct_tokens: int
    units: UnitVocabulary
    weights: Weights

    @classmethod
    def load(cls, spark: SparkSession, source: str) -> LanguageModel:
        """Load the latest model version saved under ``source``."""
        path = VersionedDirectory(spark, source).latest()
        saved = json.loads(files.read_text(spark, f"{path}/network.json"))
        units = UnitVocabulary(
            *(pa.array(saved[name], pa.string()) for name in ("words", "shapes")),
            np.array(saved["masses"]),
        )
        weights = Weights(*(np.array(param, np.float32) for param in saved["weights"]))
        return cls(
            spark.read.parquet(f"{path}/counts"), *saved["totals"], units, weights
        )

    def save(self, destination: str) -> None:
        network = {
            "totals": [self.ends, self.train_tokens, self.distinct_tokens],
            "weights": [param.tolist() for param in self.weights],
        } | {name: values.tolist() for name, values in vars(self.units).items()}
        with VersionedDirectory(
            self.counts.sparkSession, destination
        ).new_version() as path:
            files.write_text(
                self.counts.sparkSession, f"{path}/network.json", json.dumps(network)
            )
            self.counts.write.parquet(f"{path}/counts", mode="overwrite")

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the same metrics as :func:`train_and_score`."""
        return self._scores(*self._encode(docs.select(doc_id(), valid_utf8_text())))

    def _encode(self, texts: DataFrame) -> tuple[DataFrame, WordTableAggregator]:
        """Return the materialized, unit-encoded texts and the aggregator that finishes their word count sums."""
        value_cols = {
            "known_words": F.lit(1).cast("long"),
            "log_counts": F.log10(F.col("count") + 1),
        }
        aggregator = WordTableAggregator(
            self.counts.withColumns(value_cols), list(value_cols)
        )
        return aggregator.start(texts, lower_words, self.units.encode), aggregator

    def _scores(self, encoded: DataFrame, aggregator: WordTableAggregator) -> DataFrame:
        weights = self.weights
        log_masses = np.log(self.units.masses)

        @F.arrow_udf("double")
        def log_per_mass(texts: pa.Array) -> pa.Array:
            """Sum log10(probability / mass) over each text's units. Adding log counts gives the word-level score."""
            data, offsets = to_byte_buffer(texts)
            unit_ids = data.view(UNIT_TYPE)
            offsets = offsets // UNIT_TYPE.itemsize
            log_mass_sums = np.add.reduceat(log_masses[unit_ids], offsets[:-1])
            return pa.array(
                (recurrent.log_likelihoods(weights, unit_ids, offsets) - log_mass_sums)
                / math.log(10)
            )

        n_tokens = (F.octet_length("encoded") / UNIT_TYPE.itemsize).cast("long")
        scored = encoded.withColumns(
            {"n_tokens": n_tokens, "log_per_mass": log_per_mass("encoded")}
        )
        aggregated = aggregator.finish(scored.drop("encoded"))
        log_counts = F.col("log_counts") + math.log10(self.ends + 1)
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        score = log_counts + F.col("log_per_mass")
        metrics = {
            "n_known": F.col("known_words") + int(self.ends > 0),
            "train_tokens": F.lit(self.train_tokens).cast("long"),
            "base_score": log_counts - F.col("n_tokens") * log_total,
            "score": score,
            "perplexity": F.pow(10.0, -score / F.col("n_tokens")),
        }
        return aggregated.withColumns(metrics).drop(
            "known_words", "log_counts", "log_per_mass"
        )


def train_and_score(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: ModelSettings = ModelSettings(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on the documents that are not ``held_out``, and return the model and every document's log10 probability.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated by an end-of-text token. Each row gets
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (a unigram baseline with add-one smoothing), the network's ``score`` and its ``perplexity``. Out-of-vocabulary
    words count as a single word for the baseline, and as one word per shape for the network.

    A null or empty text has only the end-of-text token. The hidden state carries across a text of any length.
    Duplicate rows are each trained on and scored. A null ``held_out`` is treated as false. If there is no training
    data, the untrained model is used for scoring.
    """
    is_holdout = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = docs.select(doc_id(), is_holdout.alias("held_out"), valid_utf8_text())
    train_texts = texts.filter(~F.col("held_out"))
    counts = materialize(count_words(train_texts, lower_words))
    n_docs = train_texts.count()
    word_tokens, distinct_words = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()

    units = UnitVocabulary.fit(
        counts,
        n_docs,
        word_tokens + distinct_words,
        settings.classes * settings.class_size,
    )
    initial_weights = Weights.initial(
        units.masses.reshape(settings.classes, -1), settings.hidden_size, settings.seed
    )
    model = LanguageModel(
        counts,
        n_docs,
        word_tokens + n_docs,
        distinct_words + (n_docs > 0),
        units,
        initial_weights,
    )
    encoded, aggregator = model._encode(texts)
    model = replace(
        model,
        weights=_train(
            encoded.filter(~F.col("held_out")),
            model.train_tokens,
            initial_weights,
            settings,
        ),
    )
    return model, model._scores(encoded, aggregator)


def assign_training_shards(
    encoded: DataFrame, shard_count: int, seed: int
) -> DataFrame:
    """Assign each ``encoded`` text a ``shard`` and a pseudorandom sort key within it, ``draw``.

    Rows with the same ``doc_id`` and text are numbered by the unique ``row`` column and rehashed, so they are
    distributed like any other rows. They are interchangeable, so the numbering order does not affect the result.
    """
    hashed = encoded.select(
        F.xxhash64("doc_id", "encoded", F.lit(seed)).alias("draw"), "encoded", "row"
    )
    duplicate_hashes = broadcast_if_small(
        hashed.groupBy("draw").count().filter(F.col("count") > 1).select("draw")
    )
    if not duplicate_hashes.isEmpty():
        duplicates = running(
            hashed.join(duplicate_hashes, "draw", "left_semi"),
            ["draw"],
            ["row"],
            copy=row_number(),
        )
        rehashed = materialize(
            duplicates.select(
                F.xxhash64("draw", "copy").alias("draw"), "encoded", "row"
            )
        )
        hashed = hashed.join(duplicate_hashes, "draw", "left_anti").unionByName(
            rehashed
        )
    return hashed.select(
        "encoded", "draw", F.pmod("draw", F.lit(shard_count)).alias("shard")
    )


def _train(
    encoded: DataFrame, n_tokens: int, weights: Weights, settings: ModelSettings
) -> Weights:
    shard_count = math.ceil(n_tokens / settings.shard_tokens)
    sharded = assign_training_shards(encoded, shard_count, settings.seed)
    for shard_ids in _iter_shard_rounds(shard_count, settings.wave_growth):
        round_texts = sharded.filter(
            F.col("shard").between(shard_ids.start, shard_ids.stop - 1)
        )
        weights = _train_round(round_texts, len(shard_ids), weights, settings)
    return weights


def _iter_shard_rounds(shard_count: int, growth_factor: int) -> Iterator[range]:
    start, size = 0, 1
    while start < shard_count:
        yield range(start, min(start + size, shard_count))
        start, size = start + size, size * growth_factor


def _train_round(
    sharded: DataFrame,
    shard_count: int,
    initial_weights: Weights,
    settings: ModelSettings,
) -> Weights:
    """Train on each shard starting from ``initial_weights``, and average the resulting weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        data, _ = to_byte_buffer(shard.sort_by("draw")["encoded"].combine_chunks())
        trained = recurrent.train(
            initial_weights,
            data.view(UNIT_TYPE),
            settings.window,
            settings.learning_rate,
        ).flat()
        return pa.table({"index": np.arange(len(trained)), "value": trained})

    # Shards are small but compute-heavy, so set the partition count from the shard count to prevent AQE coalescing.
    n_partitions = min(
        2 * shard_count,
        int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    shards = sharded.repartition(n_partitions, "shard").groupBy("shard")
    results = shards.applyInArrow(train_shard, "index bigint, value float")
    scale = _RESOLUTION / shard_count
    mean = F.sum((F.col("value") * scale).cast("long")) / F.count("*") / scale
    averaged = (
        results.groupBy("index")
        .agg(mean.cast("float").alias("value"))
        .toArrow()
        .sort_by("index")
    )
    return (
        initial_weights.viewing(averaged["value"].to_numpy())
        if len(averaged)
        else initial_weights
    )
