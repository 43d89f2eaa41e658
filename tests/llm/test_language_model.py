"""Tests for the recurrent language model: gradients, token counts and holdout likelihood."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries, recurrent
from tallyworks.llm.blocks import lengths_to_offsets
from tallyworks.llm.language_model import (
    LanguageModel,
    ModelSettings,
    assign_training_shards,
    train_and_score,
)
from tallyworks.llm.recurrent import END_UNIT_ID, UNIT_TYPE, Weights, ForwardPass
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_rows, settings

BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def make_random_weights(dtype=np.float64):
    template = Weights.initial(np.ones((3, 2)), size=4, seed=0)
    return template.viewing(
        np.random.default_rng(1).normal(0, 0.8, len(template.flat())).astype(dtype)
    )


def reference_base_scores(rows, is_holdout):
    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_holdout(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, tokens in tokenized:
        score = math.fsum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield doc_id, is_holdout(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = make_random_weights()
    inputs, targets = rng.integers(0, 6, (2, 5, 3)).astype(UNIT_TYPE)
    state = rng.normal(size=(4, 3))
    loss_weights = rng.random((5, 3))
    params = weights.flat()

    def loss(flat_params):
        return -(
            ForwardPass(
                weights.viewing(flat_params), inputs, targets, state
            ).log_probabilities
            * loss_weights
        ).sum()

    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    np.testing.assert_allclose(
        ForwardPass(weights, inputs, targets, state).gradient(loss_weights).flat(),
        expected,
        atol=1e-7,
    )


def test_continuation_probabilities_sum_to_one():
    targets = np.array(list(itertools.product(range(6), repeat=3)), UNIT_TYPE).T.copy()
    inputs = np.vstack([np.full_like(targets[:1], END_UNIT_ID), targets[:-1]])
    forward_pass = ForwardPass(
        make_random_weights(), inputs, targets, np.zeros((4, 6**3))
    )
    assert np.exp(forward_pass.log_probabilities.sum(axis=0)).sum() == pytest.approx(1)


def test_hidden_state_persists_within_text_and_resets_between_texts(monkeypatch):
    monkeypatch.setattr(recurrent, "_SCORED_AT_ONCE", 8)
    rng = np.random.default_rng(3)
    weights = make_random_weights(np.float32)
    texts = [
        np.append(rng.integers(1, 6, size), END_UNIT_ID).astype(UNIT_TYPE)
        for size in (0, 90, 7, 60, 0, 33, 80)
    ]

    def run_single_pass(text):
        return ForwardPass(
            weights,
            np.roll(text, 1)[:, None],
            text[:, None],
            np.zeros((4, 1), np.float32),
        )

    scores = recurrent.log_likelihoods(
        weights,
        np.concatenate(texts),
        lengths_to_offsets([len(text) for text in texts]),
    )
    np.testing.assert_allclose(
        scores,
        [run_single_pass(text).log_probabilities.sum() for text in texts],
        rtol=1e-5,
    )


def test_learns_long_range_dependency_with_same_scores_after_repartition_and_reload(
    spark, tmp_path
):
    # Synthetic texts in which the first word determines the last.
    rng, filler = random.Random(4), " and so on"
    rows = [
        (doc_id, rng.choice([f"left{filler} lost", f"right{filler} won"]))
        for doc_id in range(1500)
    ]
    docs_df = documents(
        spark, [*rows, (-1, f"left{filler} lost"), (-2, f"left{filler} won")]
    )
    model_settings = ModelSettings(classes=4, class_size=8, shard_tokens=5000)
    model, scored_df = train_and_score(docs_df, F.col("doc_id") < 0, model_settings)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert (
        math.log10(0.3) < scores[-1] < math.log10(0.7) and scores[-2] < scores[-1] - 1
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        _, rescored_df = train_and_score(
            docs_df.repartition(5), F.col("doc_id") < 0, model_settings
        )
        assert_rows_equal(
            rescored_df.select("doc_id", "score"), scores.items(), tolerance=1e-4
        )
    model.save(str(tmp_path))
    assert_rows_equal(
        LanguageModel.load(spark, str(tmp_path)).score(docs_df),
        scored_df.drop("held_out").collect(),
        tolerance=1e-4,
    )


def test_handles_edge_case_rows(spark, either_size):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored = train_and_score(docs_df, held_out=F.col("doc_id").isin(2, 4, 7))[
        1
    ].collect()
    assert_rows_equal(
        [row[:6] for row in scored],
        reference_base_scores(rows, lambda doc_id: doc_id in (2, 4, 7)),
    )
    assert all(-math.inf < row.score < 0 for row in scored)


@pytest.mark.parametrize("rows", [[], [(1, "never trained on"), (2, None)]])
def test_handles_empty_training_set(spark, rows):
    scored = train_and_score(documents(spark, rows), held_out=F.lit(True))[1].collect()
    assert_rows_equal(
        [row[:6] for row in scored], reference_base_scores(rows, lambda doc_id: True)
    )
    assert all(row.perplexity == pytest.approx(2, rel=1e-2) for row in scored)


def test_query_outperforms_unigram_baseline_on_holdout(spark, tables):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tables, "documents")]
    scored = (
        queries.language_model_scores(spark, tables)
        .select(*BASE_COLUMNS, "score")
        .collect()
    )
    assert_rows_equal(
        [row[:6] for row in scored],
        reference_base_scores(rows, lambda n: zlib.crc32(b"%d" % n) % 7 == 2),
    )
    holdout_rows = [row for row in scored if row.held_out]
    assert sum(row.score - row.base_score for row in holdout_rows) > 0.25 * sum(
        row.n_tokens for row in holdout_rows
    )


def test_duplicate_rows_are_balanced_across_shards_regardless_of_partitioning(
    spark, split_everything
):
    df = spark.range(1200).selectExpr(
        "id AS row", "greatest(id, 600) AS doc_id", "binary(string(doc_id)) AS encoded"
    )
    sharded = assign_training_shards(df, shard_count=6, seed=1).collect()
    shard_sizes = [sum(row.shard == shard for row in sharded) for shard in range(6)]
    assert sum(shard_sizes) == 1200 and max(shard_sizes) < 260
    assert_rows_equal(
        assign_training_shards(
            df.withColumn("row", -df.row).repartition(3), shard_count=6, seed=1
        ),
        sharded,
    )
