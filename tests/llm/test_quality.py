"""Tests for the additive quality classifier."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.additive import AdditiveModel, BoostingSettings
from tallyworks.llm.characters import CharacterTable
from tallyworks.llm.documents import in_fold
from tallyworks.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from tallyworks.llm.tables import QUALITY_HOLDOUT, read_corpus_table
from tallyworks.llm.text_signals import compute_text_signals
from tallyworks.sources.tables import create_local_df
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import assert_rows_equal, read_rows


def make_labels_df(spark, rows):
    return create_local_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    return [
        (
            100 + n,
            (corpora.prose if n % 3 else corpora.junk)(rng, rng.randrange(30, 200)),
        )
        for n in range(300)
    ]


def test_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def holdout_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    additive, pairwise = (
        AdditiveModel.fit(features[:3000], labels[:3000], BoostingSettings(pairs=n))
        for n in (0, 1)
    )
    assert holdout_accuracy(additive) < 0.6 and holdout_accuracy(pairwise) > 0.95
    assert pairwise.terms[-1].features == (1, 3)


def test_learns_non_monotonic_feature_effect():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.random(8000), np.ones(8000)])
    labels = (
        rng.random(8000) < np.where(abs(features[:, 0] - 0.5) < 0.2, 0.9, 0.2)
    ).astype(int)
    probabilities = AdditiveModel.fit(features, labels).probabilities(
        np.array([[0.1, 1], [0.5, 7], [0.9, -7]])
    )
    np.testing.assert_allclose(probabilities, [0.2, 0.9, 0.2], atol=0.05)


def test_text_signals_match_expected_values_regardless_of_batch():
    char_table, text = CharacterTable(), "Go go, É 42#\nGo go, É 42#"
    signals = {
        name: values[0]
        for name, values in compute_text_signals([text], char_table).items()
    }
    assert signals == {
        name: values[2]
        for name, values in compute_text_signals(
            ["go go", "", text, ""], char_table
        ).items()
    }
    expected = {
        "characters": 25,
        "capital_share": 4 / 25,
        "symbol_share": 2 / 25,
        "word_length": 7 / 4,
    }
    expected |= {
        "repeated_word_share": 5 / 8,
        "commonest_word_share": 1 / 2,
        "stutter_share": 1 / 4,
    }
    expected |= {
        "repeated_triple_share": 1 / 4,
        "line_length": 12,
        "repeated_line_share": 1 / 2,
    }
    assert {name: signals[name] for name in expected} == pytest.approx(expected)


def test_handles_edge_case_rows(spark, labelled, either_size):
    rows = [*corpora.make_edge_case_documents(), *labelled]
    docs_df = corpora.with_conflicting_columns(documents(spark, rows))
    labels = [(doc_id, int((doc_id - 100) % 3 > 0)) for doc_id, _ in labelled[:200]]
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, [*labels, *labels[:9], (None, 1), (1, None), (2, 5), (999, 0)]
        ),
    )
    scored = score_quality(docs_df, model).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert scored[0] == scored[1] and scored[4].score == scored[5].score
    assert [row.predicted for row in scored[-100:]] == [
        int(n % 3 > 0) for n in range(200, 300)
    ]
    expected = [
        row
        for row, scored_row in zip(rows, scored, strict=True)
        if scored_row.predicted
    ]
    corpora.assert_only_filtered(drop_low_quality(docs_df, model), expected)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, labelled):
    docs_df = documents(spark, labelled)
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(100, 400)])
    first, second = (
        fit_quality_model(df, labels_df, max_rows=20)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert all(len(edges) < 20 for edges in first.edges)
    assert all(
        np.array_equal(a.table, b.table)
        for a, b in zip(first.terms, second.terms, strict=True)
    )


def test_latest_saved_model_reproduces_scores_on_unseen_documents(
    spark, labelled, tmp_path
):
    unseen_df = documents(spark, corpora.make_edge_case_documents())
    for labels in (
        [],
        [(doc_id, int((doc_id - 100) % 3 > 0)) for doc_id, _ in labelled],
    ):
        model = fit_quality_model(
            documents(spark, labelled), make_labels_df(spark, labels)
        )
        save_quality_model(spark, model, str(tmp_path))
        loaded = load_quality_model(spark, str(tmp_path))
        assert (
            score_quality(unseen_df, loaded).collect()
            == score_quality(unseen_df, model).collect()
        )


def test_handles_empty_input(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert_rows_equal(
        score_quality(documents(spark, [(1, "anything")]), model), [(1, 0.5, 1)]
    )
    assert_rows_equal(score_quality(documents(spark, []), model), [])


def test_query_is_accurate_on_holdout_without_label_leakage(spark, tables, tmp_path):
    scored = queries.quality_scores(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    true_labels = {row["doc_id"]: row["quality"] for row in read_rows(tables, "labels")}
    holdout_rows = [row for row in scored if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in holdout_rows])
        > 0.95
    )

    flipped_label = F.when(in_fold(*QUALITY_HOLDOUT), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_corpus_table(spark, tables, "labels").withColumn(
        "quality", flipped_label
    )
    data_dir = corpora.write_source_tables(
        tmp_path,
        labels=labels_df,
        documents=read_corpus_table(spark, tables, "documents"),
    )
    assert_rows_equal(queries.quality_scores(spark, data_dir), scored)
