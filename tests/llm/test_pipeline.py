"""End-to-end tests for the corpus pipeline, using synthetic documents with one injected case per stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyworks.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    junk,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_source_tables,
)
from tests.support import assert_rows_equal


def write_pipeline_inputs(spark, data_dir, rows, labels=(), benchmark_items=()):
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return write_source_tables(
        data_dir,
        documents=docs_df,
        labels=create_local_df(spark, "doc_id bigint, quality int", labels),
        benchmark=create_local_df(
            spark, "item_id bigint, text string", benchmark_items
        ),
    )


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: prose(rng, rng.randrange(60, 400)) for doc_id in range(120)}
    clean[0] = prose(rng, 4000).replace("\n", " ")
    low_quality = {
        doc_id: junk(rng, rng.randrange(60, 400)) for doc_id in range(200, 260)
    }
    question = prose(rng, 24)
    unique_text = prose(rng, 200)
    injected = {
        300: f"{unique_text}\n{clean[1]}",
        301: f"{clean[0]} Ka.",
        302: f"{prose(rng, 100)} {question}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    data_dir = write_pipeline_inputs(
        spark,
        tmp_path,
        (clean | low_quality | injected).items(),
        labels,
        [(1, question)],
    )

    segments_df = corpus_pipeline.run_into(spark, data_dir, str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    after_line_dedup = injected | {300: unique_text}
    expected_by_stage = [
        injected,
        after_line_dedup,
        {300: unique_text, 302: injected[302]},
        {300: unique_text},
    ]
    for stage_df, expected in zip(stage_dfs, expected_by_stage, strict=True):
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        expected_rows = [
            (doc_id, text, len(text)) for doc_id, text in (clean | expected).items()
        ]
        assert_rows_equal(stage_df.select("doc_id", "text", "n_chars"), expected_rows)
    assert_rows_equal(
        segments_df.filter("start = 0").select("doc_id"),
        [(doc_id,) for doc_id in [*clean, 300]],
    )


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], []), (make_edge_case_documents(), [1, 2, 4, 7, 7, -8, 2**62, 9, 10])],
    ids=["empty", "odd"],
)
def test_handles_edge_case_rows_without_labels_or_benchmark(
    spark, tmp_path, rows, packed
):
    segments_df = corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, rows)
    )
    assert_rows_equal(
        segments_df.filter("start = 0").select("doc_id"),
        [(doc_id,) for doc_id in packed],
    )
