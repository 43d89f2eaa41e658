"""Tests for line deduplication against a sequential reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import joins, queries, sql
from tallyworks.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    assert_only_filtered,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
    write_source_tables,
)
from tests.support import assert_matches_sql, assert_rows_equal, capture_checkpoints


def reference_line_dedup(rows, window=3):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank_indices) - window + 1):
            window_indices = non_blank_indices[start : start + window]
            content = tuple(lines[i].strip() for i in window_indices)
            if content in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(content)
        cleaned[doc_id, text] = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return [(row[0], cleaned[row]) for row in rows]


def make_random_rows(seed):
    rng = random.Random(seed)
    lines = ["a", "b", "c", "d", "e", " a\r", "A", "", "\N{NO-BREAK SPACE}", "ab"]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(-20, 60)
    ]


def test_removes_repeated_lines_and_reports_spans(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\n\n c \nd\ny\nb\nc\nd",
        "a\nb",
        "ab\nc\nd",
        "z\nz\nz\nz\nz",
        "a\nb\nc\nb\nc\nd",
    ]
    deduplicated_df = remove_repeated_lines(
        documents(spark, enumerate(texts)), spans_column="gone"
    )
    expected = [
        (texts[0], []),
        ("x\ny", [(1, 5), (7, 9)]),
        (texts[2], []),
        (texts[3], []),
    ]
    assert_rows_equal(
        deduplicated_df.drop("doc_id"), [*expected, ("z", [(1, 4)]), ("", [(0, 5)])]
    )


@pytest.mark.parametrize("window", [1, 3])
def test_matches_reference_on_highly_repetitive_text(spark, either_size, window):
    rows = make_random_rows(window)
    assert_rows_equal(
        remove_repeated_lines(documents(spark, rows), window),
        reference_line_dedup(rows, window),
    )


def test_handles_edge_case_rows(spark, either_size):
    rows = [*make_edge_case_documents(), (20, "same line\n" * 50_000)]
    assert_only_filtered(
        remove_repeated_lines(with_conflicting_columns(documents(spark, rows))),
        reference_line_dedup(rows),
    )


def test_handles_empty_input(spark):
    assert_rows_equal(remove_repeated_lines(documents(spark, [])), [])


def test_plan_contains_no_python_udfs(spark, monkeypatch, capsys):
    checkpoints = capture_checkpoints(monkeypatch, spark)
    for df in (
        remove_repeated_lines(documents(spark, make_random_rows(0))),
        *checkpoints,
    ):
        df.explain()
    plan = capsys.readouterr().out
    assert "xxhash64" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, split_everything):
    df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("passage")
    )
    joined_df = joins.salted_join(
        df, df.groupBy("passage").count(), "passage", "count", deal_by="id"
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.col("count") == 10_000))
        .collect()
    )
    assert [sum(row[column] for row in partition_counts) for column in (1, 2)] == [
        30_000,
        10_000,
    ]
    assert max(row[2] for row in partition_counts) < 10_000 / 2


def test_query_matches_reference_sql(spark, tables, tmp_path):
    edge_case_dir = write_source_tables(
        tmp_path, documents=documents(spark, [*make_random_rows(2), (99, None)])
    )
    for data_dir in (edge_case_dir, tables):
        assert_matches_sql(
            queries.deduplicated_lines(spark, data_dir),
            sql.DEDUPLICATED_LINES,
            data_dir,
        )
