"""Tests for chat moderation, model requests and answers. All chat turns are synthetic."""

import json

from tallyworks.plans.chat import jobs, queries, sql
from tallyworks.plans.chat.messages import REFUSAL_MESSAGE
from tallyworks.streaming.chat import moderate_arrivals
from tests import odd_rows
from tests.support import append_parquet_file, assert_matches_sql, assert_rows_equal


def test_moderation_matches_sql(spark, odd_tables, tables):
    for data_dir in (odd_tables, tables):
        assert_matches_sql(
            queries.chat_moderate(spark, data_dir), sql.CHAT_MODERATE, data_dir
        )


def test_requests_match_allowed_messages(spark, odd_tables):
    requests_df = queries.chat_requests(spark, odd_tables)
    allowed_sql = (
        f"SELECT conv_id, turn, message FROM ({sql.CHAT_MODERATE}) WHERE NOT blocked"
    )
    assert_matches_sql(requests_df.drop("request"), allowed_sql, odd_tables)
    for row in requests_df.collect():
        assert json.loads(row.request)["messages"][1:] == [
            {"role": "user", "content": row.message}
        ]


def test_answers_use_stored_responses(spark, tmp_path):
    texts = ["Cats?", "Natural SELECTION", "retried", "failed", "pending", " "]
    turns = [
        {"conv_id": 1, "turn": turn or None, "role": "user", "text": text}
        for turn, text in enumerate(texts)
    ]
    append_parquet_file(tmp_path, "conversations", turns)
    body = json.dumps({"choices": [{"message": {"content": "Yes."}}]})
    responses = [
        (1, None, 200, body),
        (1, 1, 200, body),
        (1, 2, 500, None),
        (1, 2, 200, body),
        (1, 3, 429, ""),
    ]
    spark.createDataFrame(responses, jobs.RESPONSES_SCHEMA).write.parquet(
        str(tmp_path / "responses")
    )

    answers_df = jobs.ask(
        spark, str(tmp_path), str(tmp_path / "responses"), str(tmp_path)
    )
    expected = [
        (None, 200, "Yes."),
        (1, None, REFUSAL_MESSAGE),
        (2, 200, "Yes."),
        (3, 429, "Error: 429"),
        (4, None, None),
    ]
    assert_rows_equal(answers_df.select("turn", "status", "response"), expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "requests")).select("turn"),
        [(None,), (2,), (3,), (4,)],
    )


def test_stream_resumes_without_duplicating_rows(spark, tmp_path):
    turns = odd_rows.conversations()
    for batch in (turns[:40], turns[40:], []):
        append_parquet_file(tmp_path, "conversations", batch)
        result_df = moderate_arrivals(
            spark, str(tmp_path), str(tmp_path / "out"), queries.STRICT_KEYWORDS
        )
        assert_matches_sql(result_df, sql.CHAT_MODERATE, tmp_path)


def test_stream_reads_single_file_table(spark, small_tables):
    assert_matches_sql(
        queries.chat_moderate_stream(spark, small_tables),
        sql.CHAT_MODERATE,
        small_tables,
    )
