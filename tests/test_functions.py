"""Tests for column expressions, using hand-computed expected values."""

import datetime as dt
import json
import sys

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import arrays, chat, dates, numbers, text
from tests.support import settings

NAN = float("nan")


def input_column():
    """Return the column that holds the values passed to ``evaluate``."""
    return F.col("value")


@pytest.fixture
def evaluate(spark):
    def run(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return run


def test_whitespace_matches_unicode_property():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    assert text.WHITE_SPACE == spaces


def test_strip_and_tokens_handle_whitespace_consistently(evaluate):
    padded = f"{text.WHITE_SPACE}a{text.WHITE_SPACE}b\x1c{text.WHITE_SPACE}"
    assert evaluate(text.strip(input_column()), "string", [padded, " ", None]) == [
        f"a{text.WHITE_SPACE}b\x1c",
        "",
        None,
    ]
    assert evaluate(text.tokens(input_column()), "string", [padded, "", None]) == [
        ["a", "b\x1c"],
        [],
        None,
    ]


def test_parse_flag(evaluate):
    truthy = ["TRUE", " true ", "1", "-7", "+010", "9" * 40]
    falsy = ["false", "0", "-00", "1.0", "yes", "1\n", "", None]
    assert evaluate(text.parse_flag(input_column()), "string", truthy + falsy) == [
        True
    ] * len(truthy) + [False] * len(falsy)
    assert evaluate(
        text.parse_flag(input_column()), "boolean", [True, False, None]
    ) == [True, False, False]


def test_contains_any_matches_literal_substrings(evaluate):
    matches = evaluate(
        text.contains_any(input_column(), ["Election", "a.c"]),
        "string",
        ["Natural SELECTION", "abc", "A.C"],
    )
    assert matches == [True, False, True]
    assert evaluate(text.contains_any(input_column(), []), "string", ["anything"]) == [
        False
    ]


def test_canonical_phrase_reorders_and_deduplicates(evaluate):
    phrase = text.canonical_phrase(input_column(), ["i", "you", "go"], "fix: ")
    assert evaluate(phrase, "array<string>", [["go", "you", "go", "home"], []]) == [
        "fix: you go",
        "fix: ",
    ]


def test_parse_timestamp_returns_null_for_invalid_input(evaluate):
    invalid = [
        "",
        "2021-02-30 00:00:00",
        "2021-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2021-1-01 00:00:00",
        "2021-01-01",
    ]
    invalid += [
        "2021-01-01 00:00:00\n",
        "2021-01-01T00:00:00",
        "2021-01-01 00:00:60",
        None,
    ]
    parsed = evaluate(
        dates.parse_timestamp(input_column()),
        "string",
        ["2020-02-29 23:59:59", *invalid],
    )
    assert parsed == [dt.datetime(2020, 2, 29, 23, 59, 59)] + [None] * len(invalid)


def test_timestamps_ignore_daylight_saving(spark, evaluate):
    dst_gap_ts = dates.parse_timestamp(input_column())
    day_before = dates.parse_timestamp(F.lit("2021-03-13 14:30:00"))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        days_and_time = F.struct(
            dates.days_between(day_before, dst_gap_ts),
            dates.format_time_of_day(dst_gap_ts),
        )
        assert evaluate(days_and_time, "string", ["2021-03-14 02:30:00"]) == [
            (0.5, "02:30:00")
        ]


def test_year_and_week_returns_calendar_year_and_iso_week(evaluate):
    assert evaluate(
        F.array(*dates.year_and_week(input_column()).values()),
        "date",
        [dt.date(2010, 1, 1)],
    ) == [[2010, 53]]


def test_week_start(evaluate):
    sunday = dt.date(2021, 1, 3)
    saturday = dt.date(2021, 1, 9)
    assert evaluate(dates.week_start(input_column()), "date", [sunday, saturday]) == [
        sunday,
        sunday,
    ]
    assert evaluate(
        dates.week_start(input_column(), dates.MONDAY), "date", [sunday]
    ) == [dt.date(2020, 12, 28)]


def test_buckets_are_closed_on_the_right(evaluate):
    labels = evaluate(
        numbers.bucket_label(input_column(), {"S": 8, "M": 14}),
        "int",
        [-1, 0, 8, 9, 14, 15, None],
    )
    assert labels == [None, "S", "S", "M", "M", None, None]


def test_argmax_returns_first_maximum_and_requires_complete_scores(evaluate):
    scores = [[0.1, 0.4, 0.4], [0.5, 0.1], [0.5, None, 0.1], [0.5, NAN, 0.1], None]
    for data_type in ("array<float>", "array<double>"):
        assert evaluate(
            arrays.argmax_label(input_column(), "abc"), data_type, scores
        ) == ["b", None, None, None, None]


def test_one_hot_of_an_unseen_value_is_all_zeros(evaluate):
    encoded = arrays.one_hot(arrays.index_of(input_column(), ["a", "b", "c"]), 3)
    assert evaluate(encoded, "string", ["a", "c", "z", None]) == [
        [1, 0, 0],
        [0, 0, 1],
        [0, 0, 0],
        [0, 0, 0],
    ]


def test_chat_json(evaluate):
    # The message and response bodies are synthetic test data.
    message = 'é "quoted"\n\\'
    (request,) = evaluate(
        chat.build_request_json(input_column(), "m", "s"), "string", [message]
    )
    expected_messages = [
        {"role": "system", "content": "s"},
        {"role": "user", "content": message},
    ]
    assert json.loads(request) == {"model": "m", "messages": expected_messages}

    body = json.dumps(
        {
            "choices": [
                {"message": {"content": message}},
                {"message": {"content": "second"}},
            ]
        }
    )
    bodies = [body, '{"choices": []}', "{"]
    assert evaluate(
        chat.extract_response_text(F.lit(200), input_column()), "string", bodies
    ) == [message, None, None]
    assert evaluate(
        chat.extract_response_text(F.lit(429), input_column()), "string", [body]
    ) == ["Error: 429"]
