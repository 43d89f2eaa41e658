"""Tests that check statistics and text quality metrics against their definitions."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tallyworks.operators.statistics import (
    approx_cutoffs,
    approx_medians,
    exact_medians,
    modes,
)
from tallyworks.operators.text_metrics import compute_text_metrics
from tests.support import assert_rows_equal


@pytest.mark.parametrize("rows", [1, 4, 30_000, 30_001])
def test_exact_medians(spark, rows):
    id_col = F.col("id")
    columns = {
        "square": id_col * id_col,
        "flag": id_col % 2,
        "sparse": F.when(id_col % 3 == 0, -id_col),
    }
    df = spark.range(rows).withColumns({**columns, "absent": F.lit(None).cast("int")})
    ids = range(rows)
    values = {
        "square": [n * n for n in ids],
        "flag": [n % 2 for n in ids],
        "sparse": range(0, -rows, -3),
    }
    expected = [
        (name, float(statistics.median(column))) for name, column in values.items()
    ]
    assert_rows_equal(exact_medians(df, [*columns, "absent"]), expected)


def test_approx_quantiles_are_within_rank_error_tolerance(spark):
    df = spark.range(100_000, numPartitions=8).select(
        (F.col("id") * 7919 % 100_000).cast("double").alias("score")
    )
    (median,) = approx_medians(df, ["score"]).collect()
    assert median.value_count == 100_000 and abs(median.approx_median - 50_000) <= 100
    for row in approx_cutoffs(df, "score", [5, 50]).collect():
        assert (
            row.reached == 100_000 - row.cutoff
            and abs(row.reached - 1000 * row.percent) <= 100
        )
    assert_rows_equal(approx_cutoffs(df.limit(0), "score", [5]), [(5, 0, None, 0)])


def test_mode_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(value,) for value in ["b", "a", "b", "a", "A", None, None, None]],
        "text string",
    )
    assert_rows_equal(modes(df, ["text"]), [("text", "a")])


def compute_text_scores(spark, pairs):
    return compute_text_metrics(
        spark.createDataFrame(pairs, "guess string, target string"), "guess", "target"
    )


def test_text_scores_match_hand_computed_values(spark):
    assert_rows_equal(
        compute_text_scores(spark, [("a b c d", "a b c d e")]), [(1, 0, 0.0, 77.88)]
    )
    assert_rows_equal(
        compute_text_scores(spark, [("A b c d ", "a b c d"), ("", " "), ("x", "y")]),
        [(3, 2, 66.67, 0.0)],
    )
    assert_rows_equal(compute_text_scores(spark, []), [(0, 0, None, None)])


def test_bleu_clips_ngram_counts_per_pair(spark):
    rng = random.Random(2)
    pairs = [
        [rng.choices("abA", k=rng.randrange(length_limit)) for length_limit in (12, 16)]
        for _ in range(120)
    ]

    def count_ngrams(tokens, n):
        return Counter(
            tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)
        )

    precisions = [
        sum(
            (count_ngrams(candidate, n) & count_ngrams(reference, n)).total()
            for candidate, reference in pairs
        )
        / sum(count_ngrams(candidate, n).total() for candidate, _ in pairs)
        for n in range(1, 5)
    ]
    candidate_length, reference_length = (
        sum(map(len, corpus)) for corpus in zip(*pairs, strict=True)
    )
    expected_bleu = (
        100
        * statistics.geometric_mean(precisions)
        * min(1, math.exp(1 - reference_length / candidate_length))
    )
    assert compute_text_scores(
        spark, [tuple(map(" ".join, pair)) for pair in pairs]
    ).first().bleu == round(expected_bleu, 2)
