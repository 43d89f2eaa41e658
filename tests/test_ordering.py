"""Tests that check running windows, ranking, as-of joins and intervals against reference implementations."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyworks.operators import ranking, word_lists
from tallyworks.operators.intervals import select_non_overlapping, min_active_value
from tallyworks.operators.joins import asof_join
from tallyworks.operators.running import (
    MIN_SLICE_ROWS_SETTING,
    LastNonNull,
    SplitWindow,
    RunningSum,
    row_number,
    running,
)
from tests.support import assert_rows_equal, capture_checkpoints, settings


def test_split_window_matches_native_window(spark, split_everything):
    rng = random.Random(1)
    keys = ["hot"] * 80 + [None] * 40 + [f"cold{n}" for n in range(40)]
    times = [None, 1, 1, 2]
    rows = [
        (rng.choice(keys), rng.choice(times), n, rng.choice([None] * 9 + [n]))
        for n in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, time int, id int, value int")
    window = SplitWindow.fit(df, ["key"], ["time", "id"])
    assert window.most_cuts > 4

    value = F.col("value")
    steps = {"sum": RunningSum(value), "previous": LastNonNull(value, before=True)}, {
        "sums": RunningSum(F.col("sum"), before=True)
    }
    native_window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = native_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = (
        df.withColumns(
            {
                "sum": F.sum(value).over(native_window),
                "previous": F.last(value, True).over(preceding_window),
            }
        )
        .withColumn("sums", F.sum("sum").over(preceding_window))
        .fillna(0, ["sum", "sums"])
    )
    assert_rows_equal(window.running(df, *steps), expected_df.collect())


def test_hot_key_with_tied_timestamps_is_split_across_partitions(
    spark, split_everything
):
    df = spark.range(20_000).select(
        "id", F.lit("hot").alias("key"), F.lit(0).alias("time")
    )
    numbered_df = running(df, ["key"], ["time", "id"], place=row_number(first=0))
    partition_counts = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("place") == F.col("id")))
        .collect()
    )
    assert sum(correct_count for _, correct_count in partition_counts) == 20_000
    assert max(correct_count for _, correct_count in partition_counts) < 20_000 / 3


def test_running_total_checkpoints_input_once(spark, split_everything, monkeypatch):
    checkpoints = capture_checkpoints(monkeypatch, spark)
    running(
        spark.range(1000).selectExpr("id", "0 AS key", "'wide' AS payload"),
        ["key"],
        ["id"],
        place=row_number(),
    )
    assert (
        len(checkpoints) > 1 and sum("payload" in df.columns for df in checkpoints) == 1
    )


def test_split_window_scales_to_thousands_of_boundaries(spark, split_everything):
    df = spark.range(60_000).select("id", F.lit("hot").alias("key"))
    large_cluster_conf = {
        "spark.sql.shuffle.partitions": "5000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(spark, large_cluster_conf):
        window = SplitWindow.fit(df, ["key"], ["id"])
    assert window.most_cuts > 16_384
    numbered_df = window.running(
        df,
        {"place": row_number()},
        {"previous": LastNonNull(F.col("place"), before=True)},
    )
    assert numbered_df.filter("previous = id").count() == 59_999


def test_positions_and_cumulative_counts(spark, either_layout):
    rows = [(n, n % 7, n % 3) for n in range(200)]
    df = spark.createDataFrame(rows, "id int, score int, weight int")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    order_by = [F.desc("score"), "id"]
    assert_rows_equal(
        ranking.with_position(df, order_by, total="n"),
        [(*row, n, 200) for n, row in enumerate(sorted_rows, 1)],
    )
    sums = list(itertools.accumulate(row[2] for row in sorted_rows))
    expected = [
        (*row, running_total, sums[-1])
        for row, running_total in zip(sorted_rows, sums, strict=True)
    ]
    assert_rows_equal(
        ranking.with_cumulative_counts(df, order_by, so_far="weight"), expected
    )


@pytest.mark.parametrize(
    ("rows", "percent", "flagged"), [(0, 20, 0), (3, 20, 1), (15, 20, 3), (180, 35, 63)]
)
def test_top_percent_flags_exact_row_count(spark, rows, percent, flagged):
    top_df = ranking.flag_top_percent(spark.range(rows), ["id"], percent).filter(
        "flagged"
    )
    assert sorted(row.id for row in top_df.collect()) == list(range(flagged))


def test_samples_and_splits_are_independent_of_partitioning(spark):
    hash_ordered_ids = sorted(
        range(50), key=lambda n: hashlib.md5(f"42:{n}".encode()).hexdigest()
    )
    df = spark.range(50).repartition(5)
    assert_rows_equal(
        ranking.sample_rows(df, "id", 7),
        zip(hash_ordered_ids[:7], range(1, 8), strict=True),
    )
    assert_rows_equal(
        ranking.random_split(df, "id"),
        [(n, "test" if n in hash_ordered_ids[:15] else "train") for n in range(50)],
    )
    test_df = ranking.ordered_split(df, [F.desc("id")]).filter("data_split = 'test'")
    assert sorted(row.id for row in test_df.collect()) == list(range(10))
    assert [
        df.filter(ranking.in_first_percent(df, ["id"], percent)).count()
        for percent in (1, 81)
    ] == [0, 40]


def test_asof_join(spark, either_layout):
    rng = random.Random(2)
    keys = ["a", "a", "a", "b", None]
    times = [None, *range(12)]
    left_rows = [(rng.choice(keys), rng.choice(times)) for _ in range(60)]
    right_rows = [
        (rng.choice(keys), rng.choice(times), n, rng.choice([None, n]))
        for n in range(40)
    ]

    def lookup_asof(key, time):
        candidates = [
            row
            for row in right_rows
            if None not in (key, time, row[1]) and row[0] == key and row[1] <= time
        ]
        return max(candidates)[3] if candidates else None

    left_df = spark.createDataFrame(left_rows, "key string, asked int")
    right_df = spark.createDataFrame(
        right_rows, "key string, known int, version int, value int"
    )
    joined_df = asof_join(
        left_df, right_df, ["key"], "asked", "known", ["value"], tiebreak=["version"]
    )
    assert_rows_equal(joined_df, [(*row, lookup_asof(*row)) for row in left_rows])


def test_select_non_overlapping_prefers_earliest_start(spark, either_layout):
    rng = random.Random(3)
    intervals = [("busy", start, start + rng.randint(1, 9)) for start in range(60)]
    intervals += [
        ("blocked", 0, 2),
        ("blocked", 1, None),
        ("blocked", 2, None),
        ("blocked", 3, 4),
        ("single", 5, None),
    ]
    expected, last_end_by_key = [], {}
    for key, start, end in intervals:
        if start >= last_end_by_key.get(key, 0):
            expected.append((key, start, end))
            last_end_by_key[key] = end or float("inf")
    df = spark.createDataFrame(intervals, "key string, start int, end int")
    assert_rows_equal(select_non_overlapping(df, ["key"], "start", "end"), expected)


def test_min_active_value(spark, either_layout):
    rng = random.Random(4)
    timestamps = rng.sample(range(1000), 120)
    intervals = [
        (
            rng.choice("aaab"),
            min(pair),
            rng.choice([max(pair)] * 9 + [None]),
            rng.randrange(50),
        )
        for pair in zip(timestamps[::2], timestamps[1::2], strict=True)
    ]
    intervals.append(("c", 1, 2, 7))

    def get_expected_min(key, ts):
        return min(
            (
                v
                for k, start, end, v in intervals
                if k == key and start <= ts < (end or 1000)
            ),
            default=None,
        )

    expected = [
        (key, ts, get_expected_min(key, ts))
        for key, *bounds, _ in intervals
        for ts in bounds
        if ts is not None
    ]
    df = spark.createDataFrame(intervals, "key string, start int, end int, value int")
    assert_rows_equal(min_active_value(df, ["key"], "start", "end", "value"), expected)


def apply_edits(words, edits):
    for edit in edits:
        words = (
            words[:-1]
            if edit is None
            else words if words[-1:] == [edit] else [*words, edit]
        )
    return words


def test_compacted_edits_are_equivalent_to_original_edits(spark):
    edit_sequences = [
        (edits,) for edits in itertools.product(["a", "b", None], repeat=7)
    ]
    df = spark.createDataFrame(edit_sequences, "edits array<string>")
    for edits, compacted in df.withColumn(
        "short", word_lists.compact_edits(F.col("edits"))
    ).collect():
        for words in ([], ["a"], ["b", "a"], ["a", "c", "b"]):
            assert apply_edits(words, compacted) == apply_edits(words, edits)


def test_long_word_lists_are_built_from_chunks(spark):
    rng = random.Random(5)
    undo_weights = {"growing": 0.1, "balanced": 2, "shrinking": 5}
    edits_by_key = {
        key: rng.choices(["a", "b", "c", None], [1, 1, 1, weight], k=1500)
        for key, weight in undo_weights.items()
    }
    edits_by_key["growing"][998:1003] = ["a", "b", None, None, None]
    rows = [
        (key, position, [edit])
        for key, edits in edits_by_key.items()
        for position, edit in enumerate(edits)
    ]
    df = spark.createDataFrame(rows, "key string, place int, edits array<string>")
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "250"}):
        chunks_df = word_lists.build_edit_chunks(df, ["key"], "place", F.col("edits"))
    expected_lists = {
        key: apply_edits([], edits) for key, edits in edits_by_key.items()
    }
    assert_rows_equal(
        word_lists.build_final_lists(chunks_df, ["key"]), expected_lists.items()
    )
    expected_tails = [
        (key, len(words), words[-10:]) for key, words in expected_lists.items()
    ]
    assert_rows_equal(word_lists.get_list_tails(chunks_df, ["key"], 10), expected_tails)
