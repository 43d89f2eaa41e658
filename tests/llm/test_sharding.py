"""Tests for sharding, checked against a per-item best-fit-decreasing reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.best_fit import best_fit_decreasing, fit_into
from tallyworks.llm.sharding import shard_by_capacity, write_shards
from tallyworks.sources.tables import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
    write_source_tables,
)
from tests.support import assert_rows_equal, read_rows


def reference_best_fit(sizes, capacity):
    free_space, bins = [], []
    for size in sorted(sizes, reverse=True):
        _, bin_id = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (bin_id == len(free_space))
        free_space[bin_id] -= size
        bins.append(bin_id)
    return bins


def get_bin_assignments(packing, num_items):
    runs = zip(packing.bins, pairwise([*packing.starts, num_items]), strict=True)
    return [bin_id for bin_id, (start, end) in runs for _ in range(start, end)]


def compute_bin_loads(bins, sizes):
    loads = Counter()
    for bin_id, size in zip(bins, sizes, strict=True):
        loads[bin_id] += size
    return [loads[bin_id] for bin_id in range(len(loads))]


@pytest.mark.parametrize("largest", [6, 60, 130])
def test_histogram_packing_matches_per_item_reference(largest):
    rng = random.Random(largest)
    sizes = [rng.randint(1, largest) for _ in range(1500)]
    assert get_bin_assignments(
        best_fit_decreasing(Counter(sizes).items(), 100), len(sizes)
    ) == reference_best_fit(sizes, 100)


def test_tree_stays_balanced_when_bins_open_in_sorted_order():
    sizes = [*range(20_001, 30_001), *range(10_000, 20_000)]
    assert (
        best_fit_decreasing([(size, 1) for size in sizes], 40_000).bin_count == 10_000
    )


def test_plan_size_is_bounded_by_distinct_sizes_and_bin_count():
    rng, capacity = random.Random(1), 2**36
    histogram = [
        (size, rng.randrange(10**6, 10**7))
        for size in rng.sample(range(1, 50_000), 1000)
    ]
    packing = best_fit_decreasing(histogram, capacity)
    assert packing.starts[-1] > 10**9
    assert (
        len(packing.starts)
        <= len(histogram) + packing.bin_count * capacity.bit_length()
    )


def test_oversized_item_gets_own_bin_and_other_bins_are_balanced():
    rng = random.Random(1)
    sizes = sorted([100_000, *(rng.randint(1, 400) for _ in range(1000))], reverse=True)
    first, *others = compute_bin_loads(
        get_bin_assignments(fit_into(Counter(sizes).items(), 8), len(sizes)), sizes
    )
    assert first == 100_000 and len(others) == 7 and max(others) - min(others) < 20


@pytest.mark.parametrize(
    ("items", "counts"), [(3, [1] * 3), (9, [2] + [1] * 7), (100, [13] * 4 + [12] * 4)]
)
def test_equal_sized_items_are_distributed_evenly(items, counts):
    assert (
        compute_bin_loads(
            get_bin_assignments(fit_into([(10, items)], 8), items), [1] * items
        )
        == counts
    )


def test_packs_groups_into_fixed_capacity_shards(
    spark, either_size, split_everything, tmp_path
):
    rng = random.Random(2)
    rows = [
        (
            n % 150,
            rng.choice([None, 0, rng.randrange(60)]),
            rng.choice([None, -1, *range(9)]),
        )
        for n in range(300)
    ]
    df = with_conflicting_columns(
        create_local_df(spark, "id int, topic int, bytes int", rows)
    )
    df = df.withColumn("shard", F.lit("replaced"))
    sharded_df = shard_by_capacity(
        df, F.col("topic"), F.col("bytes"), F.col("id"), capacity=40
    )
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert_rows_equal(
        [row[:-2] for row in written_rows],
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
    )

    groups, slots = Counter(), defaultdict(list)
    for row in written_rows:
        groups[row.topic, row.shard] += max(row.bytes or 0, 0)
        slots[row.shard].append(row.slot)
    sizes = [max(size, 1) for size in groups.values()]
    assert len(groups) == len({topic for _, topic, _ in rows})
    assert compute_bin_loads(
        [shard for _, shard in groups], sizes
    ) == compute_bin_loads(reference_best_fit(sizes, 40), sorted(sizes, reverse=True))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_query_balances_shard_sizes_and_colocates_duplicates(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tables, "documents")}
    rows = queries.document_shards(spark, tables).collect()
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = compute_bin_loads(
        [row.shard for row in rows], [row.size for row in rows]
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.002 * min(shard_sizes)


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_query_handles_edge_cases(spark, tmp_path, rows):
    result = queries.document_shards(
        spark, write_source_tables(tmp_path, documents=documents(spark, rows))
    ).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        [row[:4] for row in result],
        [
            (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
            for doc_id, data in contents
        ],
    )
    assert len({(row.shard, row.slot) for row in result}) == len(rows) and all(
        0 <= row.shard < 8 for row in result
    )
