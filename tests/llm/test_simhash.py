"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import itertools
import random
import re
from collections import defaultdict

import pytest
import xxhash

from tallyworks.llm import queries
from tallyworks.llm.components import EDGE_SCHEMA, connected_components
from tallyworks.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tallyworks.sources.tables import create_local_df
from tests.llm.corpora import (
    assert_only_filtered,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return int.from_bytes(value.to_bytes(8), signed=True)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {frozenset(members) for members in components.values()}


def find_hamming_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    for component in find_connected_components(
        fingerprints, find_hamming_pairs(fingerprints, 4)
    ):
        members = [row for row in doc_fingerprints if row[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, min_doc_id) for member in members)


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(1, 1024), (4, 1024), (4, 8), (7, 16)]
)
def test_fingerprint_edges_give_same_components_as_brute_force(
    spark, distance, tile_size
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    values = {
        *centres,
        *(flip_bits(centre, distance + i % 2) for i, centre in enumerate(centres)),
    }
    values |= {
        flip_bits(centres[-1], rng.randrange(2 * distance + 2)) for _ in range(200)
    }
    # Add skew: a third of the fingerprints share their lowest segment but are otherwise dissimilar.
    values = {
        to_signed_int64(value)
        for value in values | {rng.getrandbits(26) << 22 for _ in range(500)}
    }
    df = create_local_df(spark, "fingerprint bigint", [(value,) for value in values])
    edges = build_fingerprint_edges(df, distance, tile_size).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_hamming_pairs(values, distance)
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    rows = [(1 << a | 1 << b,) for a, b in itertools.combinations(range(60), 2)]
    edges = build_fingerprint_edges(
        create_local_df(spark, "fingerprint bigint", rows)
    ).collect()
    assert len(
        find_connected_components([value for (value,) in rows], edges)
    ) == 1 and len(edges) < 20 * len(rows)


@pytest.mark.parametrize("links_per_task", [0, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(range(40)),
        *((-1, -leaf) for leaf in range(2, 200)),
        (900, 900),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    components = defaultdict(set)
    for node, label in connected_components(
        create_local_df(spark, EDGE_SCHEMA, edges), links_per_task
    ).collect():
        components[label].add(node)
    assert set(map(frozenset, components.values())) == find_connected_components(
        itertools.chain(*edges), edges
    )


def test_near_duplicate_groups_handles_edge_cases(spark, either_size):
    rows = make_edge_case_documents()
    rows.append((11, rows[-2][1] + " and a little more"))
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in reference_duplicate_groups(rows)
    ]
    assert_rows_equal(
        near_duplicate_groups(with_conflicting_columns(documents(spark, rows))),
        expected,
    )
    assert (11, 9) in [(doc_id, group_id) for doc_id, _, group_id in expected]


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_size):
    rows = make_edge_case_documents()
    expected = {row for row in rows if row[0] in (1, 2, 4, 7, -8, 2**62, 9, 10)}
    assert_only_filtered(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows))), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(near_duplicate_groups(documents(spark, [])), [])


def test_query_matches_brute_force(spark, small_tables):
    expected = reference_duplicate_groups(
        (row["doc_id"], row["text"]) for row in read_rows(small_tables, "documents")
    )
    assert_rows_equal(
        queries.near_duplicates(spark, small_tables),
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected],
    )
