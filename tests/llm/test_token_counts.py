"""Tests for unigram token counts, checked against brute-force enumeration and the ``tokenizers`` library."""

import itertools
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F
from tokenizers import models

from tallyworks.functions.text import WHITE_SPACE
from tallyworks.llm import queries
from tallyworks.llm.token_counts import (
    STORED_DEPTH,
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
    pre_token_counts,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_rows

SMALL_VOCAB = {
    "a": -2.0,
    "b": -3.0,
    "ab": -5.0,
    "ba": -1.0,
    "aab": -6.0,
    "bbb": -10.0,
    "abab": -4.0,
}


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.load()


@pytest.fixture(scope="module")
def library_counts(vocabulary):
    byte_pieces = [(f"<0x{value:02X}>", 0.0) for value in range(256)]
    model = models.Unigram(
        [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()],
        0,
        byte_fallback=True,
    )

    def compute_counts(rows):
        for doc_id, text in rows:
            words = (
                re.split(rf"(?<=[^\x00-\x20{WHITE_SPACE}])(?=[\t-\r ])", f" {text}")
                if text
                else []
            )
            yield doc_id, len((text or "").encode()), sum(
                len(model.tokenize(word)) for word in words
            )

    return compute_counts


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece in SMALL_VOCAB:
        if word.startswith(piece):
            yield from (
                [piece, *rest] for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_trie_finds_optimal_segmentation_and_scores_each_prefix_once():
    trie = PrefixTrie(UnigramVocabulary(SMALL_VOCAB))
    for length in (7, 3, 5):
        for word in map("".join, itertools.product("ab", repeat=length)):
            best = min(
                enumerate_segmentations(word),
                key=lambda pieces: (-sum(map(SMALL_VOCAB.get, pieces)), len(pieces)),
            )
            assert trie.insert(word) == len(best)
    assert trie.nodes == 2**8 - 2
    assert trie.insert("ba€ba") == 5


@pytest.mark.parametrize(
    "length", [STORED_DEPTH - 1, STORED_DEPTH, STORED_DEPTH + 1, 20_000]
)
def test_long_word_is_fully_segmented_in_bounded_memory(
    vocabulary, library_counts, length
):
    parts = random.Random(length).choices(
        ["inter", "national", "é", "漢", "😀", "q", "-" * 20], k=length
    )
    word = "".join(parts)[:length]
    trie = PrefixTrie(vocabulary)
    tracemalloc.start()
    num_tokens = trie.insert(f" {word}")
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [(1, len(word.encode()), num_tokens)] == list(library_counts([(1, word)]))
    assert peak_bytes < 500_000


def test_count_tokens_handles_edge_cases(
    spark, either_size, vocabulary, library_counts
):
    rows = make_edge_case_documents()
    assert_rows_equal(
        count_tokens(with_conflicting_columns(documents(spark, rows)), vocabulary),
        library_counts(rows),
    )


def test_pre_token_counts_sum_to_corpus_token_count(spark, vocabulary, library_counts):
    rows = make_edge_case_documents()
    total_df = pre_token_counts(documents(spark, rows), vocabulary).agg(
        F.sum(F.col("count") * F.col("n_tokens"))
    )
    assert_rows_equal(
        total_df, [(sum(num_tokens for *_, num_tokens in library_counts(rows)),)]
    )


def test_empty_input_returns_no_counts(spark, vocabulary):
    assert_rows_equal(count_tokens(documents(spark, []), vocabulary), [])


def test_query_matches_tokenizers_library(spark, small_tables, library_counts):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_tables, "documents")
    ]
    assert_rows_equal(queries.token_counts(spark, small_tables), library_counts(rows))
