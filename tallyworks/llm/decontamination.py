"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were substituted.

Documents and items are tokenized into templates and split into sliding windows, which are joined on their hashes.
Windows that match at the same displacement form a passage. A window counts unless one of its substitutions conflicts
with the rest of the passage. Each text is templated with and without name slots, so case changes cannot hide a match.

Documents that share exactly the same windows with the benchmark are deduplicated before comparison. An instruction
that prefixes M items and is quoted in N documents therefore costs O(M + N) rather than O(M * N).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.blocks import iter_blocks, lengths_to_offsets
from tallyworks.llm.characters import SpanHasher
from tallyworks.llm.documents import (
    KEY_TYPE,
    valid_utf8_text,
    document_key,
    exclude_documents,
)
from tallyworks.llm.hash_filter import HashFilter
from tallyworks.llm.joins import salted_join
from tallyworks.llm.templates import NUMBER, WORD, TemplateTokenizer, TokenBlock
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.sources.workspace import materialize

_MATCH_METRICS = ("matched_tokens", "coverage", "changed_slots")
_WINDOW_KEY = ["template", "with_names"]
_PAIR_KEY = ["evidence", "item_key", "item_tokens"]
_PASSAGE_KEY = [*_PAIR_KEY, "displacement"]
_WINDOW_SCHEMA = f"""
    key {KEY_TYPE}, n_tokens bigint, with_names boolean, start bigint, template bigint,
    tokens array<struct<kind: int, value: bigint>>"""


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Attributes:
        window: Tokens per window. A shorter item forms a single window.
        min_words: Minimum number of words in a template. A window with fewer matches only if its template still
            matches when extended to this many words, or if its values are identical. Items with fewer tokens than
            this are too ambiguous and never match.
        min_tokens: Minimum number of item tokens covered by consistent windows. Shorter items must be fully covered.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13


class ContaminationMatches(NamedTuple):
    """Matches normalized into two tables on ``evidence``, a 128-bit digest of a text's windows found in the benchmark.

    Attributes:
        suspects: The ``key`` and ``evidence`` of each document that shares at least one window with the benchmark.
        leaks: The matched items for each ``evidence``, with the columns of :func:`find_leaks`.
    """

    suspects: DataFrame
    leaks: DataFrame


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``item_id``, ``matched_tokens``, ``coverage`` (the matched fraction of the item) and
    ``changed_slots`` (the number of substituted item values). Items with identical text are reported once, under
    their smallest id. Duplicate rows are also reported once. Null and empty texts never match.
    """
    candidates, leaks = compare_with_benchmark(docs, benchmark, rule)
    return candidates.join(leaks, "evidence").select(
        "key.doc_id", "item_id", *_MATCH_METRICS
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the longest match (see :func:`find_leaks`) for each row.

    Ties are broken by the smallest item id. Clean documents, including null and empty ones, get a null ``item_id``
    and zero metrics. If the benchmark is empty, all documents are clean.
    """
    flagged = docs.select(document_key()).join(
        _find_contaminated_docs(docs, benchmark, rule), "key", "left"
    )
    return flagged.select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "match.item_id",
        *(F.zeroifnull(F.col("match")[name]).alias(name) for name in _MATCH_METRICS),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null texts, empty texts and clean duplicate rows are kept unchanged."""
    return exclude_documents(docs, _find_contaminated_docs(docs, benchmark, rule))


def compare_with_benchmark(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> ContaminationMatches:
    """Return the same matches as :func:`find_leaks` without expanding them into document-item pairs."""
    items = benchmark.groupBy(valid_utf8_text()).agg(F.min("item_id").alias("doc_id"))
    item_windows = broadcast_if_small(_extract_item_windows(items, rule))
    shared_windows = materialize(
        _with_evidence_digest(
            _extract_candidate_windows(docs, item_windows, rule).join(
                item_windows, _WINDOW_KEY, "left_semi"
            )
        )
    )

    matches = (
        shared_windows.drop("key")
        .distinct()
        .alias("doc")
        .join(item_windows.alias("item"), _WINDOW_KEY)
    )
    passages = _filter_consistent_windows(_explode_slots(matches)).groupBy(
        *_PASSAGE_KEY
    )
    passages = passages.agg(
        _collect_array_union(F.sequence("first", "last")).alias("covered"),
        F.size(_collect_array_union(F.col("exchanges"))).alias("changed"),
    )
    pairs = passages.groupBy(*_PAIR_KEY).agg(
        F.size(_collect_array_union(F.col("covered"))).alias("matched_tokens"),
        F.max("changed").alias("changed_slots"),
    )
    leaks = pairs.filter(
        F.col("matched_tokens") >= F.least("item_tokens", F.lit(rule.min_tokens))
    ).select(
        "evidence",
        F.col("item_key.doc_id").alias("item_id"),
        "matched_tokens",
        (F.col("matched_tokens") / F.col("item_tokens")).alias("coverage"),
        "changed_slots",
    )
    return ContaminationMatches(
        shared_windows.filter(F.col("start") == 0).select("key", "evidence").distinct(),
        leaks,
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return the ``key``, ``n_items`` and longest ``match`` of each contaminated document."""
    candidates, leaks = compare_with_benchmark(docs, benchmark, rule)
    match = F.struct("item_id", *_MATCH_METRICS)
    longest_match = F.min_by(match, F.struct(-F.col("matched_tokens"), match)).alias(
        "match"
    )
    leak_stats = leaks.groupBy("evidence").agg(
        F.count("*").alias("n_items"), longest_match
    )
    leak_stats = materialize(
        leak_stats.join(
            candidates.groupBy("evidence").agg(F.count("*").alias("documents")),
            "evidence",
        )
    )
    return salted_join(candidates, leak_stats, "evidence", "documents", deal_by="key")


def _with_evidence_digest(windows: DataFrame) -> DataFrame:
    """Make ``start`` relative to the document's first window and add a digest of all its windows as ``evidence``."""
    by_document = Window.partitionBy("key")
    rebased = (
        windows.drop("n_tokens")
        .distinct()
        .withColumn("start", F.col("start") - F.min("start").over(by_document))
    )
    digest_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), *_WINDOW_KEY, "start", "tokens"))
        .over(by_document)
        .alias(half)
        for half in ("high", "low")
    ]
    return rebased.withColumn("evidence", F.struct(*digest_halves))


def _collect_array_union(arrays: Column) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _explode_slots(matches: DataFrame) -> DataFrame:
    """Explode matched windows to one row per slot, with its item position (``place``) and ``old`` and ``new`` values.

    A window without slots produces a single row with nulls in these columns.
    """
    tokens = F.col("item.tokens")
    start = F.col("item.start")

    def align_token(token: Column, index: Column) -> Column:
        old = token.value.alias("old")
        new = F.col("doc.tokens")[index].value.alias("new")
        return F.struct(
            (start + index).alias("place"), token.kind.alias("kind"), old, new
        )

    windows = matches.select(
        "evidence",
        F.col("item.key").alias("item_key"),
        F.col("item.n_tokens").alias("item_tokens"),
        (F.col("doc.start") - start).alias("displacement"),
        "with_names",
        start.alias("first"),
        (start + F.size(tokens) - 1).alias("last"),
        F.filter(
            F.transform(tokens, align_token), lambda token: token.kind != WORD
        ).alias("slots"),
    )
    # Every aggregation up to the passage level includes the passage key, so they all reuse this shuffle.
    return (
        windows.repartition(*_PASSAGE_KEY)
        .select("*", F.inline_outer("slots"))
        .drop("slots")
    )


def _filter_consistent_windows(slots: DataFrame) -> DataFrame:
    """Return the windows with no conflicting slots, with their substitutions in ``exchanges``.

    Each item value may have one replacement per passage: the one used in more than half of its positions.
    Distinct names and units must remain distinct, so any that map to the same replacement all conflict.
    An unchanged slot never conflicts, so verbatim windows always count.
    """

    def count_positions(*value_cols: str) -> Column:
        return F.size(
            F.collect_set("place").over(
                Window.partitionBy(*_PASSAGE_KEY, "kind", *value_cols)
            )
        )

    is_changed = F.col("old") != F.col("new")
    pair_count = count_positions("old", "new")
    lacks_majority = 2 * pair_count <= count_positions("old")
    is_many_to_one = (F.col("kind") != NUMBER) & (pair_count < count_positions("new"))
    flagged = slots.withColumn(
        "conflicts", is_changed & (lacks_majority | is_many_to_one)
    )
    windows = flagged.groupBy(*_PASSAGE_KEY, "with_names", "first", "last").agg(
        F.count_if("conflicts").alias("conflicts"),
        F.collect_set(F.when(is_changed, F.struct("kind", "old", "new"))).alias(
            "exchanges"
        ),
    )
    return windows.filter(F.col("conflicts") == 0)


def _extract_item_windows(items: DataFrame, rule: LeakRule) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_template_blocks(batches, rule):
            token_counts = np.diff(block.tokens.offsets)
            lengths = np.repeat(np.minimum(token_counts, rule.window), token_counts)
            for length in np.unique(lengths[lengths >= rule.min_words]):
                starts = np.flatnonzero(lengths[: len(lengths) - length + 1] == length)
                yield block.windows(*block.hashes(starts, length), length)

    return items.select(document_key(), "text").mapInArrow(
        extract_windows, _WINDOW_SCHEMA
    )


def _extract_candidate_windows(
    docs: DataFrame, item_windows: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return windows that may match ``item_windows``. A Bloom filter drops the rest (nearly all) before any shuffle."""
    lengths: Sequence[int] = item_windows.agg(F.collect_set(F.size("tokens"))).first()[
        0
    ]
    bloom_filter = HashFilter.of(item_windows, "template")

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_template_blocks(batches, rule):
            for length in lengths:
                starts, hashes = block.hashes(
                    np.arange(len(block.tokens.values) - length + 1), length
                )
                candidates = bloom_filter.may_contain(hashes)
                yield block.windows(starts[candidates], hashes[candidates], length)

    return docs.select(document_key(), valid_utf8_text()).mapInArrow(
        extract_windows, _WINDOW_SCHEMA
    )


class _TemplateBlock:
    """A block of texts tokenized into templates, with or without name slots."""

    def __init__(
        self, keys: pa.Array, tokens: TokenBlock, with_names: bool, rule: LeakRule
    ) -> None:
        self.keys = keys
        self.with_names = with_names
        self._rule = rule
        self.tokens = tokens if with_names else tokens.without_names()
        self._of_template = SpanHasher(self.tokens.template())
        self._of_values = SpanHasher(tokens.values)
        self._words_before = lengths_to_offsets(self.tokens.kinds == WORD)

    def hashes(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and join hashes of the windows at ``starts``.

        A window with enough words gets one template hash. Others get a hash of their values and one template hash
        for each way of extending them with context.
        """
        ends = starts + length
        hashes = self._of_template(starts, ends)
        too_few_words = (
            self._words_before[ends] - self._words_before[starts] < self._rule.min_words
        )
        hashes[too_few_words] = self._of_values(
            starts[too_few_words], ends[too_few_words]
        )
        # A shorter window represents an entire item, which has no surrounding context.
        if length == self._rule.window:
            variants = [
                (starts, hashes),
                *self._in_context(starts[too_few_words], ends[too_few_words]),
            ]
            starts, hashes = map(np.concatenate, zip(*variants, strict=True))
        return starts, hashes.view(np.int64)

    def _in_context(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield starts and hashes of windows extended to ``min_words`` within their text, for each left/right split.

        Only the hashed span is extended. Each window keeps its own tokens, so the cost of a run of slots is linear
        in its length rather than quadratic.
        """
        offsets = self.tokens.offsets
        word_positions = np.flatnonzero(self.tokens.kinds == WORD)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        text_first = self._words_before[offsets[rows]]
        text_stop = self._words_before[offsets[rows + 1]]
        window_first = self._words_before[starts]
        window_stop = self._words_before[ends]
        for n_left_words in range(self._rule.min_words + 1):
            first = window_first - n_left_words
            stop = first + self._rule.min_words
            in_bounds = (
                (text_first <= first) & (window_stop <= stop) & (stop <= text_stop)
            )
            left = np.minimum(starts[in_bounds], word_positions[first[in_bounds]])
            right = np.maximum(ends[in_bounds], word_positions[stop[in_bounds] - 1] + 1)
            # Adding the hash of the left context distinguishes windows that extend to the same span.
            yield starts[in_bounds], self._of_template(left, right) + self._of_template(
                left, starts[in_bounds]
            )

    def windows(
        self, starts: np.ndarray, hashes: np.ndarray, length: int
    ) -> pa.RecordBatch:
        """Build a record batch of the windows at ``starts``, dropping any that cross a text boundary."""
        values, kinds, offsets = self.tokens
        rows = np.searchsorted(offsets, starts, side="right") - 1
        within_text = starts + length <= offsets[rows + 1]
        starts = starts[within_text]
        hashes = hashes[within_text]
        rows = rows[within_text]
        token_indices = (starts[:, None] + np.arange(length)).ravel()
        fields = [
            kinds[token_indices].astype(np.int32),
            values[token_indices].view(np.int64),
        ]
        tokens = pa.StructArray.from_arrays(fields, ["kind", "value"])
        return pa.record_batch(
            {
                "key": self.keys.take(rows),
                "n_tokens": np.diff(offsets)[rows],
                "with_names": np.full(len(rows), self.with_names),
                "start": starts - offsets[rows],
                "template": hashes,
                "tokens": pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * length, tokens
                ),
            }
        )


def _iter_template_blocks(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[_TemplateBlock]:
    tokenizer = None
    for block in iter_blocks(batches):
        tokenizer = tokenizer or TemplateTokenizer()
        tokens = tokenizer.read(block["text"].to_pylist())
        for with_names in (True, False):
            yield _TemplateBlock(block["key"], tokens, with_names, rule)
