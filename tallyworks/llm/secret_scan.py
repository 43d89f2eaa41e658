"""Secret scanning over a corpus using a trigram inverted index.

The index is partitioned by document: each row is a segment holding a block of texts and a posting list per trigram.
A rule's trigram query intersects and unions the posting lists, and its regex runs only on the resulting candidates.
This keeps posting lists short even for common trigrams, and avoids shuffling text for verification.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.blocks import iter_blocks, to_byte_buffer
from tallyworks.llm.documents import valid_utf8_text, doc_id
from tallyworks.llm.trigrams import MATCH_ALL, TrigramQuery, build_trigram_query

SEGMENT_BYTES = 1 << 19

_SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, texts array<string>, postings map<int, array<int>>"
)
_RESULT_SCHEMA = (
    "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are skipped. Patterns use Python regex syntax,
    with ASCII-only character classes and case folding.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII)


# Credential assignments, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*-----)?",
    ),
    SecretRule("github_token", r"\b(gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, which holds the ``kind``, ``start`` and ``end`` of each match.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start and then by rule, and
    spans from different rules may overlap. Null or empty text has no spans, long texts are scanned in full, and
    duplicate rows are preserved. Only the trigrams used by ``rules`` are indexed; a rule with no required trigrams
    falls back to a full scan.
    """
    query_trigrams = set().union(
        *(build_trigram_query(rule.compiled()).trigrams() for rule in rules)
    )
    return search_index(
        _build_segments(docs, [int.from_bytes(trigram) for trigram in query_trigrams]),
        rules,
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build index segments covering all trigrams, which can be saved and passed to :func:`search_index` with any rules."""
    return _build_segments(docs, None)


def search_index(
    index: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Search a prebuilt index and return the same output as :func:`find_secrets`."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, candidates in zip(*batch.columns, strict=True):
                spans = _verify_candidates(texts.as_py(), rules, candidates.as_py())
                yield pa.record_batch(
                    {"doc_id": ids.values, "spans": pa.array(spans, _SPANS_TYPE)}
                )

    candidates = F.array(*(candidate_positions(rule) for rule in rules)).cast(
        "array<array<int>>"
    )
    return index.select("doc_ids", "texts", candidates.alias("candidates")).mapInArrow(
        verify_batches, _RESULT_SCHEMA
    )


def candidate_positions(rule: SecretRule) -> Column:
    """Return the positions within an index segment of the texts that match the trigram query for ``rule``."""
    query = build_trigram_query(rule.compiled())
    return (
        F.sequence(F.lit(0), F.size("doc_ids") - 1)
        if query == MATCH_ALL
        else F.expr(_postings_sql(query))
    )


def _postings_sql(term: bytes | TrigramQuery) -> str:
    if isinstance(term, bytes):
        return f"coalesce(postings[{int.from_bytes(term)}], array())"
    template = "array_intersect({}, {})" if term.needs_all else "array_union({}, {})"
    return reduce(template.format, sorted(map(_postings_sql, term.terms)))


def _build_segments(docs: DataFrame, trigrams: Sequence[int] | None) -> DataFrame:
    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[slice(None) if trigrams is None else trigrams] = True
        for block in iter_blocks(batches, SEGMENT_BYTES):
            ids, texts = (
                pa.ListArray.from_arrays([0, len(block)], column)
                for column in block.columns
            )
            yield pa.record_batch(
                {
                    "doc_ids": ids,
                    "texts": texts,
                    "postings": _build_postings(block["text"], is_indexed),
                }
            )

    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        index_batches, _SEGMENT_SCHEMA
    )


def _build_postings(texts: pa.Array, is_indexed: np.ndarray) -> pa.Array:
    """Build a single map from each indexed trigram to the positions of the texts that contain it."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    data_int32 = data.astype(np.int32)
    codes = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]
    starts = np.flatnonzero(is_indexed.take(codes))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    within_text = starts + 3 <= offsets[rows + 1]
    entries = np.unique((codes[starts].astype(np.int64) << 32 | rows)[within_text])
    trigrams, list_offsets = np.unique(
        (entries >> 32).astype(np.int32), return_index=True
    )
    posting_lists = pa.ListArray.from_arrays(
        np.append(list_offsets, len(entries)), entries.astype(np.int32)
    )
    return pa.MapArray.from_arrays([0, len(trigrams)], trigrams, posting_lists)


def _verify_candidates(
    texts: list[str], rules: Sequence[SecretRule], candidates: list[list[int]]
) -> list[list[tuple]]:
    spans = [[] for _ in texts]
    for rule, rows in zip(rules, candidates, strict=True):
        pattern = rule.compiled()
        for row in rows:
            matches = pattern.finditer(texts[row])
            spans[row] += [
                (rule.kind, *m.span())
                for m in matches
                if len(m[rule.group] or "") >= rule.min_length
            ]
    return [sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans]
