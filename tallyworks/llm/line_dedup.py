"""Deduplicate runs of consecutive lines across a corpus, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import strip
from tallyworks.llm.documents import document_key, key_by_document, text_or_empty
from tallyworks.llm.joins import salted_join
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.sources.workspace import materialize

WINDOW_LINES = 3

_SPANS_TYPE = "array<struct<first: int, last: int>>"


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES, spans_column: str | None = None
) -> DataFrame:
    """Remove all but the first occurrence of any ``window_size`` consecutive lines from ``text``, keeping every row.

    Occurrences are ordered by id and then line number, so duplicates within a document are also removed. Lines are
    split on line feeds and trimmed for comparison. Blank lines are ignored, and removed only inside a removed span.
    If ``spans_column`` is set, that column lists the removed spans by their zero-based ``first`` and ``last`` line.

    Null texts and texts shorter than a window are unchanged, while later copies of longer texts become empty.
    Duplicate rows are treated as one document and get the same result. Other columns are unchanged.
    """
    if window_size < 1:
        raise ValueError("A window must hold at least one line")
    windows = materialize(_hash_line_windows(docs, window_size))
    digest_counts = windows.groupBy("digest").agg(
        F.min("place").alias("earliest"), F.count("*").alias("occurrences")
    )
    duplicate_digests = materialize(digest_counts.filter(F.col("occurrences") > 1))
    occurrences = salted_join(
        windows, duplicate_digests, "digest", "occurrences", deal_by="place"
    )
    duplicates = occurrences.filter(F.col("place") != F.col("earliest"))
    spans_by_doc = duplicates.groupBy("place.key").agg(
        F.array_sort(F.collect_set("place.lines")).alias("covered")
    )
    removals = broadcast_if_small(
        spans_by_doc.select("key", _merge_spans(F.col("covered")).alias("spans")),
        F.size("spans"),
    )

    text = F.col("row.text").cast("string")
    spans = F.col("spans")
    row = F.col("row").withField(
        "text", F.when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    )
    if spans_column:
        row = row.withField(
            spans_column, F.coalesce(spans, F.array().cast(_SPANS_TYPE))
        )
    return (
        key_by_document(docs)
        .join(removals, "key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the 128-bit ``digest`` and position (``place``) of each sliding window of non-blank lines."""
    numbered = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line, number: F.struct(
            number.alias("number"), strip(line).alias("text")
        ),
    )
    non_blank = docs.select(
        document_key(), F.filter(numbered, lambda line: line.text != "").alias("lines")
    )
    n_windows = F.greatest(F.size("lines") - window_size + 1, F.lit(0))
    names = [f"line{index}" for index in range(window_size)]
    shifted = [
        F.slice("lines", index + 1, n_windows).alias(name)
        for index, name in enumerate(names)
    ]
    digest_halves = [
        F.xxhash64(F.lit(half), *(f"{name}.text" for name in names)).alias(half)
        for half in ("high", "low")
    ]
    line_span = F.struct(
        F.col(names[0]).number.alias("first"), F.col(names[-1]).number.alias("last")
    ).alias("lines")
    return non_blank.select("key", F.inline(F.arrays_zip(*shifted))).select(
        F.struct(*digest_halves).alias("digest"),
        F.struct("key", line_span).alias("place"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent."""
    start_spans = F.filter(
        spans,
        lambda span, i: F.ifnull(
            span.first > F.get(spans, i - 1).last + 1, F.lit(True)
        ),
    )
    end_spans = F.filter(
        spans,
        lambda span, i: F.ifnull(
            span.last + 1 < F.get(spans, i + 1).first, F.lit(True)
        ),
    )
    return F.zip_with(
        start_spans,
        end_spans,
        lambda a, b: F.struct(a.first.alias("first"), b.last.alias("last")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        gap_starts = F.array_prepend(F.transform(spans, lambda span: span.last + 1), 0)
        gap_ends = F.array_append(spans.first, F.size(lines))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(lines, start + 1, end - start),
        )
        return F.array_join(F.flatten(gaps), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per gap.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
