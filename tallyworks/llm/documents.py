"""Helpers shared by all corpus operators for reading, keying, holding out and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import broadcast_if_small
from tallyworks.sources.workspace import materialize

KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, digest: bigint>"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, for operators that work on characters."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Build a key that identifies a document even if ids are null or reused. Sorts by id; duplicate rows share it."""
    digest = F.xxhash64(text_or_empty()).alias("digest")
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"), doc_id(), digest
    ).alias("key")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` with the original columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``excluded`` on ``key``. A small key set is broadcast to avoid shuffling the texts."""
    return (
        key_by_document(docs)
        .join(broadcast_if_small(excluded.select("key")), "key", "left_anti")
        .select("row.*")
    )


def filter_and_deduplicate(
    docs: DataFrame, labels: DataFrame, keep_condition: Column
) -> DataFrame:
    """Return one row of ``docs`` per ``key`` that meets ``keep_condition`` in ``labels`` (one row per input row)."""
    key_counts = labels.groupBy("key", keep_condition.alias("stays")).count()
    rejected_or_duplicated = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    duplicate_keys = rejected_or_duplicated.filter("stays").select("key")
    if duplicate_keys.isEmpty():
        return exclude_documents(docs, rejected_or_duplicated)
    duplicates = key_by_document(docs).join(
        broadcast_if_small(duplicate_keys), "key", "left_semi"
    )
    ranked = duplicates.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy(F.to_json("row")))
    )
    return exclude_documents(docs, rejected_or_duplicated).union(
        ranked.filter(F.col("copy") == 1).select("row.*")
    )
