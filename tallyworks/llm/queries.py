"""Queries that run each corpus operator with its production settings on all documents in a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.decontamination import flag_contaminated
from tallyworks.llm.documents import doc_id, in_fold, text_or_empty
from tallyworks.llm.exact_dedup import exact_duplicate_groups
from tallyworks.llm.language_model import train_and_score
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.packing import pack_documents
from tallyworks.llm.quality import fit_quality_model, score_quality
from tallyworks.llm.secret_scan import BASE_RULES, find_secrets
from tallyworks.llm.sharding import shard_evenly
from tallyworks.llm.simhash import near_duplicate_groups
from tallyworks.llm.tables import (
    QUALITY_HOLDOUT,
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from tallyworks.llm.token_counts import UnigramVocabulary, count_tokens

# The number of folds, and the fold held out from language model training.
LANGUAGE_MODEL_HOLDOUT = (7, 2)
SHARDS = 8


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(read_documents(spark, folder))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under count-based and recurrent models, holding out 1 of 7 folds."""
    _, scores = train_and_score(
        read_documents(spark, folder), held_out=in_fold(*LANGUAGE_MODEL_HOLDOUT)
    )
    return scores


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with match counts and a digest for the three base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, training on the labels of four of five folds."""
    docs = read_documents(spark, folder)
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, folder))
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of three or more lines, and return each document's text and removed line count."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.last - span.first + 1,
    )
    return remove_repeated_lines(docs, spans_column="spans").select(
        "doc_id", "text", n_removed.alias("removed_lines")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, the id to keep from its group of exact duplicates, ignoring ASCII case."""
    groups = exact_duplicate_groups(read_documents(spark, folder))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size. Identical texts share a shard."""
    text = text_or_empty()
    doc_sizes = read_corpus_table(spark, folder, "documents").select(
        doc_id(),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    sharded = shard_evenly(
        doc_sizes, F.col("digest"), F.col("size"), F.col("doc_id"), SHARDS
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte size and token count, using the 32,000-piece unigram vocabulary."""
    return count_tokens(read_documents(spark, folder), UnigramVocabulary.load())
