"""Count unigram tokens, segmenting each distinct pre-token only once.

A pre-token is a word with its leading whitespace; tokens never cross pre-token boundaries. The corpus's distinct
pre-tokens are range-partitioned, sorted and inserted into tries. Each node caches the best segmentation of its prefix
for all pre-tokens that share it, and a terminal node holds the token count of its pre-token.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.blocks import block_slices, cut_words, spaced_words, word_ends
from tallyworks.llm.documents import valid_utf8_text, doc_id
from tallyworks.llm.vocabularies import read_vocabulary
from tallyworks.llm.word_tables import Splitter, WordTableAggregator, count_words
from tallyworks.sources.workspace import materialize

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# Longer prefixes are rarely shared. They are still scored but not cached, which bounds the trie's size.
STORED_DEPTH = 256


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their log-probabilities. Out-of-vocabulary characters fall back to one token per UTF-8 byte."""

    scores: Mapping[str, float]

    @classmethod
    def load(cls, path: str | None = None) -> UnigramVocabulary:
        """Load the pieces of a SentencePiece model, converting BPE merge ranks to Zipf log-probabilities."""
        model = SentencePieceProcessor(
            model_proto=read_vocabulary(path, DEFAULT_VOCABULARY)
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in piece_ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = (model.id_to_piece(i).replace(SPACE_MARK, " ") for i in piece_ids)
        return cls(dict(zip(pieces, scores.tolist(), strict=True)))

    def splitter(self) -> Splitter:
        """Return the pre-tokenizer. To reduce cardinality, it splits off punctuation if no piece joins it to a word."""
        joins_punctuation = any(
            re.search("[A-Za-z][.,]", piece) for piece in self.scores
        )
        return (
            spaced_words
            if joins_punctuation
            else partial(cut_words, find_cuts=word_ends)
        )


class PrefixTrie:
    """A character trie of pre-tokens. Each node is (children, forward score, token count) for its prefix."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        # Index every piece suffix so the backward search can stop as soon as no longer piece can match.
        suffixes = {
            piece[start:]: -math.inf
            for piece in vocabulary.scores
            for start in range(1, len(piece))
        }
        self._endings = suffixes | dict(vocabulary.scores)
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0) - UNKNOWN_PENALTY
        )
        self._longest_piece = max(map(len, vocabulary.scores), default=1)
        self.clear()

    def clear(self) -> None:
        self._root, self.nodes = ({}, 0.0, 0), 0

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return the token count of its most likely segmentation.

        Ties go to the segmentation with fewer tokens. Only uncached prefixes are scored.
        """
        node = self._root
        path = [node]
        for character in pre_token[:STORED_DEPTH]:
            children = node[0]
            node = children.get(character)
            if node is None:
                node = children[character] = self._extend(path, pre_token)
            path.append(node)
        for end in range(STORED_DEPTH + 1, len(pre_token) + 1):
            del path[: -self._longest_piece]
            path.append(self._extend(path, pre_token[end - len(path) : end]))
        return path[-1][2]

    def _extend(self, path: list[tuple], pre_token: str) -> tuple:
        """Build the node after ``path`` with one Viterbi step, choosing the final piece with the best total score."""
        end, suffix_scores = len(path), self._endings
        _, best_score, best_count = path[-1]
        best_score = best_score + self._unknown_score
        best_count = best_count + len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            piece_score = suffix_scores.get(pre_token[start:end])
            if piece_score is None:
                break
            _, score, token_count = path[start]
            score += piece_score
            if score > best_score or (
                score == best_score and token_count + 1 < best_count
            ):
                best_score, best_count = score, token_count + 1
        self.nodes += 1
        return {}, best_score, best_count


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` (the length of the most likely segmentation) for each row.

    A space is prepended to each text, as in SentencePiece. Null or empty texts have no tokens, long words are never
    truncated, and duplicate rows are counted separately.
    """
    aggregator = WordTableAggregator(
        materialize(pre_token_counts(docs, vocabulary)), ["n_tokens"]
    )
    return aggregator.finish(
        aggregator.start(_prepare_texts(docs), vocabulary.splitter())
    )


def pre_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return each distinct pre-token as ``word``, with its corpus ``count`` and its ``n_tokens``.

    Summing ``count * n_tokens`` gives the corpus's total token count in a single scan of the texts.
    """
    trie = PrefixTrie(vocabulary)

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in block_slices(batch["word"]):
                token_counts = [
                    trie.insert(pre_token)
                    for pre_token in batch["word"][row_slice].to_pylist()
                ]
                trie.clear()
                yield batch[row_slice].append_column(
                    "n_tokens", pa.array(token_counts, pa.int64())
                )

    sorted_words = count_words(_prepare_texts(docs), vocabulary.splitter()).orderBy(
        "word"
    )
    return sorted_words.mapInArrow(
        add_token_counts, "word string, count bigint, n_tokens bigint"
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(doc_id(), valid_utf8_text())
    text = F.col("text")
    prefixed_text = F.when(text == "", text).otherwise(F.concat(F.lit(" "), text))
    return texts.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        prefixed_text.alias("text"),
    )
