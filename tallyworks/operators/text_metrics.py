"""Exact match and corpus BLEU (Papineni et al., 2002) of generated texts against their targets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.tensors import to_list_array
from tallyworks.functions.text import normalize_text, tokens

BLEU_ORDERS = 4

# Few enough for the hash table of n-grams to stay in the processor's cache.
_TOKENS_PER_BATCH = 20_000


def compute_text_metrics(pairs: DataFrame, prediction: str, target: str) -> DataFrame:
    """One row: the number of ``pairs`` and of ``matches``, and ``exact_match`` and ``bleu`` in percent.

    Texts match if they are equal once stripped and lower-cased. BLEU uses case-sensitive tokens, 1- to 4-grams
    and no smoothing. Each pair is reduced to a few counts in its own task, so no n-gram is ever shuffled.
    """
    guessed, wanted = (F.coalesce(name, F.lit("")) for name in (prediction, target))
    per_pair = pairs.select(
        (normalize_text(guessed) == normalize_text(wanted)).alias("is_match"),
        tokens(guessed).alias("guessed"),
        tokens(wanted).alias("wanted"),
    ).withColumn(
        "shared",
        F.arrow_udf(_count_matching_ngrams, "array<bigint>")("guessed", "wanted"),
    )

    guessed_tokens = F.size("guessed")
    precisions = [
        F.try_divide(
            F.sum(F.col("shared")[order]),
            F.sum(F.greatest(guessed_tokens - order, F.lit(0))),
        )
        for order in range(BLEU_ORDERS)
    ]
    log_penalty = F.least(
        F.lit(0.0), 1 - F.try_divide(F.sum(F.size("wanted")), F.sum(guessed_tokens))
    )
    # The logarithm of 0 is null, so an order without any match makes the whole score 0.
    bleu = F.coalesce(
        F.exp(log_penalty + sum(map(F.log, precisions)) / BLEU_ORDERS), F.lit(0.0)
    )
    count = F.count("*")
    matches = F.count_if("is_match")
    return per_pair.agg(
        count.alias("pairs"),
        matches.alias("matches"),
        F.round(F.try_divide(100 * matches, count), 2).alias("exact_match"),
        F.when(count > 0, F.round(100 * bleu, 2)).alias("bleu"),
    )


def _count_matching_ngrams(guessed: pa.Array, wanted: pa.Array) -> pa.Array:
    token_count = len(guessed.flatten()) + len(wanted.flatten())
    step = 1 + len(guessed) * _TOKENS_PER_BATCH // (1 + token_count)
    parts = [slice(start, start + step) for start in range(0, len(guessed), step)]
    return to_list_array(
        np.vstack(
            [_count_clipped_matches(guessed[part], wanted[part]) for part in parts]
        )
    )


def _count_clipped_matches(guessed: pa.Array, wanted: pa.Array) -> np.ndarray:
    """Per pair and order, how many guessed n-grams the target has, each counted at most as often as it is there."""
    rows = len(guessed)
    both = pa.concat_arrays([guessed, wanted])
    words = both.flatten().dictionary_encode()
    word = words.indices.to_numpy()
    text = both.value_parent_indices().to_numpy()

    shared = np.zeros((rows, BLEU_ORDERS), dtype=np.int64)
    # An n-gram's code stands for its pair and its words, and grows by one word per order.
    code = text % rows
    for order in range(BLEU_ORDERS):
        starts = max(len(word) - order, 0)
        code, distinct = pd.factorize(
            code[:starts] * len(words.dictionary) + word[order:]
        )
        owner = text[:starts]
        is_whole, is_guess = owner == text[order:], owner < rows
        counts = [
            np.bincount(code[is_whole & side], minlength=len(distinct))
            for side in (is_guess, ~is_guess)
        ]
        pair_of = np.empty(len(distinct), dtype=np.int64)
        pair_of[code] = owner % rows
        shared[:, order] = np.bincount(
            pair_of, weights=np.minimum(*counts), minlength=rows
        )
    return shared
