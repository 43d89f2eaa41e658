"""A count-based model that generates a sentence from keywords, trained on phrase-sentence pairs.

A phrase seen in training maps to its most frequent sentence. Unseen phrases are generated step by step. Training aligns
each input word with its sentence to find which words are dropped, which are reordered, and what is inserted at each
word boundary: a suffix, extra words, and capitalisation. Decision lists learn those choices from the context words
and from each word's class (``kind``), which is the typical number of tokens inserted before and after it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.arrays import collect_in_order
from tallyworks.functions.text import tokens
from tallyworks.models.decisions import (
    build_targets,
    build_features,
    apply_rules,
    learn_rules,
    strong_feature,
)
from tallyworks.operators.joins import broadcast_if_small, lookup_join
from tallyworks.operators.partitions import (
    SHARD,
    repartition_into_shards,
    checkpoint_shards,
)
from tallyworks.sources.versions import VersionedDirectory
from tallyworks.sources.workspace import materialize

# Maximum number of following words that a word can be moved past.
MAX_REORDER_DISTANCE = 4

# A word of at least two letters also matches a token that adds a suffix of up to this length.
SUFFIX_LENGTH = 3

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}']+"
_TRUE_LABEL = "true"
_BOUNDARY_TARGETS = ("ending", "between", "lead", "capital", "opening")

# All rows of a phrase stay in one shard, which is small enough to count its features in memory.
_PHRASE_KEY = ["id", SHARD]
_CHARS_PER_SHARD = 1_500_000


class WordingModel(NamedTuple):
    """Model tables: ``sentences`` for known phrases, word classes in ``kinds``, and decision list ``rules``."""

    sentences: DataFrame
    kinds: DataFrame
    rules: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame) -> WordingModel:
        """Fit the model on the ``input`` and ``target`` columns, which may hold text of any length."""
        phrases = pairs.select(
            _normalize_phrase(F.col("input")),
            _collapse_whitespace(F.col("target")).alias("sentence"),
        )
        counts = _shard_phrases(phrases.groupBy("phrase", "sentence").count())
        most_frequent = F.min_by(
            "sentence", F.struct(-F.col("count"), "sentence")
        ).alias("sentence")

        aligned = checkpoint_shards(_align_words(counts))
        matched = aligned.filter(F.col("rank").isNotNull())
        gaps = matched.withColumn(
            "next_gap",
            F.lead("gap").over(Window.partitionBy(*_PHRASE_KEY).orderBy("rank")),
        )
        mean_gap_sizes = (
            F.least(F.round(_weighted_mean(F.size(gap))), F.lit(2)).cast("int")
            for gap in ("gap", "next_gap")
        )
        word_classes = materialize(
            gaps.groupBy("word").agg(F.concat_ws("-", *mean_gap_sizes).alias("kind"))
        )

        classified = lookup_join(aligned, broadcast_if_small(word_classes), ["word"])
        order_examples = _build_order_examples(
            classified.filter(F.col("word") != ""), taught=True
        )
        boundary_examples = _build_boundary_examples(
            classified.filter(F.col("rank").isNotNull()), taught=True
        )
        rules = learn_rules(
            [order_examples, boundary_examples], aligned.rdd.getNumPartitions()
        )
        return cls(counts.groupBy("phrase").agg(most_frequent), word_classes, rules)

    @classmethod
    def load(cls, spark: SparkSession, source: str) -> WordingModel:
        """Load the latest model version saved under ``source``."""
        return cls(*map(VersionedDirectory(spark, source).read, cls._fields))

    def save(self, destination: str) -> None:
        VersionedDirectory(self.rules.sparkSession, destination).publish(self._asdict())

    def with_sentence(self, df: DataFrame, words: Column) -> DataFrame:
        """Add the ``sentence`` for the text ``words``, ignoring case and spacing. Empty input gives an empty string."""
        inputs = materialize(
            df.select(F.struct("*").alias("row"), _normalize_phrase(words))
        )
        # A few phrases repeat heavily, so deduplicate to generate each sentence only once.
        distinct_phrases = (
            inputs.select("phrase").distinct().join(self.sentences, "phrase", "left")
        )
        phrases = _shard_phrases(distinct_phrases)
        composed = self._compose(phrases.filter(F.col("sentence").isNull()))
        sentence = F.coalesce(
            "sentence", F.nullif("composed", F.lit("")), "phrase"
        ).alias("sentence")
        sentence_lookup = phrases.join(composed, "id", "left").select(
            "phrase", sentence
        )
        return lookup_join(inputs, sentence_lookup, ["phrase"]).select(
            "row.*", "sentence"
        )

    def _compose(self, phrases: DataFrame) -> DataFrame:
        """Generate a ``composed`` sentence for each ``id`` that has at least one word."""
        word_classes = broadcast_if_small(self.kinds)
        num_shards = phrases.rdd.getNumPartitions()
        words = lookup_join(_explode_words(phrases), word_classes, ["word"])
        order_predictions = apply_rules(
            _build_order_examples(words), self.rules, ["kept", "passes"], num_shards
        )
        word_edits = order_predictions.groupBy(*_PHRASE_KEY, "place", "word").agg(
            F.count_if(F.col("kept") != _TRUE_LABEL).alias("dropped"),
            F.max(
                F.when(
                    F.col("passes") == _TRUE_LABEL, F.col("distance") + 0.5
                ).otherwise(0)
            ).alias("move"),
        )
        rank = (
            F.struct(F.col("place") + F.col("move"), "place")
            .cast("struct<to: double, place: int>")
            .alias("rank")
        )
        end_rank = F.struct(
            F.lit(float("inf")).alias("to"), F.lit(0).alias("place")
        ).alias("rank")
        entries = F.array(
            F.when(F.col("dropped") == 0, F.struct("word", rank)),
            F.when(F.col("place") == 0, F.struct(F.lit("").alias("word"), end_rank)),
        )
        output_words = materialize(
            word_edits.select(*_PHRASE_KEY, F.inline(F.array_compact(entries)))
        )
        ordered = lookup_join(output_words, word_classes, ["word"]).repartitionById(
            num_shards, SHARD
        )

        boundary_predictions = apply_rules(
            _build_boundary_examples(ordered), self.rules, _BOUNDARY_TARGETS, num_shards
        )
        word = F.when(F.col("capital") == _TRUE_LABEL, F.initcap("word")).otherwise(
            F.col("word")
        )
        segment = F.concat_ws("", "ending", "between", "lead", F.lit(" "), word)
        text = F.trim(F.array_join(collect_in_order(segment, "rank"), ""))
        starts_uppercase = F.min_by("opening", "rank") == _TRUE_LABEL
        capitalised = F.overlay(text, F.upper(F.left(text, F.lit(1))), 1, 1)
        return boundary_predictions.groupBy("id").agg(
            F.when(starts_uppercase, capitalised).otherwise(text).alias("composed")
        )


def _collapse_whitespace(text: Column) -> Column:
    return F.array_join(tokens(F.coalesce(text, F.lit(""))), " ")


def _normalize_phrase(words: Column) -> Column:
    return _collapse_whitespace(F.lower(words)).alias("phrase")


def _shard_phrases(phrases: DataFrame) -> DataFrame:
    return repartition_into_shards(
        phrases, F.length(F.concat_ws("", "phrase", "sentence")), _CHARS_PER_SHARD
    )


def _weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of the non-null values, weighted by ``count``."""
    return F.sum(value * F.col("count")) / F.sum(
        F.when(value.isNotNull(), F.col("count"))
    )


def _tokenize_phrase() -> Column:
    return F.regexp_extract_all("phrase", F.lit(_WORD_PATTERN), 0)


def _explode_words(phrases: DataFrame) -> DataFrame:
    return phrases.select(
        *_PHRASE_KEY, F.posexplode(_tokenize_phrase()).alias("place", "word")
    )


def _align_words(phrases: DataFrame) -> DataFrame:
    """Align input words with the sentence. Matches get ``rank``, ``ending``, ``capital`` and the preceding ``gap``.

    The n-th occurrence of a word in the sentence matches its n-th occurrence in the phrase. An empty word marks the
    end of every sentence.
    """
    target_tokens = F.regexp_extract_all(
        F.concat(F.lit(" "), "sentence"), F.lit(rf" ?({_WORD_PATTERN}|\S)|\z"), 0
    )
    token = F.ltrim("piece")
    lowered = F.lower(F.ltrim("piece"))
    stems = (
        F.left(lowered, F.greatest(F.length(lowered) - suffix_len, F.lit(2)))
        for suffix_len in range(SUFFIX_LENGTH + 1)
    )
    pair_key = [*_PHRASE_KEY, "count"]

    # Keep input words and target tokens in one table, so that windows can match them without a shuffle join.
    tokenized = phrases.withColumn(
        "bare", F.array_append(_tokenize_phrase(), "")
    ).withColumn("size", F.size("bare"))
    entries = tokenized.select(
        *pair_key,
        "size",
        F.posexplode(F.concat("bare", target_tokens)).alias("index", "piece"),
    )
    index = F.col("index")
    is_input = F.col("index") < F.col("size")
    entries = entries.select(
        *pair_key,
        F.when(is_input, index).alias("place"),
        F.when(~is_input, index - F.col("size")).alias("rank"),
        "piece",
        F.explode(
            F.when(is_input, F.array("piece")).otherwise(
                F.array_distinct(F.array(*stems))
            )
        ).alias("stem"),
    )
    matched_stem = F.when(
        F.count("place").over(Window.partitionBy(*pair_key, "stem")) > 0, F.col("stem")
    )
    longest_stem = F.max("found").alias("word")
    matched = (
        entries.withColumn("found", matched_stem)
        .groupBy(*pair_key, "place", "rank", "piece")
        .agg(longest_stem)
    )

    occurrence = F.row_number().over(
        Window.partitionBy(*pair_key, "word", F.col("rank").isNull()).orderBy(
            "rank", "place"
        )
    )
    aggregates = (
        F.max("place").alias("place"),
        F.max("rank").alias("rank"),
        F.max_by("piece", "rank").alias("piece"),
    )
    aligned = (
        matched.withColumn("use", occurrence)
        .groupBy(*pair_key, "word", "use")
        .agg(*aggregates)
    )
    reverse_window = (
        Window.partitionBy(*pair_key)
        .orderBy(F.desc("rank"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    has_input_word = F.col("place").isNotNull()
    suffix = F.substr(lowered, F.length("word") + 1).alias("ending")
    word_struct = F.struct(
        "word", "rank", suffix, (token != lowered).cast("string").alias("capital")
    )
    gap = F.sort_array(
        F.collect_list(F.when(~has_input_word, F.struct("rank", "piece")))
    )["piece"].alias("gap")
    boundaries = aligned.withColumn(
        "joint", F.last("place", ignorenulls=True).over(reverse_window)
    ).groupBy(*pair_key, "joint")
    words = boundaries.agg(F.max(F.when(has_input_word, word_struct)).alias("own"), gap)
    return words.select(*pair_key, F.col("joint").alias("place"), "own.*", "gap")


def _build_order_examples(words: DataFrame, taught: bool = False) -> DataFrame:
    """Build examples for whether each input word is ``kept`` and moves past (``passes``) the word at each ``distance``."""
    phrase_window = Window.partitionBy(*_PHRASE_KEY).orderBy("place")
    word_struct = F.struct(
        "word",
        "kind",
        F.col("rank") if taught else F.lit(None).cast("int").alias("rank"),
    )
    following = F.array(
        *(
            F.lead(word_struct, distance).over(phrase_window)
            for distance in range(MAX_REORDER_DISTANCE + 1)
        )
    )
    context = words.withColumns(
        {"ahead": following, "first": F.first("word").over(phrase_window)}
    )
    lookahead = [
        F.col("ahead")[distance] for distance in range(MAX_REORDER_DISTANCE + 1)
    ]

    def build_example(distance: int, features: Column, targets: Column) -> Column:
        return F.when(
            lookahead[distance].isNotNull(),
            F.struct(F.lit(distance).alias("distance"), features, targets),
        )

    features = build_features(
        "word", [], ["word"], ["word", lookahead[1].word], ["word", "first"]
    )
    examples = [
        build_example(0, features, build_targets(kept=lookahead[0].rank.isNotNull()))
    ]
    for distance in range(1, MAX_REORDER_DISTANCE + 1):
        span_words = [entry.word for entry in lookahead[:distance]]
        other = lookahead[distance]
        features = build_features(
            "pair",
            [],
            ["word", other.word],
            [*span_words, other.word],
            [*span_words, other.kind],
        )
        examples.append(
            build_example(
                distance, features, build_targets(passes=lookahead[0].rank > other.rank)
            )
        )
    exploded = F.inline(F.array_compact(F.array(*examples)))
    if taught:
        return context.select(SHARD, "count", exploded)
    return context.select(*_PHRASE_KEY, "place", "word", exploded).drop("answers")


def _build_boundary_examples(words: DataFrame, taught: bool = False) -> DataFrame:
    """Build examples for the boundary before each output word.

    The targets are the previous word's suffix (``ending``), the last inserted token (``lead``), any inserted text
    before it (``between``), and the word's capitalisation (``capital``). Sentence-initial capitalisation
    (``opening``) is a separate target, since it may apply to an inserted word.
    """
    sentence_window = Window.partitionBy(*_PHRASE_KEY).orderBy("rank")
    context = words.withColumns(
        {
            "last": F.lag("word", 1, "").over(sentence_window),
            "last_kind": F.lag("kind", 1, "").over(sentence_window),
            "second_last": F.lag("word", 2, "").over(sentence_window),
            "first": F.first("word").over(sentence_window),
        }
    )
    bigrams = [
        [left, right] for left in ("last", "last_kind") for right in ("word", "kind")
    ]
    wider_contexts = [["first", *pair] for pair in bigrams[1:]]
    wider_contexts += [
        ["second_last", "last_kind", other] for other in ("kind", "first")
    ]
    features = build_features(
        "joint", [], ["last"], ["word"], *bigrams, *wider_contexts
    )
    strong_features = F.array(strong_feature("last", "word")).alias("clues")
    if not taught:
        return context.select(
            *_PHRASE_KEY,
            "rank",
            "word",
            F.concat(features, strong_features).alias("clues"),
        )

    gap, is_first = F.col("gap"), F.col("last") == ""
    insertions = {
        "between": F.array_join(
            F.slice(gap, 1, F.greatest(F.size(gap) - 1, F.lit(0))), ""
        ),
        "lead": F.coalesce(F.try_element_at(gap, F.lit(-1)), F.lit("")),
    }
    spelling = {
        "ending": F.col("last_ending"),
        "capital": F.when(~is_first | (F.size(gap) > 0), F.col("capital")),
        "opening": F.when(
            is_first,
            F.coalesce(F.get(gap, 0).rlike(r"\p{Lu}").cast("string"), "capital"),
        ),
    }
    examples = F.array(
        F.struct(features, build_targets(**insertions, **spelling)),
        F.struct(strong_features, build_targets(**insertions)),
    )
    context = context.withColumn(
        "last_ending", F.lag("ending", 1, "").over(sentence_window)
    )
    return context.select(SHARD, "count", F.inline(examples))
