"""Data preparation, training, inference and evaluation jobs for the sentence model.

``source`` is a directory of tables, or a ``.csv`` with the columns ``input`` and ``target``. Disable ``multiline`` if
no CSV value contains a line break, so that the file can be read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.models.wording import WordingModel
from tallyworks.operators.cleaning import union_all
from tallyworks.operators.partitions import ensure_min_partitions
from tallyworks.operators.text_metrics import compute_text_metrics
from tallyworks.plans.sentences.pairs import (
    PROMPT_PREFIX,
    build_conversation_pairs,
    encode_pairs,
    is_holdout,
    build_pair_vocabulary,
    strip_prompt_prefix,
    tokenize_pairs,
    filter_valid_pairs,
)
from tallyworks.sources.csv import apply_schemas, is_csv, read_csv_text, write_csv
from tallyworks.sources.outputs import write_parquet
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import materialize


def prepare_pairs(
    spark: SparkSession, source: str, output: str, multiline: bool = True
) -> DataFrame:
    """Encode text pairs as fixed-length token IDs and attention masks, and save the vocabulary."""
    if is_csv(source):
        pairs = _read_csv_pairs(spark, source, multiline)
    else:
        pairs = build_conversation_pairs(read_table(spark, source, "conversations"))
    tokenized = tokenize_pairs(ensure_min_partitions(materialize(pairs)))
    return encode_pairs(
        tokenized,
        write_parquet(build_pair_vocabulary(tokenized), f"{output}/vocabulary"),
    )


def train(
    spark: SparkSession, source: str, model: str, multiline: bool = True
) -> DataFrame:
    """Fit and save the sentence model and return its rules. Holdout pairs are excluded unless the source is CSV."""
    pairs = (
        _read_csv_pairs(spark, source, multiline)
        if is_csv(source)
        else _read_sign_pairs(spark, source).filter(~is_holdout())
    )
    WordingModel.fit(filter_valid_pairs(pairs)).save(model)
    return WordingModel.load(spark, model).rules


def generate(spark: SparkSession, prompts: str, model: str) -> DataFrame:
    """Use the saved model to add a sentence to every row of a Parquet table with a prompt column."""
    return WordingModel.load(spark, model).with_sentence(
        spark.read.parquet(prompts), strip_prompt_prefix()
    )


def generate_and_score_sentences(
    spark: SparkSession, phrases: DataFrame, source: str, model: str, output: str
) -> DataFrame:
    """Generate sentences for flushed ``phrases`` and holdout pairs, adding holdout exact match and BLEU to each row."""
    holdout = filter_valid_pairs(_read_sign_pairs(spark, source)).filter(is_holdout())
    prompt = F.concat(F.lit(PROMPT_PREFIX), "input").alias("prompt")
    prompts = [
        holdout.select(
            F.lit("pair").alias("source"),
            F.col("pair_id").alias("source_id"),
            prompt,
            "input",
            "target",
        ),
        phrases.select(
            F.lit("phrase").alias("source"),
            F.col("frame_id").alias("source_id"),
            "prompt",
        ),
    ]
    generated = materialize(
        WordingModel.load(spark, model).with_sentence(
            union_all(prompts), strip_prompt_prefix()
        )
    )
    pairs = generated.filter(F.col("source") == "pair").select(
        "input", "target", F.col("sentence").alias("prediction")
    )
    metrics = (
        write_evaluation(pairs, output).select("exact_match", "bleu").first().asDict()
    )
    return generated.drop("input").withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def evaluate(spark: SparkSession, predictions: str, output: str) -> DataFrame:
    """Compute exact match and BLEU for a Parquet table with target and prediction columns."""
    return write_evaluation(
        ensure_min_partitions(spark.read.parquet(predictions)), output
    )


def write_evaluation(predictions: DataFrame, output: str) -> DataFrame:
    """Write all pairs to predictions.csv for inspection, and return their scores."""
    write_csv(predictions, f"{output}/predictions.csv")
    return compute_text_metrics(predictions, "prediction", "target")


def _read_sign_pairs(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "sign_pairs").distinct()


def _read_csv_pairs(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    (pairs,) = apply_schemas(
        {
            path: (
                read_csv_text(spark, path, multiline=multiline),
                "input string, target string",
            )
        }
    )
    return pairs.dropna()
