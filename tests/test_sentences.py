"""Tests for text pair preparation and the sentence model. The inline pairs are synthetic test data."""

from pyspark.sql import functions as F

from tallyworks.operators.text_metrics import compute_text_metrics
from tallyworks.operators.vocabulary import build_vocabulary, encode_tokens
from tallyworks.plans.gestures.queries import sentence_generate
from tallyworks.plans.sentences import jobs, queries, sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_validated_rows,
    read_rows,
)


def test_prepared_pairs_match_reference_sql(spark, odd_tables, tables):
    for data_dir in (odd_tables, tables):
        assert_matches_sql(
            queries.text_pairs_prepare(spark, data_dir),
            sql.TEXT_PAIRS_PREPARE,
            data_dir,
        )


def test_prepare_pairs_encodes_csv_and_saves_vocabulary(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text('input,target\nwe go,"Yes, we\ngo"\n')
    (row,) = jobs.prepare_pairs(
        spark, str(tmp_path / "pairs.csv"), str(tmp_path)
    ).collect()
    vocabulary_df = spark.read.parquet(str(tmp_path / "vocabulary")).select(
        "token", "id"
    )
    assert_rows_equal(vocabulary_df, [("go", 1), ("we", 2), ("Yes,", 3), ("fix:", 4)])
    assert row == ([4, 2, 1] + [0] * 61, [1, 1, 1] + [0] * 61, [3, 2, 1] + [0] * 61)


def test_encodes_rare_tokens_outside_broadcast_vocabulary(spark):
    long_token = "x" * 100
    df = spark.createDataFrame(
        [(["a", "b", "a", long_token, "c", "b", "a"],), ([],)], "words array<string>"
    )
    vocabulary_df = build_vocabulary(df, F.col("words"))
    for broadcast_limit in (1, 10):
        assert_rows_equal(
            encode_tokens(df, ["words"], vocabulary_df, broadcast_limit),
            [([1, 2, 1, 4, 3, 2, 1],), ([],)],
        )


def test_generates_sentences_from_held_out_phrases(spark, tmp_path):
    pairs = [
        "we go park,We are going to the park.",
        "dog go home,The dog is going home.",
        "we go,We went!",
    ]
    pairs += [
        "park at 9,The park opens at 9.",
        "we go home,We are going home.",
        ",No words",
        "other,Unrelated",
    ]
    (tmp_path / "pairs.csv").write_text("\n".join(["input,target", *pairs]))
    jobs.train(spark, str(tmp_path / "pairs.csv"), str(tmp_path / "model"))
    expected = [
        ("fix: dog go park", "The dog is going to the park."),
        ("fix: dog go park", "The dog is going to the park."),
        ("fix: they go home", "They are going home."),
        ("fix: WE  go", "We went!"),
        ("fix: ", ""),
        (None, ""),
    ]
    spark.createDataFrame([row[:1] for row in expected], "prompt string").write.parquet(
        str(tmp_path / "prompts")
    )
    assert_rows_equal(
        jobs.generate(spark, str(tmp_path / "prompts"), str(tmp_path / "model")),
        expected,
    )


def test_evaluation_writes_every_pair(spark, tmp_path):
    pairs = [("1", "We go to the park.", "we go to the park. "), ("2", "a b", "c")]
    spark.createDataFrame(pairs, ["id", "target", "prediction"]).write.parquet(
        str(tmp_path / "pairs")
    )
    assert (
        jobs.evaluate(spark, str(tmp_path / "pairs"), str(tmp_path)).first().exact_match
        == 50
    )
    assert_rows_equal(
        spark.read.csv(str(tmp_path / "predictions.csv"), header=True), pairs
    )


def test_generation_meets_quality_thresholds_on_held_out_and_unseen_inputs(
    spark, tables
):
    schema = """
        source string, source_id bigint, prompt string, target string, sentence string, exact_match double,
        bleu double"""
    rows = collect_validated_rows(
        sentence_generate(spark, tables), schema, "source", "source_id"
    )
    pairs = [
        p
        for p in read_rows(tables, "sign_pairs")
        if all((p[col] or "").split() for col in ("input", "target"))
    ]
    assert {row.source_id for row in rows if row.target} == {
        p["pair_id"] for p in pairs if p["pair_id"] % 5 == 4
    }
    assert all(
        bool(row.sentence) == bool(row.prompt[5:].split()) and row.bleu >= 50
        for row in rows
    )

    def tokenize(text):
        return tuple(text.removeprefix("fix: ").lower().split())

    train_inputs = {
        tokenize(pair["input"]) for pair in pairs if pair["pair_id"] % 5 != 4
    }
    unseen_pairs = [
        (row.sentence, row.target)
        for row in rows
        if row.target and tokenize(row.prompt) not in train_inputs
    ]
    assert (
        compute_text_metrics(
            spark.createDataFrame(unseen_pairs, ["sentence", "target"]),
            "sentence",
            "target",
        )
        .first()
        .bleu
        >= 55
    )
    reference_pairs = {(tokenize(pair["input"]), pair["target"]) for pair in pairs}
    phrases = [
        (tokenize(row.prompt), row.sentence)
        for row in rows
        if row.source == "phrase" and row.sentence
    ]
    assert sum(phrase in reference_pairs for phrase in phrases) > 0.8 * len(phrases)


def test_training_learns_rules_from_sign_pairs(spark, small_tables):
    schema = "question string, clue string, answer string, trust double"
    rules = collect_validated_rows(
        queries.sentence_model_train(spark, small_tables), schema, "question", "clue"
    )
    assert all(0 < rule.trust < 1 for rule in rules)
    assert {("ending", "es"), ("lead", " the"), ("passes", "true")} <= {
        (rule.question, rule.answer) for rule in rules
    }
