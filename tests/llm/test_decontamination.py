"""Tests for benchmark decontamination. The questions defined here are synthetic."""

import random

import pytest

from tallyworks.llm import queries
from tallyworks.llm.decontamination import (
    compare_with_benchmark,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tallyworks.llm.templates import NAME, NUMBER, UNIT, WORD, TemplateTokenizer
from tallyworks.sources.tables import create_local_df
from tests.llm.corpora import (
    assert_only_filtered,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_rows

TEMPLATE = (
    "{} walks {} {} to the market and meets {} at the old bridge. Later {} walks another {} {} to get home. "
    "How far did she walk in all?"
)
QUESTION = TEMPLATE.format("Alice", 3, "miles", "Bob", "Alice", 5, "miles")
SHORT_QUESTION = "What is 12 + 30 * 4?"


def items(spark, rows):
    return create_local_df(spark, "item_id bigint, text string", rows)


def test_tokenizer_assigns_types_without_crossing_text_boundaries():
    tokens = TemplateTokenizer().read(
        ["The Zoë paid $1,250.50 for TWO kg, NASA - 3 - 4", "", "km 5%"]
    )
    first_text_kinds = [
        WORD,
        NAME,
        WORD,
        UNIT,
        NUMBER,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NUMBER,
        WORD,
        NUMBER,
    ]
    assert tokens.kinds.tolist() == [*first_text_kinds, WORD, NUMBER, UNIT]
    assert tokens.offsets.tolist() == [0, 12, 12, 15]


def test_matches_only_consistent_slot_substitutions(spark, either_size):
    rng = random.Random(1)
    passages = {
        "verbatim": QUESTION,
        "exchanged": TEMPLATE.format(
            "Éva", "1,200.5", "km", "Tom", "Éva", "seven", "km"
        ),
        "singular unit and equal numbers": TEMPLATE.format(
            "Bob", 1, "yard", "Alice", "Bob", 1, "yards"
        ),
        "other case and spacing": QUESTION.upper()
        .replace(" ", "\n  ")
        .replace(".", ""),
        "short": "What is 7+9*2.5",
        "one name becomes two": TEMPLATE.format(
            "Éva", 3, "miles", "Tom", "Kim", 5, "miles"
        ),
        "two names become one": TEMPLATE.format(
            "Éva", 3, "miles", "Éva", "Éva", 5, "miles"
        ),
        "mixed units": TEMPLATE.format("Alice", 3, "km", "Bob", "Alice", 5, "hours"),
        "a fragment": " ".join(QUESTION.split()[:10]),
        "other arithmetic": "What is 12 - 30 * 4?",
    }
    rows = [
        (n, f"{prose(rng, 30)} {text} {prose(rng, 30)}")
        for n, text in enumerate(passages.values())
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        items(spark, [(8, QUESTION), (9, QUESTION), (5, SHORT_QUESTION)]),
    )
    expected = [
        (0, 8, 30, 1.0, 0),
        (1, 8, 30, 1.0, 5),
        (2, 8, 30, 1.0, 5),
        (3, 8, 30, 1.0, 0),
        (4, 5, 7, 1.0, 3),
    ]
    # Conflicting slots are not counted, but each of these texts still matches 14 or 15 consecutive tokens.
    expected += [(5, 8, 28, 28 / 30, 1), (6, 8, 22, 22 / 30, 0), (7, 8, 25, 25 / 30, 0)]
    assert_rows_equal(leaks_df, expected)


def test_slot_conflict_excludes_only_windows_containing_it(spark):
    words = prose(random.Random(4), 58).lower().split()
    number_template = " ".join([*words[:20], "{}", *words[20:40], "{}", *words[40:]])
    name_template = "{} sweeps the long hall, {} feeds the old goat, {} bakes the rye bread and then at last {} rests"
    texts = [
        number_template.format(2, 3),
        number_template.format(4, 3),
        name_template.format("Eva", "Eva", "Eva", "Kim"),
    ]
    benchmark_df = items(
        spark,
        [(1, number_template.format(2, 2)), (2, name_template.format(*["Ann"] * 4))],
    )
    expected = [(0, 1, 59, 59 / 60, 0), (1, 1, 58, 58 / 60, 0), (2, 2, 19, 19 / 21, 1)]
    assert_rows_equal(
        find_leaks(documents(spark, enumerate(texts)), benchmark_df), expected
    )


def test_ignores_text_with_slot_conflicts_in_every_window(spark):
    template = "{} runs 3 {} to the mill with {} and then {} runs 5 {} back to the farm"
    slot_values = {
        "consistent": ("Eva", "km", "Tom", "Eva", "km"),
        "one name becomes two": ("Eva", "miles", "Tom", "Kim", "miles"),
        "two names become one": ("Eva", "miles", "Eva", "Eva", "miles"),
        "mixed units": ("Ann", "km", "Bob", "Ann", "hours"),
    }
    docs_df = documents(
        spark, enumerate(template.format(*values) for values in slot_values.values())
    )
    benchmark_df = items(
        spark, [(1, template.format("Ann", "miles", "Bob", "Ann", "miles"))]
    )
    assert_rows_equal(find_leaks(docs_df, benchmark_df), [(0, 1, 19, 1.0, 3)])


def test_matches_edited_and_partial_items_but_not_across_documents(spark):
    words = prose(random.Random(2), 40).lower().split()
    texts = [
        [*words[:10], "inserted", *words[10:20], *words[21:]],
        words[5:18],
        words[:12],
        words[12:24],
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts))).coalesce(1)
    leaks_df = find_leaks(docs_df, items(spark, [(1, " ".join(words))]))
    assert_rows_equal(leaks_df, [(0, 1, 39, 39 / 40, 0), (1, 1, 13, 13 / 40, 0)])


def test_item_with_almost_only_slots_requires_exact_values(spark):
    item = "Sort 5 3 8 1 9 2 7 4 6 0 11 13 15 17"
    docs_df = documents(
        spark,
        [(1, f"Please: {item.lower()}!"), (2, "Sort " + " ".join(map(str, range(20))))],
    )
    assert_rows_equal(
        find_leaks(docs_df, items(spark, [(1, item)])), [(1, 1, 15, 1.0, 0)]
    )


def test_detects_substitutions_in_slot_dense_items(spark):
    def number_sequence(start, count=20):
        return " ".join(map(str, range(start, start + count)))

    questions = [
        "Tom has $5, Ann has $7 and Bob has $9. How much do they have?",
        f"add up {number_sequence(100)} by hand",
        f"{number_sequence(200)} is less or more than {number_sequence(300)}",
    ]
    texts = [
        "Kim has $3, Eva has $8 and Joe has $2. How much do they have?",
        f"now add up {number_sequence(400)} by hand please",
        f"{number_sequence(400, 30)} is less or more than {number_sequence(500, 30)}",
        f"is less or more than {number_sequence(500, 8)}",
        number_sequence(103, 13),
        f"add up {number_sequence(400, 19)} by hand",
        f"add up {number_sequence(400)}",
        "by hand",
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)).coalesce(1),
        items(spark, list(enumerate(questions))),
    )
    full_matches = [(0, 0, 18, 1.0, 6), (1, 1, 24, 1.0, 20), (2, 2, 45, 1.0, 40)]
    assert_rows_equal(
        leaks_df, [*full_matches, (3, 2, 13, 13 / 45, 8), (4, 1, 13, 13 / 24, 0)]
    )


def test_shared_instruction_is_compared_once(spark, either_size):
    rng = random.Random(3)
    instruction = (
        "read the passage below and then choose the answer that fits it best of all"
    )
    questions = [f"{instruction} {prose(rng, 10).lower()}" for _ in range(40)]
    rows = [
        (doc_id, f"{prose(rng, doc_id)} so {instruction} please {prose(rng, 20)}")
        for doc_id in range(60)
    ]
    docs_df = documents(spark, [*rows, (60, questions[7])])
    benchmark_df = items(spark, list(enumerate(questions)))

    candidates_df, leaks_df = compare_with_benchmark(docs_df, benchmark_df)
    assert (candidates_df.count(), leaks_df.count()) == (61, 2 * 40)
    expected = [(doc_id, True, 40, 0, 15, 15 / 25, 0) for doc_id in range(60)]
    assert_rows_equal(
        flag_contaminated(docs_df, benchmark_df),
        [*expected, (60, True, 40, 7, 25, 1.0, 0)],
    )


def test_handles_edge_case_rows(spark, either_size):
    clean = make_edge_case_documents()
    contaminated = [
        (7, QUESTION),
        (None, QUESTION * 3),
        (11, QUESTION),
        (11, QUESTION),
        (12, clean[-2][1] + QUESTION),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean + contaminated))
    benchmark_df = items(spark, [(None, QUESTION), (1, None), (2, ""), (3, "one")])
    assert_only_filtered(drop_contaminated(docs_df, benchmark_df), clean)
    expected = [(row[0], False, 0, None, 0, 0.0, 0) for row in clean]
    expected += [(row[0], True, 1, None, 30, 1.0, 0) for row in contaminated]
    assert_rows_equal(flag_contaminated(docs_df, benchmark_df), expected)


@pytest.mark.parametrize(
    ("rows", "questions"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_handles_empty_input(spark, rows, questions):
    assert_rows_equal(
        drop_contaminated(documents(spark, rows), items(spark, questions)), rows
    )


def test_query_flags_documents_containing_benchmark_items(spark, tables):
    questions = [item["text"] for item in read_rows(tables, "benchmark")]
    expected = [
        (row["doc_id"], any(q in row["text"] for q in questions))
        for row in read_rows(tables, "documents")
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert_rows_equal(
        queries.benchmark_leaks(spark, tables).select("doc_id", "contaminated"),
        expected,
    )
