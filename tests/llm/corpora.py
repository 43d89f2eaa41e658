"""Small, fully synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.tables import create_local_df, table_path

Row = tuple[int | None, str | None]

SYLLABLES = ["ka", "lo", "mi", "né", "su", "tra", "vo", "zü"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row spans count score first copy fingerprint label word ids part order group _salt a.b".split()


def prose(rng: random.Random, words: int) -> str:
    """Generate random text with eight words per sentence and three sentences per line."""
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, words, 8)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text: all uppercase, symbol-heavy, or a single repeated word."""
    tokens = prose(rng, words).split()
    return rng.choice(
        ["!! ".join(tokens).upper(), "### ".join(tokens), " ".join(tokens[:1] * words)]
    )


def make_edge_case_documents(seed: int = 0) -> list[Row]:
    """Return rows covering null ids and texts, empty, blank and long texts, duplicates and unusual characters."""
    rng = random.Random(seed)
    first, second, third = (prose(rng, 120) for _ in range(3))
    return [
        (1, first),
        (1, first),
        (2, first.upper()),
        (3, first.replace("k", "K")),
        (4, None),
        (5, ""),
        (6, " \t\n\v\f\r"),
        (7, second),
        (7, third),
        (None, second),
        (None, None),
        (-8, "one"),
        (
            2**62,
            "a\N{NO-BREAK SPACE} b\x1c c \N{IDEOGRAPHIC SPACE} 漢字 😀\0 it's  İ\r\n\n 12.5 <|endoftext|> x ",
        ),
        (9, prose(rng, 45_000)),
        (10, "z" * 30_000),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return create_local_df(spark, "doc_id bigint, text string", list(rows))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_only_filtered(result_df: DataFrame, expected: Iterable[Row]) -> None:
    """Assert that ``result_df`` has exactly the ``expected`` documents, with the conflicting columns unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        ((*r, *CONFLICTING_COLUMNS) for r in expected), key=repr
    )


def write_source_tables(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)
