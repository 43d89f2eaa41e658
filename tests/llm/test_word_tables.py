"""Tests for summing word table values per document. The words and the URL are synthetic."""

from tallyworks.llm.blocks import lower_words
from tallyworks.llm.word_tables import WordTableAggregator, count_words
from tallyworks.sources.workspace import materialize
from tests.llm.corpora import documents
from tests.support import assert_rows_equal


def test_frequent_long_word_is_excluded_from_join(spark, large_corpus_paths):
    url = "https://example.org/" + "path/" * 30
    docs_df = documents(
        spark, [(doc_id, f"see {url} word{doc_id}") for doc_id in range(50)]
    )
    aggregator = WordTableAggregator(
        materialize(
            count_words(docs_df, lower_words).selectExpr("*", "count AS total")
        ),
        ["total"],
    )
    partial_df = aggregator.start(docs_df, lower_words)
    assert_rows_equal(
        partial_df.select("doc_id", "rare_words"),
        [(doc_id, [f"word{doc_id}"]) for doc_id in range(50)],
    )
    assert_rows_equal(
        aggregator.finish(partial_df), [(doc_id, 101) for doc_id in range(50)]
    )
