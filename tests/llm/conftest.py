import pytest

from tallyworks.llm import joins
from tallyworks.llm.word_tables import COMMON_WORDS_SETTING
from tallyworks.operators.joins import BROADCAST_ROWS_SETTING
from tests.support import settings


@pytest.fixture
def large_corpus_paths(spark, monkeypatch):
    """Force the large-corpus code paths by salting even small groups and disabling most broadcasts."""
    monkeypatch.setattr(joins, "SLICE_ROWS", 1)
    limits = {BROADCAST_ROWS_SETTING: "0", COMMON_WORDS_SETTING: "20"}
    with settings(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-corpus and large-corpus code paths."""
    if request.param == "large":
        request.getfixturevalue("large_corpus_paths")
