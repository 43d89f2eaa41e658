"""Tests for the command-line interface."""

import datetime as dt

import pytest

from tallyworks import cli
from tallyworks.plans.game.sql import ROOM_LEADERBOARD
from tests.support import assert_matches_sql


def test_help_lists_all_commands():
    assert all(name in cli.build_parser().format_help() for name in cli.COMMANDS)


def test_query_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert "inventory_policy" in help_text and all(
        name in help_text for name in cli.discover_queries()
    )


def test_options_parse_to_expected_types():
    parse = cli.build_parser().parse_args
    args = parse("risk-triage f m --seller-states QB MULTI --cutoff 0.7".split())
    assert (args.seller_states, args.categories, args.percent, args.cutoff) == (
        ["QB", "MULTI"],
        (),
        20,
        0.7,
    )
    assert parse("attendance-history s --date 2023-01-31".split()).date == dt.date(
        2023, 1, 31
    )
    assert parse("delivery-features s o --no-export-csv".split()).export_csv is False
    assert parse("sales-ingest a.csv b.csv o".split()).dumps == ["a.csv", "b.csv"]


def test_command_runs_job_and_saves_result(spark, small_tables, tmp_path):
    cli.main(
        [
            "stream-leaderboards",
            small_tables,
            str(tmp_path / "out"),
            "--save-result",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), ROOM_LEADERBOARD, small_tables
    )
