"""Tests for game logins, timed rounds and rooms."""

import datetime as dt
import os

import pytest

from tallyworks.plans.game import queries, rounds, sql
from tallyworks.streaming import game as streams
from tallyworks.streaming.sinks import TRIGGER_INTERVAL_KEY, BatchLog
from tests import brute_force, odd_rows
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    outage_after_storing,
    read_rows,
    settings,
    table,
)

SQL_CASES = {
    queries.game_logins: sql.GAME_LOGINS,
    queries.game_active_roster: sql.GAME_ACTIVE_ROSTER,
    queries.game_running_score: sql.GAME_RUNNING_SCORE,
    queries.game_rounds: sql.GAME_ROUNDS,
    queries.game_recent_results: sql.GAME_RECENT_RESULTS,
    queries.room_leaderboard: sql.ROOM_LEADERBOARD,
    queries.room_ready_check: sql.ROOM_READY_CHECK,
}
BRUTE_FORCE_CASES = {
    queries.game_logins: "logins",
    queries.game_rounds: "rounds",
    queries.room_leaderboard: "leaderboard",
    queries.room_ready_check: "ready_check",
}
STREAMING_CASES = {
    streams.maintain_logins: "logins",
    streams.maintain_rounds: "rounds",
    streams.maintain_leaderboards: "leaderboard",
    streams.maintain_room_status: "ready_check",
}


def make_event(offset_seconds, event_type, player="a", **overrides):
    event_ts = odd_rows.START + dt.timedelta(seconds=offset_seconds)
    return {
        "event_id": offset_seconds,
        "event_ts": event_ts,
        "event_type": event_type,
        "player": player,
        "room": "hall",
        **overrides,
    }


@pytest.mark.parametrize("query", SQL_CASES)
def test_query_matches_reference_sql(spark, odd_tables, tables, query):
    for data_dir in (odd_tables, tables):
        assert_matches_sql(query(spark, data_dir), SQL_CASES[query], data_dir)


@pytest.mark.parametrize("query", BRUTE_FORCE_CASES)
def test_query_with_split_keys_matches_brute_force(
    spark, odd_tables, split_everything, query
):
    assert_rows_equal(
        query(spark, odd_tables),
        brute_force.compute_game_results(read_rows(odd_tables, "game_events"))[
            BRUTE_FORCE_CASES[query]
        ],
    )


def test_round_time_limit_is_exclusive(spark):
    answers = [
        make_event(second, "answer", word="Sun", guess=" sUN")
        for second in range(50, 61)
    ]
    play_events_df = rounds.get_play_events(
        table(spark, "game_events", [make_event(0, "start"), *answers])
    )
    levels = ["Easy"] * 4 + ["Medium"] * 5 + ["Hard"]
    assert_rows_equal(
        rounds.compute_running_scores(play_events_df).select("score", "level"),
        zip(range(10, 110, 10), levels, strict=True),
    )
    assert_rows_equal(
        rounds.compute_round_results(play_events_df, seconds=53, points=25).select(
            "answers", "score"
        ),
        [(3, 75)],
    )


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_stream_resumes_and_handles_late_events(spark, tmp_path, job):
    ingested_events = []
    for events in odd_rows.split_into_arrival_batches(
        odd_rows.game_events(seed=1), "event_ts", 4
    ):
        ingested_events += events
        append_parquet_file(tmp_path, "game_events", events)
        assert_rows_equal(
            job(spark, str(tmp_path), str(tmp_path / "out")),
            brute_force.compute_game_results(ingested_events)[STREAMING_CASES[job]],
        )


def test_late_event_retracts_result(spark, tmp_path):
    def process_events(*events):
        append_parquet_file(tmp_path, "game_events", events)
        return streams.maintain_room_status(
            spark, str(tmp_path), str(tmp_path / "out")
        ).select("event_id", "players")

    assert_rows_equal(process_events(make_event(1, "join")), [])
    assert_rows_equal(process_events(make_event(3, "ready")), [(3, 1)])
    assert_rows_equal(process_events(make_event(2, "join", "b")), [])
    assert_rows_equal(process_events(make_event(4, "leave", "b")), [(4, 1)])


def test_partially_written_batch_completes_on_restart(spark, tmp_path, monkeypatch):
    events = odd_rows.game_events(seed=2)
    for batch in (events[:300], events[300:]):
        append_parquet_file(tmp_path, "game_events", batch)
    with outage_after_storing(batch_id=1), settings(
        spark, {TRIGGER_INTERVAL_KEY: "1 second"}
    ):
        streams.maintain_logins(
            spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
        )
    logins_df = streams.maintain_logins(
        spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )
    assert_rows_equal(logins_df, brute_force.compute_game_results(events)["logins"])


def test_rollback_reads_only_affected_batches_and_bucket(spark, tmp_path, monkeypatch):
    def make_presence_event(second, player, id_prefix=0):
        return make_event(
            second,
            "disconnect" if second % 30 == 0 else "login",
            player,
            event_id=1000 * id_prefix + second,
        )

    batches = [[make_presence_event(10 * batch_id, "busy")] for batch_id in range(34)]
    batches[2].append(make_presence_event(25, "rare"))
    batches[19].append(make_presence_event(195, "rare"))
    batches[27].append(make_presence_event(275, "new", id_prefix=2))
    batches[28].append(make_presence_event(275, "new", id_prefix=1))
    batches[29].append(make_presence_event(15, "rare"))
    for batch_id in (30, 31, 32):
        batches[batch_id].append(make_presence_event(10 * batch_id - 11, "busy"))
    batches[33].append(
        make_presence_event(90, "busy", id_prefix=1) | {"event_type": "login"}
    )
    for batch_id, events in enumerate(batches):
        append_parquet_file(tmp_path, "game_events", events)
        os.utime(
            max((tmp_path / "game_events.parquet").iterdir()), (batch_id, batch_id)
        )

    replays, original_read = [], BatchLog.read

    def read_and_record_replays(log, partitions):
        df = original_read(log, partitions)
        if log.batches.root.endswith("journal") and isinstance(partitions, list):
            replays.append(
                {
                    (int(path.split("/")[-4]), path.split("/")[-2])
                    for path in df.inputFiles()
                }
            )
        return df

    monkeypatch.setattr(BatchLog, "read", read_and_record_replays)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"},
    ):
        logins_df = streams.maintain_logins(
            spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
        )
    assert_rows_equal(
        logins_df,
        brute_force.compute_game_results(
            [event for events in batches for event in events]
        )["logins"],
    )
    assert all(len({bucket for _, bucket in partitions}) == 1 for partitions in replays)
    tied_replay, very_late_replay, *recurring_replays, busy_replay = (
        sorted(batch_id for batch_id, _ in partitions) for partitions in replays
    )
    assert (tied_replay, very_late_replay, recurring_replays) == (
        [27],
        [2, 19],
        [[29], [29, 30], [30, 31]],
    )
    assert busy_replay == list(range(busy_replay[0], 33)) and 6 <= busy_replay[0] <= 9


def test_round_stays_open_until_timeout_or_end_of_input(spark, tmp_path):
    source_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    append_parquet_file(
        tmp_path,
        "game_events",
        [
            make_event(0, "start", "silent"),
            make_event(50, "start"),
            make_event(60, "start"),
        ],
    )
    append_parquet_file(tmp_path, "game_events", [make_event(61, "answer")])
    with outage_after_storing(batch_id=1):
        streams.maintain_rounds(spark, source_dir, output_dir, files_per_batch=1)
    assert_rows_equal(
        streams.stored_rounds(spark, output_dir).filter("is_open").select("round_id"),
        [(60,)],
    )
    streams.maintain_rounds(spark, source_dir, output_dir, files_per_batch=1)
    assert_rows_equal(
        streams.stored_rounds(spark, output_dir).select("is_open"), [(False,)] * 3
    )
