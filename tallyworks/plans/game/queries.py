"""Word game queries. Each reads from a folder containing the ``game_events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.game import logins, rooms, rounds
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_scratch_path
from tallyworks.streaming import game as streams


def game_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each login attempt."""
    return logins.resolve_logins(
        logins.get_presence_events(_read_events(spark, folder))
    ).drop("event_ts")


def game_active_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names still logged in at the end of the log, with their login timestamps."""
    return logins.get_active_roster(
        logins.get_presence_events(_read_events(spark, folder))
    )


def game_running_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running score and level after each answer, correct or not."""
    return rounds.compute_running_scores(
        rounds.get_play_events(_read_events(spark, folder))
    )


def game_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final score and level of each round."""
    return rounds.compute_round_results(
        rounds.get_play_events(_read_events(spark, folder))
    )


def game_recent_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's last five results, oldest first."""
    return rounds.format_recent_results(game_rounds(spark, folder))


def room_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the players currently in each room by their latest score."""
    return rooms.leaderboard(rooms.get_latest_scores(_read_events(spark, folder)))


def room_ready_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each room's transitions between ``waiting`` and ``started``."""
    return rooms.detect_status_changes(
        rooms.get_lobby_events(_read_events(spark, folder))
    )


def game_logins_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all events and return the stored login outcomes."""
    return streams.maintain_logins(spark, folder, new_scratch_path(spark, "logins"))


def game_rounds_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all events and return the stored round results."""
    return streams.maintain_rounds(
        spark, folder, new_scratch_path(spark, "game-rounds")
    )


def room_leaderboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all events and return the stored leaderboards."""
    return streams.maintain_leaderboards(
        spark, folder, new_scratch_path(spark, "leaderboards")
    )


def room_ready_check_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all events and return the stored room status changes."""
    return streams.maintain_room_status(
        spark, folder, new_scratch_path(spark, "room-status")
    )


def _read_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_events")
