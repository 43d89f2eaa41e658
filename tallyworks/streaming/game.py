"""Streaming jobs that derive logins, round results, leaderboards and room status from game events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import union_all
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import last_rows_per_key
from tallyworks.plans.game import logins, rooms, rounds
from tallyworks.plans.game.events import EVENT_ORDER
from tallyworks.sources.tables import stream_table
from tallyworks.sources.workspace import materialize
from tallyworks.streaming.replay import SETTLED_AT_COL, OrderedRule, ReplayProcessor
from tallyworks.streaming.sinks import upsert_aggregate

_MAX_ID_SENTINEL = 2**63 - 1


def maintain_logins(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Accept or reject incoming logins and store the decisions."""
    presence = logins.get_presence_events(
        stream_table(spark, source, "game_events", files_per_batch)
    )
    return ReplayProcessor(
        spark, OrderedRule("name", "event_ts", ["event_id"], _advance_logins), output
    ).run(presence)


def maintain_rounds(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Insert a result when each round starts and update it as answers arrive, including late ones."""
    play = rounds.get_play_events(
        stream_table(spark, source, "game_events", files_per_batch)
    )
    return _create_round_replay(spark, output).run(play)


def stored_rounds(spark: SparkSession, output: str) -> DataFrame:
    """Read the rounds table with an ``is_open`` flag. Can be called while the stream is running.

    A round closes when its player starts another, when any player's event is at least 60 seconds past its start, or
    when the input ends.
    """
    processor = _create_round_replay(spark, output)
    return (
        processor.results.read()
        .withColumn("is_open", processor.is_open() & ~F.col("cut_short"))
        .drop(SETTLED_AT_COL)
    )


def maintain_leaderboards(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert each player's latest score and delete players who left. Ranks are computed on read."""
    scores = rooms.get_latest_scores(
        stream_table(spark, source, "game_events", files_per_batch)
    )
    return rooms.leaderboard(
        upsert_aggregate(
            scores, rooms.ROOM_PLAYER_KEY, output, delete_when=F.col("score").isNull()
        )
    )


def maintain_room_status(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Start and reset rooms based on join, ready and leave events, and store the status changes."""
    lobby = rooms.get_lobby_events(
        stream_table(spark, source, "game_events", files_per_batch)
    )
    return ReplayProcessor(
        spark, OrderedRule("room", "event_ts", ["event_id"], _advance_rooms), output
    ).run(lobby)


def _create_round_replay(spark: SparkSession, output: str) -> ReplayProcessor:
    return ReplayProcessor(
        spark, OrderedRule("player", "event_ts", ["round_id"], _advance_rounds), output
    )


def _advance_logins(presence: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return login decisions and the carry-over state: the latest event for each name."""
    decisions = logins.resolve_logins(presence).withColumnRenamed(
        "event_ts", SETTLED_AT_COL
    )
    return decisions, last_rows_per_key(presence, ["name"], EVENT_ORDER, 1)


def _advance_rounds(play: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return round results and the carry-over state: each player's last 60 seconds, which cover any open round."""
    results = rounds.compute_round_results(play).withColumn(
        SETTLED_AT_COL, rounds.round_deadline(F.col("started_at"))
    )
    latest_times = play.groupBy("player").agg(F.max("event_ts").alias("newest"))
    recent_events = lookup_join(play, latest_times, ["player"]).filter(
        rounds.round_deadline(F.col("event_ts")) > F.col("newest")
    )
    return results, recent_events.drop("newest").distinct()


def _advance_rooms(lobby: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return room status changes and the carry-over state.

    The state holds the active join and ready events, followed by a synthetic event that sets each room's status.
    """
    changes = materialize(rooms.detect_status_changes(lobby))
    player_events = lobby.groupBy(*rooms.ROOM_PLAYER_KEY).agg(
        F.array(_latest_event("join"), _latest_event("ready")).alias("marks"),
        _latest_event("leave").alias("left"),
    )
    active_events = F.filter(
        F.array_compact("marks"),
        lambda event: F.col("left").isNull() | (event > F.col("left")),
    )
    last_status = F.max_by(
        "status", F.when(F.col("status").isNotNull(), F.struct(*EVENT_ORDER))
    )
    status_events = (
        union_all([lobby, changes])
        .groupBy("room")
        .agg(
            F.max("event_ts").alias("event_ts"),
            F.lit(_MAX_ID_SENTINEL).alias("event_id"),
            F.coalesce(last_status, F.lit(rooms.WAITING)).alias("set_status"),
        )
    )
    state = union_all(
        [
            player_events.select(*rooms.ROOM_PLAYER_KEY, F.inline(active_events)),
            status_events,
        ]
    )
    return changes.withColumn(SETTLED_AT_COL, F.col("event_ts")), state


def _latest_event(event_type: str) -> Column:
    return F.max(
        F.when(F.col("event_type") == event_type, F.struct(*EVENT_ORDER, "event_type"))
    )
