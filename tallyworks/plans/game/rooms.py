"""Room leaderboards and ready checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.running import LastNonNull, RunningSum, row_number, running
from tallyworks.plans.game.events import EVENT_ORDER, event_order_window

ROOM_PLAYER_KEY = ["room", "player"]
WAITING, STARTED = "waiting", "started"


def get_latest_scores(events: DataFrame) -> DataFrame:
    """Return the latest ``score`` per room and player, or null if the player left. Supports batch and streaming.

    Joining or rejoining a room sets the score to 0, as does a score event with a null score.
    """
    score = F.when(_has_event_type("score"), F.coalesce("score", F.lit(0))).when(
        _has_event_type("join"), 0
    )
    latest_event = F.max(F.struct(*EVENT_ORDER, score.alias("score")))
    room_events = events.filter(_has_event_type("join", "score", "leave")).dropna(
        subset=ROOM_PLAYER_KEY
    )
    return room_events.groupBy(*ROOM_PLAYER_KEY).agg(
        latest_event["score"].alias("score")
    )


def leaderboard(scores: DataFrame) -> DataFrame:
    """Return the players still in each room with their ``position``, ranked by descending score, then by name."""
    # Bitwise NOT reverses the sort order of all integers; negation would overflow on the minimum value.
    active_players = scores.dropna(subset=["score"]).withColumn(
        "behind", F.bitwise_not("score")
    )
    return running(
        active_players, ["room"], ["behind", "player"], position=row_number()
    ).drop("behind")


def get_lobby_events(events: DataFrame) -> DataFrame:
    """Return the events that affect the ready check. ``set_status`` is the event's status override, if any."""
    is_lobby_event = _has_event_type("reset") | (
        _has_event_type("join", "ready", "leave") & F.col("player").isNotNull()
    )
    return events.filter(is_lobby_event & F.col("room").isNotNull()).select(
        *EVENT_ORDER,
        *ROOM_PLAYER_KEY,
        "event_type",
        F.when(_has_event_type("reset"), WAITING).alias("set_status"),
    )


def detect_status_changes(lobby_events: DataFrame) -> DataFrame:
    """Return the events that change a room's ``status``, with the resulting player and ready-player counts.

    A room starts when both counts are equal and positive, and returns to waiting after a reset. The counts are
    running sums of per-player deltas, which avoids collecting a room's full set of players.
    """
    zero_on_leave = F.when(_has_event_type("leave"), 0)
    present_flag = zero_on_leave.when(_has_event_type("join"), 1)
    ready_flag = zero_on_leave.when(_has_event_type("ready"), 1)
    player_states = event_order_window(lobby_events, *ROOM_PLAYER_KEY).running(
        lobby_events.distinct(),
        {
            "was_present": LastNonNull(present_flag, before=True),
            "was_ready": LastNonNull(ready_flag, before=True),
        },
    )
    running_counts = {
        "players": RunningSum(present_flag - F.coalesce("was_present", F.lit(0))),
        "ready_players": RunningSum(ready_flag - F.coalesce("was_ready", F.lit(0))),
    }
    all_ready = (F.col("players") == F.col("ready_players")) & (F.col("players") > 0)
    status = F.coalesce("set_status", F.when(all_ready, STARTED))
    room_states = event_order_window(lobby_events, "room").running(
        player_states,
        running_counts,
        {"status_before": LastNonNull(status, before=True)},
    )
    return room_states.filter(
        status != F.coalesce("status_before", F.lit(WAITING))
    ).select("event_id", "room", "event_ts", status.alias("status"), *running_counts)


def _has_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)
