"""Single-player rounds: a round accepts answers for 60 seconds, or until the player starts a new one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.text import normalize_text
from tallyworks.operators.ranking import last_rows_per_key
from tallyworks.operators.running import LastNonNull, running_count_if
from tallyworks.plans.game.events import EVENT_ORDER, event_order_window

ROUND_SECONDS = 60
POINTS_PER_WORD = 10
MEDIUM_FROM, HARD_FROM = 50, 100


def round_deadline(started_at: Column, seconds: int = ROUND_SECONDS) -> Column:
    """Return the exclusive end timestamp of a round."""
    return started_at + F.expr(f"INTERVAL {seconds} SECONDS")


def level(score: Column) -> Column:
    return (
        F.when(score >= HARD_FROM, "Hard")
        .when(score >= MEDIUM_FROM, "Medium")
        .otherwise("Easy")
    )


def get_play_events(events: DataFrame) -> DataFrame:
    """Return start and answer events that have a non-null player, with ``is_start`` and ``correct`` flags."""
    event_type = F.col("event_type")
    is_correct = (event_type == "answer") & (
        normalize_text(F.col("guess")) == F.lower("word")
    )
    return events.filter(
        event_type.isin("start", "answer") & F.col("player").isNotNull()
    ).select(
        *EVENT_ORDER,
        "player",
        (event_type == "start").alias("is_start"),
        F.coalesce(is_correct, F.lit(False)).alias("correct"),
    )


def compute_running_scores(
    play_events: DataFrame, seconds: int = ROUND_SECONDS, points: int = POINTS_PER_WORD
) -> DataFrame:
    """Return each answer submitted during a round, with the round's running ``score`` and ``level``."""
    score = points * (F.col("solved") - F.col("start.solved"))
    return (
        _with_previous_start(play_events, seconds)
        .filter(~F.col("is_start") & F.col("in_time"))
        .select(
            "event_id",
            "player",
            F.col("start.event_id").alias("round_id"),
            "correct",
            score.alias("score"),
        )
        .withColumn("level", level(F.col("score")))
    )


def compute_round_results(
    play_events: DataFrame, seconds: int = ROUND_SECONDS, points: int = POINTS_PER_WORD
) -> DataFrame:
    """Return each round's answer count, final score and level, and whether a restart ended it early."""
    new_round = F.when(F.col("is_start"), F.struct(*EVENT_ORDER))
    active_round = F.when(
        F.col("in_time"), F.struct("start.event_ts", "start.event_id")
    )
    score = points * F.count_if("correct")
    return (
        _with_previous_start(play_events, seconds)
        # A mid-round start event belongs to two rounds: it ends the active round and begins a new one.
        .withColumn("of", F.explode(F.array(new_round, active_round)))
        .dropna(subset=["of"])
        .groupBy(
            F.col("of.event_id").alias("round_id"),
            "player",
            F.col("of.event_ts").alias("started_at"),
        )
        .agg(
            F.count_if(~F.col("is_start")).alias("answers"),
            score.alias("score"),
            level(score).alias("level"),
            (F.count_if("is_start") > 1).alias("cut_short"),
        )
    )


def format_recent_results(rounds: DataFrame, limit: int = 5) -> DataFrame:
    """Format each player's last ``limit`` full-length rounds as display text, oldest first."""
    order_cols = ["started_at", "round_id"]
    recent_rounds = last_rows_per_key(
        rounds.filter(~F.col("cut_short")), ["player"], order_cols, limit
    )
    return recent_rounds.select(
        "player",
        F.row_number()
        .over(Window.partitionBy("player").orderBy(*order_cols))
        .alias("position"),
        "round_id",
        F.format_string("Score: %d, Level reached: %s", "score", "level").alias(
            "result"
        ),
    )


def _with_previous_start(play_events: DataFrame, seconds: int) -> DataFrame:
    """Add the player's running count of ``solved`` words, their previous ``start`` event and an ``in_time`` flag."""
    start_event = F.when(F.col("is_start"), F.struct(*EVENT_ORDER, "solved"))
    events = event_order_window(play_events, "player").running(
        play_events.distinct(),
        {"solved": running_count_if(F.col("correct"))},
        {"start": LastNonNull(start_event, before=True)},
    )
    return events.withColumn(
        "in_time", F.col("event_ts") < round_deadline(F.col("start.event_ts"), seconds)
    )
