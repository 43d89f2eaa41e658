"""Login validation: a name is in use from an accepted login until its next disconnect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import normalize_text
from tallyworks.operators.removals import filter_after_last_removal
from tallyworks.operators.running import LastNonNull
from tallyworks.plans.game.events import EVENT_ORDER, event_order_window


def get_presence_events(events: DataFrame) -> DataFrame:
    """Return login and disconnect events with a trimmed, lowercase ``name`` and an ``is_login`` flag."""
    event_type = F.col("event_type")
    name = F.coalesce(normalize_text(F.col("player")), F.lit(""))
    presence_events = events.filter(event_type.isin("login", "disconnect"))
    return presence_events.select(
        *EVENT_ORDER, name.alias("name"), (event_type == "login").alias("is_login")
    )


def resolve_logins(presence_events: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each login: ``accepted``, ``empty_name`` or ``name_in_use``.

    A rejected login does not release the name, so only the previous event for that name matters.
    """
    was_active = LastNonNull(F.col("is_login"), before=True)
    with_previous_state = event_order_window(presence_events, "name").running(
        presence_events.distinct(), {"was_active": was_active}
    )
    outcome = (
        F.when(F.col("name") == "", "empty_name")
        .when(F.col("was_active"), "name_in_use")
        .otherwise("accepted")
    )
    return with_previous_state.filter("is_login").select(
        "event_id", "event_ts", "name", outcome.alias("outcome")
    )


def get_active_roster(presence_events: DataFrame) -> DataFrame:
    """Return the names still logged in at the end of the log, with the timestamp of each accepted login."""
    named_events = presence_events.filter(F.col("name") != "").withColumn(
        "at", F.struct(*EVENT_ORDER)
    )
    logins_since_disconnect = filter_after_last_removal(
        named_events.filter("is_login"), named_events.filter(~F.col("is_login")), "name"
    )
    return logins_since_disconnect.groupBy("name").agg(
        F.min("event_ts").alias("active_since")
    )
