"""Event ordering for the game's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyworks.operators.running import SplitWindow

EVENT_ORDER = ["event_ts", "event_id"]


def event_order_window(events: DataFrame, *partition_cols: str) -> SplitWindow:
    """Return a split window partitioned by ``partition_cols`` and ordered by event time, then event ID."""
    return SplitWindow.fit(events, partition_cols, EVENT_ORDER)
