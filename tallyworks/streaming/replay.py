"""Apply order-sensitive rules to a stream whose events may arrive arbitrarily late.

A watermark would drop late events, and per-key stateful functions would process a hot key in a single task. Instead,
each micro-batch runs the rule's batch implementation over the new events, preceded by the *carry-over state*: a few
events that summarize each key's history. A key that receives a late event is rolled back to its last restore point
before that event. Its subsequent events are replayed from a journal, and invalidated results are deleted.

Each key tracks the batches it appeared in, so a rollback reads only the key's bucket in those batches. Restore points
and batch history are downsampled with age, which makes a rollback about an eighth longer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import union_all
from tallyworks.sources import files
from tallyworks.sources.workspace import materialize
from tallyworks.streaming.sinks import (
    BATCH_ID_COL,
    BatchLog,
    UpsertTable,
    for_each_batch,
)

SETTLED_AT_COL = "settled_at"

# Number of significant bits of a batch's age to preserve when downsampling history.
AGE_DIGITS = 4

_MID_BATCH_COL = "_midway"
_RESTORE_POINTS_TYPE = (
    "array<struct<batch: int, midway: boolean, through: timestamp_ntz>>"
)
_BATCH_HISTORY_TYPE = "array<struct<first: int, batch: int, newest: timestamp_ntz>>"


@dataclass(frozen=True)
class OrderedRule:
    """A rule whose results depend on the ``time`` order of the events within each non-null ``key``.

    ``advance`` takes events, which may contain duplicates, and returns two DataFrames:

    * the results, each with its ``key``, the ``identity`` columns that complete its primary key, and ``settled_at``,
      the event time after which it is final;
    * the carry-over state: events that, substituted for the full history, must produce the same results for anything
      finalized later.
    """

    key: str
    time: str
    identity: Sequence[str]
    advance: Callable[[DataFrame], tuple[DataFrame, DataFrame]]


class ReplayProcessor:
    """Applies an :class:`OrderedRule` to a stream, storing its ``results`` and state under ``output``."""

    def __init__(self, spark: SparkSession, rule: OrderedRule, output: str):
        self._spark = spark
        self._rule = rule
        self._output = output
        self._journal = BatchLog(spark, f"{output}/journal", rule.key)
        self._carried = BatchLog(spark, f"{output}/carried", rule.key)
        self._histories = UpsertTable(spark, f"{output}/histories", [rule.key])
        self.results = UpsertTable(spark, f"{output}/table", [rule.key, *rule.identity])

    def run(
        self, events: DataFrame, then: Callable[[int], None] | None = None
    ) -> DataFrame:
        """Process available events and return all results, calling ``then`` after each batch's results are written."""
        for_each_batch(
            events,
            self._output,
            lambda batch_df, batch_id: self._handle(batch_df, batch_id, then),
        )
        files.write_text(self._spark, self._end_marker(), "")
        return self.results.read().drop(SETTLED_AT_COL)

    def is_open(self) -> Column:
        """Return whether a result is pending: the input has not ended and no key's events have reached ``settled_at``."""
        if files.exists(self._spark, self._end_marker()):
            return F.lit(False)
        return (
            F.col(SETTLED_AT_COL)
            > self._histories.read().agg(F.max(F.array_max("visits.newest"))).scalar()
        )

    def _end_marker(self) -> str:
        return f"{self._output}/input_ended/{self.results.last_batch()}"

    def _handle(
        self, batch_df: DataFrame, batch_id: int, then: Callable[[int], None] | None
    ) -> None:
        """Process one micro-batch. Key histories are written last, so a retry starts from the same state."""
        if self._histories.has(batch_id):
            return
        self._journal.write(batch_id, batch_df)
        events = self._journal.read_batch(batch_id)
        replay_plan = self._restarts(events, batch_id)
        event_time = F.col(self._rule.time)
        state_partitions = []
        replay_partitions = []
        stale_results = None
        if batch_id:
            replay_plan = materialize(replay_plan)
            state_partitions = self._carried.parts_of(
                replay_plan, F.array_compact(F.array("_base.batch"))
            )
            replay_partitions = self._journal.parts_of(replay_plan, F.col("_undone"))
        if state_partitions:
            at_restore_point = (F.col(BATCH_ID_COL) == F.col("_base.batch")) & (
                F.col(_MID_BATCH_COL) == F.col("_base.midway")
            )
            events = union_all(
                [
                    events,
                    self._where(
                        self._carried.read(state_partitions),
                        replay_plan,
                        at_restore_point,
                    ).drop(BATCH_ID_COL, _MID_BATCH_COL),
                ]
            )
        if replay_partitions:
            late_keys = replay_plan.dropna(subset=["_undone"])
            events = materialize(
                union_all(
                    [
                        events,
                        self._where(
                            self._journal.read(replay_partitions),
                            late_keys,
                            _is_after_restore_point(event_time),
                        ),
                    ]
                )
            )
            stale_results = self._where(
                self.results.written_for(late_keys, F.col("_undone")),
                late_keys,
                _is_after_restore_point(F.col(SETTLED_AT_COL)),
            )

        results, state = self._rule.advance(events)
        state = state.withColumn(_MID_BATCH_COL, F.lit(False))
        if replay_partitions:
            # Add a restore point just before the late event; otherwise a key that is always late would never retain one.
            _, mid_batch_state = self._rule.advance(
                self._where(events, replay_plan, event_time <= F.col("_before_late"))
            )
            state = state.unionByName(
                mid_batch_state.withColumn(_MID_BATCH_COL, F.lit(True))
            )
        self._carried.write(batch_id, state.withColumn(BATCH_ID_COL, F.lit(batch_id)))
        # Carry-over events lack their own history, so only results finalized after the restore point are valid.
        valid_results = (
            self._where(
                results, replay_plan, _is_after_restore_point(F.col(SETTLED_AT_COL))
            )
            if state_partitions
            else results
        )
        self.results.apply(batch_id, valid_results, stale_results)
        if then:
            then(batch_id)
        self._histories.apply(
            batch_id, replay_plan.select(self._rule.key, "points", "visits")
        )

    def _restarts(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Build a replay plan with each key's restore point (``_base``) and updated ``points`` and ``visits``.

        A key with late events also gets the batch IDs to replay (``_undone``) and the timestamp just before its
        earliest late event (``_before_late``), unless its restore point already ends there.
        """
        key_col = self._rule.key
        time_col = self._rule.time
        key_stats = new_events.groupBy(key_col).agg(
            F.min(time_col).alias("first"), F.max(time_col).alias("last")
        )
        restore_points = F.array().cast(_RESTORE_POINTS_TYPE)
        batch_history = F.array().cast(_BATCH_HISTORY_TYPE)
        if batch_id:
            key_stats = key_stats.join(
                self._histories.read(batch_id - 1, matching=new_events), key_col, "left"
            )
            restore_points = F.coalesce("points", restore_points)
            batch_history = F.coalesce("visits", batch_history)
        valid_points = F.filter(
            restore_points, lambda point: point.through < F.col("first")
        )
        key_stats = key_stats.withColumns(
            {
                "points": valid_points,
                "visits": batch_history,
                "_base": F.try_element_at(valid_points, F.lit(-1)),
            }
        )

        prev_max_ts = F.array_max("visits.newest")
        batch_id_lit = F.lit(batch_id)
        is_late = prev_max_ts >= F.col("first")
        max_ts = F.greatest("last", prev_max_ts)
        before_first_ts = F.col("first") - F.expr("INTERVAL 1 MICROSECOND")
        before_late_ts = F.when(
            is_late & _is_after_restore_point(before_first_ts), before_first_ts
        )
        replay_entries = F.filter(
            "visits", lambda entry: _is_after_restore_point(entry.newest)
        )
        replay_batch_ids = F.flatten(
            F.transform(
                replay_entries, lambda entry: F.sequence(entry.first, entry.batch)
            )
        )
        new_points = F.array(
            F.struct(batch_id_lit, F.lit(True), before_late_ts),
            F.struct(batch_id_lit, F.lit(False), max_ts),
        )
        new_points = F.filter(
            new_points.cast(_RESTORE_POINTS_TYPE),
            lambda point: point.through.isNotNull(),
        )
        replay_plan = key_stats.select(
            key_col,
            "_base",
            F.when(is_late, replay_batch_ids).alias("_undone"),
            before_late_ts.alias("_before_late"),
            F.concat("points", new_points).alias("points"),
            F.concat(
                "visits",
                F.array(F.struct(batch_id_lit, batch_id_lit, max_ts)).cast(
                    _BATCH_HISTORY_TYPE
                ),
            ).alias("visits"),
        )
        batch_ranges = F.zip_with(
            _downsample_history("visits", batch_id, neighbour=-1),
            _downsample_history("visits", batch_id, neighbour=1),
            lambda start, end: end.withField("first", start.first),
        )
        return replay_plan.withColumns(
            {
                "points": _downsample_history("points", batch_id, neighbour=1),
                "visits": batch_ranges,
            }
        )

    def _where(
        self, df: DataFrame, replay_plan: DataFrame, condition: Column
    ) -> DataFrame:
        """Semi-join ``df`` to ``replay_plan`` on the rule's key and ``condition``, which may reference both sides."""
        plan_keys = replay_plan.select(
            F.col(self._rule.key).alias("_key"), "_base", "_before_late"
        )
        return df.join(
            plan_keys, (F.col(self._rule.key) == F.col("_key")) & condition, "left_semi"
        )


def _is_after_restore_point(timestamp: Column) -> Column:
    return F.col("_base").isNull() | (timestamp > F.col("_base.through"))


def _downsample_history(history_col: str, batch_id: int, neighbour: int) -> Column:
    """Keep all recent entries, and older ones only if the entry at offset ``neighbour`` is in another batch range."""

    def get_shift_bits(entry: Column) -> Column:
        return F.greatest(
            F.length(F.bin(batch_id - entry.batch)) - AGE_DIGITS, F.lit(0)
        )

    def get_range_id(entry: Column) -> Column:
        return F.array(
            get_shift_bits(entry),
            F.call_function("shiftright", entry.batch, get_shift_bits(entry)),
        )

    def should_keep(entry: Column, index: Column) -> Column:
        return (get_shift_bits(entry) == 0) | ~get_range_id(entry).eqNullSafe(
            get_range_id(F.get(history_col, index + neighbour))
        )

    return F.filter(history_col, should_keep)
