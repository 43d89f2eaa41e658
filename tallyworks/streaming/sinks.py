"""Exactly-once streaming sinks backed by Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.operators.cleaning import union_all
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import last_rows_per_key
from tallyworks.session import overridden
from tallyworks.sources import files
from tallyworks.sources.versions import VersionedDirectory

TRIGGER_INTERVAL_KEY = "spark.tallyworks.triggerInterval"
NUM_BUCKETS_KEY = "spark.tallyworks.streamBuckets"
DEFAULT_NUM_BUCKETS = 4
MERGED_RUNS = 8

BATCH_ID_COL = "_batch"

_REMOVED, _BUCKET = "_removed", "bucket"

_WRITE_CONF = {
    # One open file per bucket lets a task skip sorting by bucket, which spills to disk when rows are wide.
    "spark.sql.maxConcurrentOutputFileWriters": "17",
    # Each open file buffers one row group.
    "parquet.block.size": str(16 * 2**20),
    # Unlike Snappy, zstd looks back far enough to compress the frames repeated across overlapping windows.
    "spark.sql.parquet.compression.codec": "zstd",
}


class BatchLog:
    """An append-only log of micro-batch rows, partitioned by batch ID and by a hash bucket of ``key``.

    Writes are idempotent, so retrying a batch after a failure is safe. The first batch fixes the bucket count.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.batches = VersionedDirectory(spark, root)
        if not self.batches.has(0):
            files.write_text(
                spark,
                f"{root}/_buckets",
                spark.conf.get(NUM_BUCKETS_KEY, str(DEFAULT_NUM_BUCKETS)),
            )
        self.buckets = range(int(files.read_text(spark, f"{root}/_buckets")))
        self.bucket = F.pmod(F.hash(key), F.lit(len(self.buckets)))

    def write(self, batch_id: int, rows: DataFrame) -> None:
        with overridden(rows.sparkSession, _WRITE_CONF):
            self.batches.publish(
                {"rows": rows.withColumn(_BUCKET, self.bucket)}, batch_id, [_BUCKET]
            )

    def read(self, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        """Read the given ``(batch_id, bucket)`` partitions in a single scan."""
        return self.batches.read_partitions("rows", _BUCKET, partitions)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read((batch_id, bucket) for bucket in self.buckets)

    def parts_of(self, rows: DataFrame, batch_ids: Column) -> list[tuple[int, int]]:
        """Return the distinct ``(batch_id, bucket)`` partitions referenced by each row's key and ``batch_ids`` array."""
        return [
            tuple(partition)
            for partition in rows.select(F.explode(batch_ids), self.bucket)
            .distinct()
            .collect()
        ]


class UpsertTable:
    """A plain Parquet table that supports per-batch upserts and deletes, bucketed by the first of its ``keys``.

    Each batch writes its changes as one run per bucket. Once a bucket has ``MERGED_RUNS`` runs spanning the same
    number of batches, they are compacted. Compaction is staggered across buckets. Read and write amplification
    therefore grow logarithmically with the number of batches.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self._log = BatchLog(spark, root, keys[0])
        self._keys = list(keys)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._log.batches.has(batch_id)

    def last_batch(self) -> int:
        batch_ids = self._log.batches.numbers()
        if not batch_ids:
            raise FileNotFoundError(
                f"No batch has reached {self._log.batches.root} yet"
            )
        return batch_ids[-1]

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply one batch of changes. ``upserts`` must have one row per key and takes precedence over ``deletes``."""
        changes = upserts.withColumn(_REMOVED, F.lit(False))
        if deletes is not None:
            changes = union_all(
                [changes, deletes.select(*self._keys).withColumn(_REMOVED, F.lit(True))]
            )
            with_priority = changes.withColumn("_stays", ~F.col(_REMOVED))
            changes = last_rows_per_key(with_priority, self._keys, ["_stays"], 1).drop(
                "_stays"
            )
        self.store_changes(batch_id, changes)

    def store_changes(self, batch_id: int, changes: DataFrame) -> None:
        """Write one batch of changes, given as one row per key with ``_removed`` as the tombstone flag."""
        rows = changes.withColumn(BATCH_ID_COL, F.lit(batch_id))
        if runs_to_compact := set(_runs(batch_id - 1, self._log.buckets)) - set(
            _runs(batch_id, self._log.buckets)
        ):
            rows = last_rows_per_key(
                rows.unionByName(self._log.read(runs_to_compact)),
                self._keys,
                [BATCH_ID_COL],
                1,
            )
        self._log.write(batch_id, rows)

    def read(
        self, batch_id: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``batch_id``, which defaults to the latest batch.

        If ``matching`` is given, return only rows whose bucket key appears in it. Only the buckets for those keys are
        scanned, and other keys are filtered out before row versions are deduplicated.
        """
        as_of_batch = self.last_batch() if batch_id is None else batch_id
        buckets = (
            self._log.buckets
            if matching is None
            else matching.agg(F.collect_set(self._log.bucket)).first()[0]
        )
        rows = self._log.read(_runs(as_of_batch, buckets))
        if matching is not None:
            rows = lookup_join(
                rows,
                matching.select(self._keys[0]).distinct(),
                self._keys[:1],
                "left_semi",
            )
        latest_rows = (
            last_rows_per_key(rows, self._keys, [BATCH_ID_COL], 1)
            if as_of_batch
            else rows
        )
        return latest_rows.filter(~F.col(_REMOVED)).drop(_REMOVED, BATCH_ID_COL)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted and the keys deleted by a batch."""
        return (
            self._log.read_batch(batch_id)
            .filter(F.col(BATCH_ID_COL) == batch_id)
            .drop(_REMOVED, BATCH_ID_COL)
        )

    def written_for(self, rows: DataFrame, batch_ids: Column) -> DataFrame:
        """Return a superset of the upserts for each row's bucket key in its ``batch_ids``, including superseded ones."""
        return (
            self._log.read(self._log.parts_of(rows, batch_ids))
            .filter(~F.col(_REMOVED))
            .drop(_REMOVED, BATCH_ID_COL)
        )


class PartitionedSnapshot:
    """A plain Parquet snapshot of an :class:`UpsertTable`, partitioned by a subset of its keys.

    The first batch of each job run writes a new version under ``root``. Later batches overwrite only changed partitions.
    """

    def __init__(
        self, spark: SparkSession, table: UpsertTable, root: str, columns: Sequence[str]
    ):
        self._table = table
        self._versions = VersionedDirectory(spark, root)
        self._columns = columns
        self._own_path = None

    def refresh(self, batch_id: int) -> None:
        rows = self._table.read(batch_id)
        if self._own_path is None:
            with self._versions.new_version(self._versions.unused_number()) as path:
                self._writer(rows).parquet(path)
            self._own_path = path
            return

        changed_partitions = self._partitions(self._table.changed_by(batch_id))
        for column in self._columns:
            rows = rows.filter(
                F.col(column).isin(
                    {partition[column] for partition in changed_partitions}
                )
            )
        self._writer(rows).option("partitionOverwriteMode", "dynamic").parquet(
            self._own_path, mode="overwrite"
        )
        for empty_partition in changed_partitions - self._partitions(rows):
            partition_dirs = (
                f"{column}={quote(str(value), safe='+')}"
                for column, value in empty_partition.asDict().items()
            )
            rows.drop(*self._columns).limit(0).write.parquet(
                "/".join([self._own_path, *partition_dirs]), mode="overwrite"
            )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.hint("rebalance", *self._columns).write.partitionBy(*self._columns)

    def _partitions(self, rows: DataFrame) -> set[Row]:
        return set(rows.select(*self._columns).distinct().collect())


def _runs(as_of_batch: int, buckets: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Yield ``(batch_id, bucket)`` for every run that makes up the table at ``as_of_batch``."""
    for bucket in buckets:
        batch_id = as_of_batch
        while batch_id >= 0:
            yield batch_id, bucket
            run_length = 1
            while (batch_id + bucket + 1) % (run_length * MERGED_RUNS) == 0:
                run_length *= MERGED_RUNS
            batch_id -= run_length


def for_each_batch(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of the available input, checkpointing under ``output``."""
    _run_streaming_query(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output,
    )


def append_rows(stream_df: DataFrame, output: str) -> DataFrame:
    """Append all available rows to the table under ``output`` and return that table."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{output}/table")
    _run_streaming_query(stream_df.sparkSession, writer, output)
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{output}/table"
    )


def upsert_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    output: str,
    delete_when: Column | None = None,
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregate into the table under ``output`` and return that table.

    Groups that match ``delete_when`` are deleted instead.
    """
    table = UpsertTable(aggregate_df.sparkSession, f"{output}/table", keys)

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits a batch's state only when the batch is computed, so a retried batch must be computed too.
            changes.write.format("noop").mode("overwrite").save()
        else:
            table.store_changes(batch_id, changes)

    is_deleted = F.lit(False) if delete_when is None else delete_when
    for_each_batch(
        aggregate_df.withColumn(_REMOVED, is_deleted), output, upsert_batch, "update"
    )
    return table.read()


def _run_streaming_query(
    spark: SparkSession, writer: DataStreamWriter, output: str
) -> None:
    """Run the query until all available input is processed or, if the session sets a trigger interval, until stopped."""
    interval = spark.conf.get(TRIGGER_INTERVAL_KEY, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    ).start().awaitTermination()
