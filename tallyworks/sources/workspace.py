"""Shared scratch space that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, initializing it from ``spark.checkpoint.dir`` if needed.

    If the setting is absent, a local session falls back to a temporary directory that is removed on process exit.
    A cluster has no such fallback, because its executors could not access that directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for the output of one run."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, so that downstream steps and their retries see the same rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def reused(df: DataFrame) -> Iterator[None]:
    """Persist ``df`` for the duration of a block, so it is computed once for all actions whose plans include it.

    Partitioning is preserved. Partitions are cached on executor disks and recomputed if an executor is lost.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        df.unpersist()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
