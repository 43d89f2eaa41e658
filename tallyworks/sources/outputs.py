"""Writers for job outputs that are overwritten on rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tallyworks.sources import files


def create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise an error if ``path`` exists and is not a previous job output.

    A hidden marker file next to the path identifies it as an output. It is written first, so failed runs can be retried.
    """
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    marker_path = f"{parent_dir}{separator}.{name}.output"
    if not files.exists(df.sparkSession, marker_path):
        if files.exists(df.sparkSession, path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run"
            )
        files.write_text(df.sparkSession, marker_path, "")
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back."""
    create_overwrite_writer(df, path, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
