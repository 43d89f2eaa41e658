"""Datasets stored as one directory per label: Parquet partitions, or one NumPy ``.npy`` file per sample."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from tokenize import TokenError

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.tensors import to_list_array, to_tensor
from tallyworks.sources import files
from tallyworks.sources.outputs import write_parquet
from tallyworks.sources.tables import create_local_df
from tallyworks.sources.versions import VersionedDirectory

# Size limits for a .npy header and for each value. Oversized files are rejected without being opened.
_MAX_HEADER_BYTES, _MAX_VALUE_BYTES = 65_536, 16
_ENTRY_SCHEMA = "path string, is_file boolean, length bigint"


def encode_folder_name(label: Column) -> Column:
    """URL-encode a label as a directory name that is never empty and never has a hidden-file prefix."""
    encoded = F.url_encode(label)
    for character in "._*":
        encoded = F.replace(encoded, F.lit(character), F.lit(f"%{ord(character):X}"))
    return F.when(label == "", "%").otherwise(encoded)


def decode_folder_name(name: Column) -> Column:
    """Invert :func:`encode_folder_name`. Names with invalid URL encoding are returned unchanged."""
    return F.when(name == "%", "").otherwise(F.coalesce(F.try_url_decode(name), name))


def write_by_label(samples: DataFrame, path: str, label_col: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``samples``, partitioned by label, and read it back."""
    # Rebalancing limits the number of files per label while still splitting skewed labels across tasks.
    rebalanced = samples.withColumn(
        "folder", encode_folder_name(F.col(label_col))
    ).hint("rebalance", "folder")
    return write_parquet(rebalanced, path, partition_by=["folder"]).drop("folder")


def write_array_files(
    samples: DataFrame, root: str, label_col: str, shape: tuple[int, ...]
) -> int:
    """Write each ``sequence`` as ``<label>/sample_<sample_no>.npy`` in a new version under ``root``.

    Return the number of files written. Executors write through PyArrow, so ``root`` must be on a file system that
    it supports. File names are derived from the rows, so task retries are idempotent.
    """
    versions = VersionedDirectory(samples.sparkSession, root)
    version = versions.unused_number()
    uri = files.qualify_path(samples.sparkSession, versions.path(version))

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            folders = batch["folder"].to_pylist()
            for folder in set(folders):
                file_system.create_dir(f"{base_path}/{folder}")
            arrays = to_tensor(batch["sequence"], *shape)
            for folder, sample_no, array in zip(
                folders, batch["sample_no"].to_pylist(), arrays, strict=True
            ):
                with file_system.open_output_stream(
                    f"{base_path}/{folder}/sample_{sample_no}.npy"
                ) as file:
                    np.save(file, array, allow_pickle=False)
            yield pa.record_batch({"files": [len(batch)]})

    output_df = samples.select(
        encode_folder_name(F.col(label_col)).alias("folder"), "sample_no", "sequence"
    )
    with versions.new_version(version):
        return (
            output_df.mapInArrow(write_batches, "files bigint")
            .agg(F.sum("files"))
            .first()[0]
            or 0
        )


def resolve_latest_version(spark: SparkSession, root: str) -> str:
    """Return the path of the latest version written by :func:`write_array_files`, or ``root`` if there is none."""
    versions = VersionedDirectory(spark, root)
    return versions.latest() if versions.numbers() else root


def scan_labelled_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List ``path``, ``is_file``, ``length`` and ``label`` for entries in the direct subdirectories of ``dataset_dir``.

    Tasks list the directories through PyArrow, because Spark's readers skip empty and hidden files.
    """
    uri = files.qualify_path(spark, dataset_dir)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = fs.FileSystem.from_uri(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            if entries := file_system.get_file_info(fs.FileSelector(folder)):
                rows = [
                    {
                        "path": entry.path,
                        "is_file": entry.is_file,
                        "length": entry.size or 0,
                    }
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(rows)

    def list_entries(folders: DataFrame) -> DataFrame:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return folders.mapInArrow(list_folders, _ENTRY_SCHEMA).repartition(
            num_partitions, "path"
        )

    root_entries = list_entries(
        create_local_df(spark, "path string", [fs.FileSystem.from_uri(uri)[1:]])
    )
    label = decode_folder_name(F.element_at(F.split("path", "/"), -2))
    return list_entries(root_entries.filter(~F.col("is_file"))).withColumn(
        "label", label
    )


def load_array_files(
    spark: SparkSession, root: str, shape: tuple[int, int]
) -> DataFrame:
    """Load each labelled entry as ``path``, ``label``, ``sample_no``, and a ``sequence`` or an error in ``problem``."""
    dataset_dir = resolve_latest_version(spark, root)
    uri = files.qualify_path(spark, dataset_dir)

    @F.arrow_udf("sequence array<array<float>>, problem string")
    def decode(paths: pa.Array, precheck_errors: pa.Array) -> pa.Array:
        file_system, _ = fs.FileSystem.from_uri(uri)
        arrays = np.zeros((len(paths), *shape), dtype=np.float32)
        entries = zip(
            paths.to_pylist(), precheck_errors.to_pylist(), arrays, strict=True
        )
        errors = [
            error or _read_npy_into(file_system, path, array)
            for path, error, array in entries
        ]
        return pa.StructArray.from_arrays(
            [to_list_array(arrays), pa.array(errors, pa.string())],
            ["sequence", "problem"],
        )

    is_too_large = F.col("length") > _MAX_HEADER_BYTES + _MAX_VALUE_BYTES * math.prod(
        shape
    )
    precheck_error = F.when(~F.col("is_file"), "not a file").when(
        is_too_large, "file is too large"
    )
    decoded = scan_labelled_files(spark, dataset_dir).withColumn(
        "decoded", decode("path", precheck_error)
    )
    sample_no = (
        F.regexp_extract("path", r"(\d+)(\.\w+)?\z", 1)
        .try_cast("bigint")
        .alias("sample_no")
    )
    sequence = F.when(
        F.col("decoded.problem").isNull(), F.col("decoded.sequence")
    ).alias("sequence")
    return decoded.select("path", "label", sample_no, sequence, "decoded.problem")


def _read_npy_into(
    file_system: fs.FileSystem, path: str, target: np.ndarray
) -> str | None:
    """Read a ``.npy`` file into ``target``, or return an error message.

    Only numeric dtypes are accepted, so pickled code is never executed.
    """
    with file_system.open_input_stream(path, compression=None) as stream:
        file = io.BytesIO(stream.read())
        npy = np.lib.format
    try:
        read_header = (
            npy.read_array_header_1_0
            if npy.read_magic(file) == (1, 0)
            else npy.read_array_header_2_0
        )
        shape, column_major, dtype = read_header(file)
        if shape != target.shape or dtype.kind not in "fiu":
            return f"expected numbers of shape {target.shape}, found {dtype} of shape {shape}"
        target[...] = np.frombuffer(file.read(), dtype, target.size).reshape(
            shape, order="F" if column_major else "C"
        )
    except (ValueError, SyntaxError, TokenError) as error:
        return f"not a readable array file: {error}"
    return None
