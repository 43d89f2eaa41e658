"""Versioned output directories with atomic commits."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources import files

_VERSION_GLOB = "[0-9]" * 6 + "*"
_COMMIT_MARKER = "_COMMITTED"
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class VersionedDirectory:
    """A directory of versions ``root/000000``, ``root/000001`` and so on, each containing tables or a model.

    A version becomes visible once its commit marker exists. The marker is written last, so if a job fails midway,
    readers still see the previous version. A single writer is assumed, and old versions are retained.
    """

    spark: SparkSession
    root: str

    def path(self, version: int) -> str:
        return f"{self.root}/{version:06d}"

    def numbers(self, containing: str = _COMMIT_MARKER) -> list[int]:
        """Return the committed versions, oldest first, optionally only those ``containing`` the named table or file."""
        matches = [
            files.glob(self.spark, f"{self.root}/{_VERSION_GLOB}/{name}")
            for name in {containing, _COMMIT_MARKER}
        ]
        return sorted(
            set.intersection(
                *({int(path.split("/")[-2]) for path in paths} for paths in matches)
            )
        )

    def unused_number(self) -> int:
        """Return the next version number after all existing versions, including uncommitted ones."""
        paths = files.glob(self.spark, f"{self.root}/{_VERSION_GLOB}")
        return max((int(path.split("/")[-1]) for path in paths), default=-1) + 1

    def has(self, version: int) -> bool:
        return files.exists(self.spark, f"{self.path(version)}/{_COMMIT_MARKER}")

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored under {self.root}")
        return self.path(versions[-1])

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield the path of ``version``, by default the next one, and commit it if the block succeeds."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        yield self.path(version)
        files.write_text(self.spark, f"{self.path(version)}/{_COMMIT_MARKER}", "")

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write the named Parquet tables as one version. This is a no-op if ``version`` is already committed."""
        if version is not None and self.has(version):
            return
        with self.new_version(version) as path:
            for name, df in tables.items():
                df.write.partitionBy(*partition_by).parquet(
                    f"{path}/{name}", mode="overwrite"
                )
                # Save the schema, because an empty partitioned table has no data files to infer it from.
                files.write_text(
                    self.spark, f"{path}/{name}/{_SCHEMA_FILE}", df.schema.json()
                )

    def read(self, table: str, *versions: int) -> DataFrame:
        """Read ``table`` across the given versions, or from the latest version if none are given."""
        paths = [f"{self.path(version)}/{table}" for version in versions] or [
            f"{self.latest()}/{table}"
        ]
        return self.spark.read.schema(self._schema(paths[-1])).parquet(*paths)

    def read_partitions(
        self, table: str, partition_col: str, partitions: Iterable[tuple[int, int]]
    ) -> DataFrame:
        """Read the given (version, partition value) pairs in a single scan, omitting ``partition_col``."""
        requested = set(partitions)
        paths = [
            path
            for version in sorted({version for version, _ in requested})
            for path in files.glob(
                self.spark, f"{self.path(version)}/{table}/{partition_col}=*"
            )
            if (version, int(path.rpartition("=")[2])) in requested
        ]
        schema = StructType(
            [
                field
                for field in self._schema(f"{self.path(0)}/{table}")
                if field.name != partition_col
            ]
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _schema(self, table_path: str) -> StructType:
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, f"{table_path}/{_SCHEMA_FILE}"))
        )
