"""Helpers shared by the tests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.tables import SCHEMAS, table_path
from tallyworks.streaming.sinks import UpsertTable


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def outage_after_storing(batch_id: int) -> Iterator[None]:
    """Inject a failure after the first table write of micro-batch ``batch_id`` and assert that the stream fails."""
    store_changes = UpsertTable.store_changes

    def store_then_fail(
        self: UpsertTable, current_batch_id: int, changes_df: DataFrame
    ) -> None:
        store_changes(self, current_batch_id, changes_df)
        if current_batch_id == batch_id:
            raise OSError("made-up outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(UpsertTable, "store_changes", store_then_fail)
        yield


def capture_checkpoints(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession
) -> list[DataFrame]:
    """Patch ``DataFrame.checkpoint`` and return a list that records each DataFrame checkpointed afterwards."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    return checkpointed_dfs


def collect_validated_rows(df: DataFrame, schema: str, *key: str) -> list[Row]:
    """Collect ``df``, asserting that it matches ``schema``, is non-empty and is unique on the ``key`` columns."""
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
    rows = df.collect()
    assert len({tuple(row[name] for name in key) for row in rows}) == len(rows) > 0
    return rows


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts using the schema of input table ``name``. Missing columns are null."""
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def append_parquet_file(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` as a new Parquet file to the input table ``name`` in ``data_dir``."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            left, right, tolerance
        ), f"{left} != {right} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` matches the result of running ``sql`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
                )
        expected = conn.sql(sql)
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        assert_rows_equal(df, expected.fetchall(), tolerance=1e-7)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 4) for value in row if isinstance(value, float)]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
