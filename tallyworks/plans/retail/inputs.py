"""Load the sales inputs from Parquet tables or CSV exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import parse_flag
from tallyworks.operators.cleaning import clean_column_names, union_all
from tallyworks.operators.quality import require_columns
from tallyworks.sources import files
from tallyworks.sources.csv import apply_schemas, read_csv_text
from tallyworks.sources.tables import SCHEMAS, column_names, read_tables, table_path

TABLES = ("dept_sales", "stores", "store_features")

EXPORT_SCHEMAS = {
    "train": "store bigint, dept bigint, week_date date, weekly_sales double, is_holiday string",
    "test": "store bigint, dept bigint, week_date date, is_holiday string",
    "stores": SCHEMAS["stores"],
    "features": SCHEMAS["store_features"],
}

# Maps lowercased export headers to canonical column names.
HEADER_ALIASES = {
    "date": "week_date",
    "isholiday": "is_holiday",
    "type": "store_type",
    "size": "store_size",
}


class SalesInputs(NamedTuple):
    """Input tables: sales per store, department and week; store attributes; and features per store and week."""

    sales: DataFrame
    stores: DataFrame
    features: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> SalesInputs:
    """Read the three Parquet tables without validating their schemas."""
    return SalesInputs(*read_tables(spark, folder, *TABLES))


def load_validated_inputs(spark: SparkSession, folder: str) -> SalesInputs:
    """Load the three Parquet tables if present, otherwise the train, test, stores and features CSV files.

    Column names are normalized first. Missing required columns across all inputs are reported in a single error.
    """
    if files.exists(spark, table_path(folder, "dept_sales")):
        tables = {
            name: clean_column_names(
                spark.read.parquet(table_path(folder, name)), HEADER_ALIASES
            )
            for name in TABLES
        }
        required_cols = {name: column_names(SCHEMAS[name]) for name in TABLES}
        require_columns({name: (tables[name], required_cols[name]) for name in TABLES})
        return SalesInputs(
            *(tables[name].select(*required_cols[name]) for name in TABLES)
        )

    schemas = {
        f"{folder}/{name}.csv": schema for name, schema in EXPORT_SCHEMAS.items()
    }
    train, test, stores, features = _read_exports(spark, schemas)
    sales = union_all(
        [
            train.withColumn("data_split", F.lit("train")),
            test.withColumn("data_split", F.lit("test")),
        ]
    )
    return SalesInputs(sales, stores, features)


def read_sales_dumps(
    spark: SparkSession, paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read CSV dumps of the sales table into one typed DataFrame. Each path may have its own header layout."""
    dumps = _read_exports(spark, dict.fromkeys(paths, SCHEMAS["dept_sales"]), multiline)
    return union_all(dumps).withColumn("is_holiday", parse_flag(F.col("is_holiday")))


def _read_exports(
    spark: SparkSession, schemas: Mapping[str, str], multiline: bool = False
) -> list[DataFrame]:
    raw_tables = {
        path: (read_csv_text(spark, path, HEADER_ALIASES, multiline), schema)
        for path, schema in schemas.items()
    }
    return apply_schemas(raw_tables)
