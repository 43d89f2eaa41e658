"""Read and write UTF-8 CSV with a header row, matching columns to a declared schema by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tallyworks.operators.cleaning import clean_column_names, replace_nans_with_null
from tallyworks.operators.quality import require_columns
from tallyworks.sources.outputs import create_overwrite_writer
from tallyworks.sources.tables import column_names

# Null markers that spreadsheets and statistics packages use for a missing number, date or time.
_NULL_VALUE_PATTERN = r"(?i)\A\s*(na|n/a|nan|nat|null)?\s*\z"


def is_csv(path: str) -> bool:
    """Return whether the file or directory ``path`` ends in ``.csv``."""
    return path.rstrip("/").endswith(".csv")


def read_csv_text(
    spark: SparkSession,
    path: str,
    aliases: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read all columns as strings and normalize the column names.

    CR, LF and CRLF line endings and a byte-order mark are all accepted. All files under ``path`` must have the same
    header; a mismatch fails the read instead of loading values into the wrong columns. ``multiline`` allows
    line breaks inside quoted values, at the cost of reading each file in a single task.
    """
    # Use a null marker that never occurs in the data, so an empty field is null while "" stays an empty string.
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        nullValue="\0",
        multiLine=multiline,
    )
    return clean_column_names(raw_df, aliases)


def convert_columns(df: DataFrame, schema: str, strict: bool = True) -> DataFrame:
    """Cast the columns declared in ``schema``. Malformed values raise an error if ``strict``, or else become null."""
    fields = [field for field in StructType.fromDDL(schema) if field.name in df.columns]
    return replace_nans_with_null(
        df.withColumns({field.name: _convert_column(field, strict) for field in fields})
    )


def apply_schemas(
    inputs: Mapping[str, tuple[DataFrame, str]], strict: bool = True
) -> list[DataFrame]:
    """Select and cast each input's string columns to match its schema. Report all missing columns in one error."""
    require_columns(
        {name: (df, column_names(schema)) for name, (df, schema) in inputs.items()}
    )
    return [
        convert_columns(df.select(*column_names(schema)), schema, strict)
        for df, schema in inputs.values()
    ]


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a directory of CSV files with headers. If it is sorted, file name order preserves the sort."""
    create_overwrite_writer(df, path, partition_by).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _convert_column(field: StructField, strict: bool) -> Column:
    raw_col = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_col
    cast_attempts = [raw_col.try_cast(field.dataType)]
    if isinstance(field.dataType, IntegralType):
        # Integer columns with missing values are often exported as floats, such as "3.0".
        cast_attempts.append(
            F.regexp_replace(raw_col, r"\.0*\s*\z", "").try_cast(field.dataType)
        )
    if strict:
        error_message = F.concat(
            F.lit(
                f"Unreadable {field.dataType.simpleString()} in column {field.name}: "
            ),
            raw_col,
        )
        cast_attempts.append(
            F.when(~raw_col.rlike(_NULL_VALUE_PATTERN), F.raise_error(error_message))
        )
    return F.coalesce(*cast_attempts)
