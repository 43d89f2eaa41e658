"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources import files

SCHEMAS = {
    "dept_sales": """
        store bigint, dept bigint, week_date date, weekly_sales double, is_holiday string, data_split string""",
    "stores": "store bigint, store_type string, store_size bigint",
    "store_features": """
        store bigint, week_date date, is_holiday string, temperature double, fuel_price double,
        markdown1 double, markdown2 double, markdown3 double, markdown4 double, markdown5 double,
        cpi double, unemployment double""",
    "shop_orders": """
        order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz,
        order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string,
        order_estimated_delivery_date string, customer_zip_code_prefix bigint, customer_city string,
        customer_state string""",
    "order_lines": """
        order_id string, order_item_id bigint, product_id string, seller_id string,
        shipping_limit_date timestamp_ntz, price double, freight_value double""",
    "order_reviews": "review_id string, order_id string, review_score bigint, review_creation_date timestamp_ntz",
    "sellers": "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
    "products": """
        product_id string, product_category_name string, product_weight_g double, product_length_cm double,
        product_height_cm double, product_width_cm double""",
    "geo_points": "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double",
    "hand_frames": """
        frame_id bigint, camera_id bigint, captured_at timestamp_ntz,
        landmarks array<struct<x: float, y: float, z: float>>, scores array<float>, gesture string,
        key_press string""",
    "game_events": """
        event_id bigint, event_ts timestamp_ntz, event_type string, player string, room string, word string,
        guess string, score bigint""",
    "kiosk_requests": """
        request_id bigint, requested_at timestamp_ntz, request_type string, user_id bigint, user_name string,
        email string, log_type string, faces array<struct<name: string, prob: double>>, image binary""",
    "sign_pairs": "pair_id bigint, input string, target string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a directory."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def create_local_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame. Using Arrow embeds the rows in the plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, input_dir, name) for name in names]


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet(
        spark, table_path(input_dir, name), SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving Parquet files in a directory."""
    if files.is_file(spark, path):
        # The file source rejects a plain file path, but accepts a glob that matches only that file.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
