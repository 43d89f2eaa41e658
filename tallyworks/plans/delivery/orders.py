"""Row-level order features: parsed timestamps, calendar features and the late-delivery label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import SATURDAY, days_between, parse_timestamp
from tallyworks.functions.numbers import indicator

PURCHASED_AT_COL = "order_purchase_timestamp"
APPROVED_AT_COL = "order_approved_at"
SHIPPED_AT_COL = "order_delivered_carrier_date"
DELIVERED_AT_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"
TIMESTAMP_STRING_COLUMNS = (
    APPROVED_AT_COL,
    SHIPPED_AT_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
)

DELIVERED_STATUSES = ("delivered",)
OPEN_STATUSES = ("invoiced", "processing", "shipped")

HOLIDAY_MONTH = 12


def has_status(statuses: Sequence[str]) -> Column:
    return F.col("order_status").isin(*statuses)


def is_delivered() -> Column:
    return has_status(DELIVERED_STATUSES)


def parse_order_timestamp(col_name: str) -> Column:
    """Parse one of ``TIMESTAMP_STRING_COLUMNS`` as a timestamp, returning null for malformed values."""
    return parse_timestamp(F.col(col_name))


def late_delivery() -> Column:
    """Return 1 if delivery was strictly after the estimated time, and 0 otherwise or if either timestamp is null."""
    return indicator(
        parse_order_timestamp(DELIVERED_AT_COL)
        > parse_order_timestamp(ESTIMATED_DELIVERY_COL)
    )


def parse_orders(orders: DataFrame) -> DataFrame:
    """Parse each order's timestamp strings and count the malformed values."""
    malformed_count = sum(
        indicator(F.col(name).isNotNull() & parse_order_timestamp(name).isNull())
        for name in TIMESTAMP_STRING_COLUMNS
    )
    timestamp_cols = [
        parse_order_timestamp(name).alias(name) for name in TIMESTAMP_STRING_COLUMNS
    ]
    return orders.select(
        "order_id",
        "order_status",
        PURCHASED_AT_COL,
        *timestamp_cols,
        malformed_count.alias("unreadable_times"),
    )


def timing_columns() -> dict[str, Column]:
    """Return expressions for purchase calendar features, SLA and approval delay in days, and the late-delivery label."""
    purchased_at = F.col(PURCHASED_AT_COL)
    return {
        "order_weekday": F.weekday(purchased_at),
        "order_month": F.month(purchased_at),
        "is_weekend_purchase": indicator(F.weekday(purchased_at) >= SATURDAY),
        "is_holiday_period": indicator(F.month(purchased_at) == HOLIDAY_MONTH),
        "sla_days": days_between(
            purchased_at, parse_order_timestamp(ESTIMATED_DELIVERY_COL)
        ),
        "approval_delay_days": days_between(
            purchased_at, parse_order_timestamp(APPROVED_AT_COL)
        ),
        "late_delivery": late_delivery(),
    }


def build_timing_features(orders: DataFrame) -> DataFrame:
    """Compute :func:`timing_columns` for each delivered order."""
    feature_cols = timing_columns()
    return (
        orders.filter(is_delivered())
        .withColumns(feature_cols)
        .select("order_id", PURCHASED_AT_COL, *feature_cols)
    )
