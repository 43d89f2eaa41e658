"""Order and seller queries. Each reads from a folder containing the marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.delivery import orders, routes, sellers
from tallyworks.sources.tables import read_table, read_tables
from tallyworks.sources.workspace import new_scratch_path, reused


def orders_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with parsed timestamps and a count of malformed values."""
    return orders.parse_orders(read_table(spark, folder, "shop_orders"))


def order_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Return calendar features, delivery SLA, approval delay and the late-delivery label per delivered order."""
    return orders.build_timing_features(read_table(spark, folder, "shop_orders"))


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centroid of each zip code prefix."""
    return routes.compute_zip_centroids(read_table(spark, folder, "geo_points"))


def order_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seller-to-customer distance and same-state flag for each delivered order."""
    return routes.compute_order_distance(
        *read_tables(
            spark, folder, "shop_orders", "order_lines", "sellers", "geo_points"
        )
    )


def seller_delay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seller's late-delivery rate over earlier purchases for each order and seller."""
    history = sellers.with_delay_history(_read_seller_purchases(spark, folder))
    return history.select("order_id", "seller_id", "prior_orders", "delay_rate")


def seller_delay_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's point-in-time late-delivery rate as of each purchase."""
    return sellers.compute_point_in_time_delays(
        read_table(spark, folder, "shop_orders"), _read_order_sellers(spark, folder)
    )


def seller_review_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's average score and bad-review rate before each review."""
    return sellers.build_review_history(
        read_table(spark, folder, "order_reviews"), _read_order_sellers(spark, folder)
    )


def seller_reviews_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return review statistics as of purchase time, averaged over each delivered order's sellers."""
    # Purchases and reviews both join to these order-seller pairs, and both are materialized before the block exits.
    with reused(_read_order_sellers(spark, folder)):
        review_stats = sellers.with_review_stats(
            _read_seller_purchases(spark, folder), seller_review_history(spark, folder)
        )
    return sellers.average_seller_features(review_stats)


def _read_seller_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.get_seller_purchases(
        read_table(spark, folder, "shop_orders"), _read_order_sellers(spark, folder)
    )


def _read_order_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.get_order_sellers(read_table(spark, folder, "order_lines"))
