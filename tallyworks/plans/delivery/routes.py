"""Geographic order features: shipping origin and distance to the customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.geo import great_circle_km
from tallyworks.functions.numbers import indicator
from tallyworks.operators.cleaning import replace_nans_with_null
from tallyworks.operators.joins import lookup_join
from tallyworks.plans.delivery.orders import is_delivered

# Sentinel seller state for orders that do not have exactly one seller.
MULTI_SELLER_STATE = "MULTI"

# Distances under a millimetre are floating-point error from averaging identical coordinates.
_DISTANCE_TOLERANCE_KM = 1e-6


def compute_zip_centroids(geo_points: DataFrame) -> DataFrame:
    """Compute the mean ``lat`` and ``lng`` for each zip code prefix."""
    return (
        replace_nans_with_null(geo_points)
        .dropna(subset=["geolocation_zip_code_prefix"])
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
        )
    )


def geocode(df: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Add ``<role>_lat`` and ``<role>_lng`` by looking up the centroid of ``<role>_zip_code_prefix``."""
    prefixed_centroids = centroids.toDF(
        *(f"{role}_{name}" for name in centroids.columns)
    )
    return lookup_join(df, prefixed_centroids, [f"{role}_zip_code_prefix"])


def origin_state() -> list[Column]:
    """Return aggregate expressions over an order's lines for the single-seller flag and that seller's state."""
    return [
        (F.min("seller_id") == F.max("seller_id")).alias("has_one_seller"),
        F.max("seller_state").alias("origin_state"),
    ]


def origin_centroid_aggregates() -> list[Column]:
    """Return aggregate expressions that average the seller coordinates over an order's lines."""
    return [
        F.avg("seller_lat").alias("origin_lat"),
        F.avg("seller_lng").alias("origin_lng"),
    ]


def with_states(orders: DataFrame, origins: DataFrame) -> DataFrame:
    """Join ``origins`` to orders and derive ``seller_state`` and ``same_state`` from its :func:`origin_state` columns."""
    seller_state = F.when(F.col("has_one_seller"), F.col("origin_state")).otherwise(
        MULTI_SELLER_STATE
    )
    state_cols = {
        "seller_state": seller_state,
        "same_state": indicator(seller_state == F.col("customer_state")),
    }
    return orders.join(origins, "order_id", "left").withColumns(state_cols)


def distance_km() -> Column:
    """Return the great-circle distance from a geocoded customer to the origin (:func:`origin_centroid_aggregates`)."""
    distance = great_circle_km(
        F.col("customer_lat"),
        F.col("customer_lng"),
        F.col("origin_lat"),
        F.col("origin_lng"),
    )
    return (
        F.when(distance < _DISTANCE_TOLERANCE_KM, 0.0)
        .otherwise(distance)
        .alias("geo_distance_km")
    )


def get_order_states(
    orders: DataFrame, order_lines: DataFrame, sellers: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return delivered orders with ``seller_state``, ``same_state`` and ``extra_aggs`` computed over their lines."""
    origins = (
        order_lines.join(sellers, "seller_id", "left")
        .groupBy("order_id")
        .agg(*origin_state(), *extra_aggs)
    )
    return with_states(orders.filter(is_delivered()), origins)


def compute_order_distance(
    orders: DataFrame, order_lines: DataFrame, sellers: DataFrame, geo_points: DataFrame
) -> DataFrame:
    """Return the customer state, seller state, same-state flag and distance for each delivered order."""
    centroids = compute_zip_centroids(geo_points)
    geocoded_orders = geocode(orders, centroids, "customer")
    geocoded_sellers = geocode(sellers, centroids, "seller")
    routes = get_order_states(
        geocoded_orders, order_lines, geocoded_sellers, *origin_centroid_aggregates()
    )
    return routes.select(
        "order_id", "customer_state", "seller_state", "same_state", distance_km()
    )
