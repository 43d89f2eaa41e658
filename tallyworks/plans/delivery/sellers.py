"""Historical seller features: late-delivery and review statistics as of a given time.

Orders can be heavily skewed towards one seller, so all running aggregates use a split window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import indicator, ratio_or_zero
from tallyworks.operators.joins import asof_join
from tallyworks.operators.partitions import checkpoint_shards
from tallyworks.operators.running import (
    RunningSum,
    running_count_if,
    row_number,
    running,
)
from tallyworks.plans.delivery.orders import (
    DELIVERED_AT_COL,
    PURCHASED_AT_COL,
    has_status,
    is_delivered,
    late_delivery,
    parse_order_timestamp,
)

REVIEWED_AT_COL = "review_creation_date"

_ORDER_FEATURES = {
    "delay_rate": "seller_delay_rate_hist",
    "prior_avg_score": "avg_review_score_hist",
    "prior_bad_rate": "bad_review_rate_hist",
}


def get_order_sellers(order_lines: DataFrame) -> DataFrame:
    """Return distinct order-seller pairs, partitioned by ``order_id`` to avoid another shuffle when joining on it."""
    pairs = order_lines.select("order_id", "seller_id").dropna()
    return pairs.groupBy("order_id").agg(
        F.explode(F.collect_set("seller_id")).alias("seller_id")
    )


def get_seller_purchases(
    orders: DataFrame, sellers_by_order: DataFrame, extra_statuses: Sequence[str] = ()
) -> DataFrame:
    """Return one row per seller and order that is delivered or in ``extra_statuses``. ``late`` is null until delivery."""
    late = F.when(is_delivered(), late_delivery()).alias("late")
    purchases = orders.filter(is_delivered() | has_status(extra_statuses)).select(
        "order_id", PURCHASED_AT_COL, late
    )
    return purchases.join(sellers_by_order, "order_id")


def with_delay_history(purchases: DataFrame) -> DataFrame:
    """Add ``prior_orders`` and ``delay_rate``: the count and late rate of the seller's earlier delivered purchases.

    Earlier purchases count even if they were still undelivered at the time, which introduces slight look-ahead bias.
    Use :func:`compute_point_in_time_delays` to avoid this leakage.
    """
    history = running(
        purchases,
        ["seller_id"],
        [PURCHASED_AT_COL, "order_id"],
        prior_orders=running_count_if(F.col("late").isNotNull(), before=True),
        prior_late=RunningSum(F.col("late"), before=True),
    )
    delay_rate = ratio_or_zero(F.col("prior_late"), F.col("prior_orders"))
    return history.withColumn("delay_rate", delay_rate).drop("prior_late")


def compute_point_in_time_delays(
    orders: DataFrame, sellers_by_order: DataFrame
) -> DataFrame:
    """For each order and seller, compute the count and late rate of the seller's other deliveries as of purchase time."""
    delivered_at = F.when(
        is_delivered(), parse_order_timestamp(DELIVERED_AT_COL)
    ).alias("arrived")
    purchases = orders.select(
        "order_id", PURCHASED_AT_COL, delivered_at, late_delivery().alias("late")
    )
    purchases = purchases.join(sellers_by_order, "order_id")
    # Build one event timeline per seller; deliveries sort before purchases when timestamps tie.
    events = F.array(
        F.struct(F.col("arrived").alias("at"), F.lit(False).alias("is_purchase")),
        F.struct(F.col(PURCHASED_AT_COL).alias("at"), F.lit(True).alias("is_purchase")),
    )
    is_delivery = ~F.col("is_purchase")
    timeline = running(
        purchases.select("*", F.inline(events)).dropna(subset=["at"]),
        ["seller_id"],
        ["at", "is_purchase", "order_id"],
        deliveries=running_count_if(is_delivery),
        late_deliveries=running_count_if(is_delivery & (F.col("late") == 1)),
    )
    # Bad timestamps can put a delivery at or before its purchase; exclude the order from its own history.
    own_delivery = indicator(F.col("arrived") <= F.col(PURCHASED_AT_COL))
    prior_deliveries = F.col("deliveries") - own_delivery
    delay_rate = ratio_or_zero(
        F.col("late_deliveries") - own_delivery * F.col("late"), prior_deliveries
    )
    return timeline.filter("is_purchase").select(
        "order_id",
        "seller_id",
        prior_deliveries.alias("known_orders"),
        delay_rate.alias("delay_rate"),
    )


def build_review_history(
    reviews: DataFrame, sellers_by_order: DataFrame, max_bad_score: int = 2
) -> DataFrame:
    """Return one row per review and seller, with a sequence number and statistics over the seller's prior reviews."""
    score = F.col("review_score")
    history = running(
        reviews.join(sellers_by_order, "order_id"),
        ["seller_id"],
        [REVIEWED_AT_COL, "review_id", "order_id"],
        review_no=row_number(),
        scored=running_count_if(score.isNotNull(), before=True),
        bad=running_count_if(score <= max_bad_score, before=True),
        points=RunningSum(score, before=True),
    )
    return history.select(
        "seller_id",
        "review_no",
        "review_id",
        "order_id",
        REVIEWED_AT_COL,
        ratio_or_zero(F.col("points"), F.col("scored")).alias("prior_avg_score"),
        ratio_or_zero(F.col("bad"), F.col("scored")).alias("prior_bad_rate"),
    )


def with_review_stats(purchases: DataFrame, review_history: DataFrame) -> DataFrame:
    """Add the statistics from the seller's latest review row as of purchase time, or zeros if there is none.

    Each row's statistics cover only earlier reviews, so the latest review itself is excluded.
    """
    stat_cols = ["prior_avg_score", "prior_bad_rate"]
    joined = asof_join(
        purchases,
        review_history,
        ["seller_id"],
        PURCHASED_AT_COL,
        REVIEWED_AT_COL,
        stat_cols,
        tiebreak=["review_no"],
    )
    return joined.fillna(0.0, stat_cols)


def average_seller_features(purchases: DataFrame) -> DataFrame:
    """Compute the unweighted mean across each order's sellers for every history feature present in ``purchases``."""
    avg_exprs = [
        F.avg(input_col).alias(output_col)
        for input_col, output_col in _ORDER_FEATURES.items()
        if input_col in purchases.columns
    ]
    return purchases.groupBy("order_id").agg(*avg_exprs)


def build_seller_history_features(
    orders: DataFrame,
    order_lines: DataFrame,
    reviews: DataFrame,
    extra_statuses: Sequence[str] = (),
) -> DataFrame:
    """Average the sellers' late rate and review statistics at purchase time per order in :func:`get_seller_purchases`."""
    sellers_by_order = checkpoint_shards(get_order_sellers(order_lines))
    purchases = with_delay_history(
        get_seller_purchases(orders, sellers_by_order, extra_statuses)
    ).drop("late", "prior_orders")
    return average_seller_features(
        with_review_stats(purchases, build_review_history(reviews, sellers_by_order))
    )
