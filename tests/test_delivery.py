"""Tests for order, basket and seller features."""

import datetime as dt

import pytest

from tallyworks.plans.delivery import queries, sellers, sql
from tests.support import assert_matches_sql, assert_rows_equal, table

HISTORY_SQL_CASES = {
    queries.seller_delay_history: sql.SELLER_DELAY_HISTORY,
    queries.seller_delay_known: sql.SELLER_DELAY_KNOWN,
    queries.seller_review_history: sql.SELLER_REVIEW_HISTORY,
    queries.seller_reviews_as_of: sql.SELLER_REVIEWS_AS_OF,
}


def day(offset):
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=offset)


@pytest.mark.parametrize("query", HISTORY_SQL_CASES)
def test_history_matches_sql(spark, odd_tables, either_layout, query):
    assert_matches_sql(query(spark, odd_tables), HISTORY_SQL_CASES[query], odd_tables)


def test_seller_history_features_match_hand_computed_values(spark):
    orders = [
        {
            "order_id": str(purchase_day),
            "order_status": "delivered",
            "order_purchase_timestamp": day(purchase_day),
            "order_delivered_customer_date": str(day(20 + days_late)),
            "order_estimated_delivery_date": str(day(20)),
        }
        for purchase_day, days_late in [(0, 1), (2, 0), (3, 1), (6, 0)]
    ]
    lines = [
        {"order_id": order_id, "seller_id": "s"}
        for order_id in ["0", "2", "3", "6", "6", "reviewed"]
    ]
    reviews = [
        {
            "review_id": str(review_day),
            "order_id": "reviewed",
            "review_score": score,
            "review_creation_date": day(review_day),
        }
        for review_day, score in [(1, 5), (3, 1), (5, 3), (7, 1)]
    ]
    input_dfs = table(spark, "shop_orders", orders), table(spark, "order_lines", lines)
    features_df = sellers.build_seller_history_features(
        *input_dfs, table(spark, "order_reviews", reviews)
    )
    assert_rows_equal(
        features_df,
        [
            ("0", 0.0, 0.0, 0.0),
            ("2", 1.0, 0.0, 0.0),
            ("3", 0.5, 5.0, 0.0),
            ("6", 2 / 3, 3.0, 0.5),
        ],
    )


def test_get_order_sellers_drops_null_keys_and_duplicates(spark):
    pairs = [
        ("1", "a"),
        ("1", "a"),
        ("1", "b"),
        ("1", None),
        ("2", None),
        (None, "a"),
        ("", ""),
    ]
    lines_df = table(
        spark,
        "order_lines",
        [{"order_id": order, "seller_id": seller} for order, seller in pairs],
    )
    assert_rows_equal(
        sellers.get_order_sellers(lines_df), [("1", "a"), ("1", "b"), ("", "")]
    )
