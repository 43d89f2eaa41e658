"""Select scored orders for review. Works on any DataFrame with ``order_id`` and ``late_risk``."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import union_all
from tallyworks.operators.ranking import flag_top_percent, with_position
from tallyworks.operators.running import row_number, running
from tallyworks.operators.statistics import aggregate_rows, approx_cutoffs, count_values
from tallyworks.plans.delivery.orders import PURCHASED_AT_COL
from tallyworks.plans.risk.training import RISK_COL

FacetSelection = Mapping[str, Sequence[str]]

FACETS = ["seller_state", "customer_state", "product_category_mode"]
REVIEW_PERCENT = 20
ALERT_CUTOFF = 0.5

# Columns shown in the review list.
REVIEW_COLUMNS = [
    "order_id",
    PURCHASED_AT_COL,
    RISK_COL,
    "sla_days",
    "geo_distance_km",
    "seller_delay_rate_hist",
    "n_items",
    "total_freight",
    "product_category_mode",
    "seller_state",
    "customer_state",
]


def is_selected(selection: FacetSelection) -> Column:
    """Return a predicate for orders that match every facet filter. A facet with an empty list is not filtered."""
    conditions = (
        F.col(facet).isin(*values) for facet, values in selection.items() if values
    )
    return reduce(operator.and_, conditions, F.lit(True))


def meets_cutoff(cutoff: float) -> Column:
    return F.col(RISK_COL) >= cutoff


def rank_by_risk(scored: DataFrame) -> DataFrame:
    """Add ``position``, ranking by descending risk and breaking ties by order ID."""
    return with_position(scored, _risk_sort_order())


def filter_by_cutoff(scored: DataFrame, cutoff: float = ALERT_CUTOFF) -> DataFrame:
    """Return the orders with risk at or above ``cutoff``, ranked by risk."""
    return rank_by_risk(scored.filter(meets_cutoff(cutoff)))


def flag_orders(
    scored: DataFrame,
    selection: FacetSelection,
    percent: float = REVIEW_PERCENT,
    cutoff: float | None = None,
) -> DataFrame:
    """Rank the selected orders and set ``flagged`` for the top ``percent``, or for those meeting ``cutoff`` if given."""
    selected = scored.filter(is_selected(selection))
    if cutoff is None:
        return flag_top_percent(selected, _risk_sort_order(), percent)
    return rank_by_risk(selected).withColumn("flagged", meets_cutoff(cutoff))


def top_percent(
    scored: DataFrame, selection: FacetSelection, percent: float = REVIEW_PERCENT
) -> DataFrame:
    """Return the exact top ``percent`` of the selected orders, ranked by risk."""
    return flag_orders(scored, selection, percent).filter("flagged").drop("flagged")


def compute_summary_metrics(
    scored: DataFrame, selected: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return the scored, selected and flagged order counts and the mean flagged risk for each flagging rule."""
    totals = scored.agg(F.count("*").alias("orders_scored"))
    aggregations = [
        {
            "flag_rule": F.lit(name),
            "orders_scored": F.sum("orders_scored"),
            "orders_kept": F.count("order_id"),
            "orders_flagged": F.count_if(is_flagged),
            "avg_flagged_risk": F.avg(F.when(is_flagged, F.col(RISK_COL))),
        }
        for name, is_flagged in rules.items()
    ]
    return aggregate_rows(union_all([selected, totals]), aggregations)


def compare_rules(
    scored: DataFrame,
    selection: FacetSelection,
    percent: float = REVIEW_PERCENT,
    cutoff: float = ALERT_CUTOFF,
) -> DataFrame:
    """Compare the ``top_percent`` and ``cutoff`` rules using :func:`compute_summary_metrics`."""
    selected = flag_orders(scored, selection, percent)
    return compute_summary_metrics(
        scored,
        selected,
        {"top_percent": F.col("flagged"), "cutoff": meets_cutoff(cutoff)},
    )


def estimate_capacity_cutoffs(
    scored: DataFrame, percents: Sequence[int] = range(5, 55, 5)
) -> DataFrame:
    """Estimate the risk cutoff for each review capacity, without ranking the orders."""
    return approx_cutoffs(scored, RISK_COL, percents).toDF(
        "review_percent", "orders_scored", "cutoff", "orders_flagged"
    )


def get_facet_values(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each facet, with their ``position`` in code point order."""
    values = (
        count_values(orders, FACETS)
        .dropna()
        .select(F.col("column").alias("facet"), "value")
    )
    return running(values, ["facet"], ["value"], position=row_number())


def _risk_sort_order() -> list[Column]:
    return [F.desc(RISK_COL), F.asc("order_id")]
