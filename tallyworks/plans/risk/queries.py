"""Late-delivery risk queries over a folder containing the marketplace tables.

Queries that need a saved model train a small one first, so they are self-contained. To apply an existing model,
call the functions in :mod:`tallyworks.plans.risk.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tallyworks.operators.ranking import ordered_split, sample_rows
from tallyworks.operators.statistics import approx_medians
from tallyworks.plans.delivery.orders import is_delivered, build_timing_features
from tallyworks.plans.delivery.routes import origin_state, with_states
from tallyworks.plans.risk import training
from tallyworks.plans.risk.training import (
    ID_COLUMNS,
    NON_FEATURE_COLUMNS,
    RISK_COL,
    fit_model,
    select_split,
    split_by_time,
)
from tallyworks.plans.risk.triage import get_facet_values
from tallyworks.sources.tables import read_table, read_tables
from tallyworks.sources.workspace import new_scratch_path
from tallyworks.streaming.risk import score_arrivals

# Seller and customer states that select orders for the predefined review list.
REVIEWED_SELLER_STATES = ("QB", "MULTI")
REVIEWED_CUSTOMER_STATES = ("QB", "QD", "QF")


def orders_time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered order's chronological position and train/test assignment."""
    split_df = ordered_split(
        _load_timing_features(spark, folder).select(*ID_COLUMNS),
        training.TIME_ORDER,
        training.TRAIN_PERCENT,
    )
    return split_df.select("order_id", "position", "data_split")


def orders_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 500 delivered orders."""
    return sample_rows(
        _load_timing_features(spark, folder).select(*ID_COLUMNS), "order_id"
    )


def _load_timing_features(spark: SparkSession, folder: str) -> DataFrame:
    return build_timing_features(read_table(spark, folder, "shop_orders"))
