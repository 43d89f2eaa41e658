"""Explain risk scores for orders selected in triage. Shapley values are computed only for the selected orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.models.boosting import BoostedModel
from tallyworks.models.shapley import explain_rows, mean_contributions
from tallyworks.plans.risk.training import RISK_COL
from tallyworks.sources.tables import create_local_df

DRIVERS, REASONS = 15, 12


def rank_drivers(model: BoostedModel, selected_orders: DataFrame) -> DataFrame:
    """Rank reportable features by mean absolute contribution. Only the top ``DRIVERS`` get a ``driver_position``."""
    importances = (
        mean_contributions(model, selected_orders, DRIVERS).drop("rows").collect()
    )
    ranked = enumerate(
        sorted(importances, key=lambda row: (-row.mean_abs_contribution, row.feature)),
        start=1,
    )
    rows = [
        (*row, position if position <= DRIVERS else None) for position, row in ranked
    ]
    return create_local_df(
        selected_orders.sparkSession,
        "feature string, mean_abs_contribution double, driver_position int",
        rows,
    )


def explain_selection(
    model: BoostedModel,
    selected_orders: DataFrame,
    drivers: DataFrame,
    include_reasons: Column,
) -> DataFrame:
    """Return the value and contribution of each top driver for every selected order.

    Orders matching ``include_reasons`` also get rows for their own top contributing features (reasons).
    """
    top_features = [row.feature for row in drivers.dropna().collect()]
    explanations = explain_rows(
        model,
        selected_orders,
        ["order_id", RISK_COL, "flagged"],
        REASONS,
        include_reasons,
        top_features,
    )
    return explanations.join(F.broadcast(drivers), "feature").select(
        "order_id",
        "feature",
        "feature_value",
        "contribution",
        "mean_abs_contribution",
        "driver_position",
        F.col("position").alias("reason_position"),
        "other_contribution",
        "base_value",
        RISK_COL,
        "flagged",
    )
