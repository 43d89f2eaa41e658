"""Train and evaluate the late-delivery model using a chronological train/test split."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.models.boosting import BoostedModel, BoostingSettings
from tallyworks.operators.metrics import class_balance, ranking_metrics
from tallyworks.operators.quality import find_domain_violations, require_columns
from tallyworks.operators.ranking import in_first_percent
from tallyworks.plans.delivery.features import LABEL
from tallyworks.plans.delivery.orders import PURCHASED_AT_COL
from tallyworks.sources.workspace import materialize

log = logging.getLogger(__name__)

RISK_COL = "late_risk"
ID_COLUMNS = ["order_id", PURCHASED_AT_COL]
NON_FEATURE_COLUMNS = [*ID_COLUMNS, LABEL]
TIME_ORDER = [PURCHASED_AT_COL, "order_id"]
TRAIN_PERCENT = 80


def split_by_time(orders: DataFrame) -> DataFrame:
    """Add ``data_split``: ``train`` for the earliest 80% of orders by purchase time, ``test`` for the rest."""
    is_train = in_first_percent(orders, TIME_ORDER, TRAIN_PERCENT)
    return orders.withColumn("data_split", F.when(is_train, "train").otherwise("test"))


def select_split(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the ``train`` or ``test`` orders from :func:`split_by_time`, with their original columns."""
    return split_df.filter(F.col("data_split") == split_name).drop("data_split")


def validate_label(features: DataFrame) -> None:
    """Raise an error unless every order has a label of 0 or 1."""
    require_columns({"the feature table": (features, NON_FEATURE_COLUMNS)})
    invalid_count = find_domain_violations(
        features, LABEL, [0, 1], allow_null=False
    ).count()
    if invalid_count:
        raise ValueError(
            f"{LABEL} must be 0 or 1, but is not for {invalid_count} orders"
        )


def fit_model(
    train_df: DataFrame, model_path: str, settings: BoostingSettings
) -> tuple[BoostedModel, float]:
    """Fit and save a model, and return it with the positive class weight used to offset class imbalance."""
    balance = class_balance(train_df, LABEL).first()
    if balance.positive_rate is None:
        raise ValueError("There are no orders to train on")
    log.info("Class balance: %s", balance.asDict())
    model = BoostedModel.train(
        train_df, model_path, LABEL, ID_COLUMNS, balance.positive_weight, settings
    )
    log.info(
        "Numeric: %s. Categorical: %s.",
        ", ".join(model.preparation.medians),
        ", ".join(model.preparation.modes),
    )
    return model, balance.positive_weight


def compute_risk_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with ROC AUC, average precision and precision in the top 20% of orders by risk."""
    return ranking_metrics(scored, LABEL, RISK_COL, "order_id").withColumnRenamed(
        "rows", "orders_scored"
    )


def train_and_evaluate(
    features: DataFrame, model_path: str, settings: BoostingSettings
) -> DataFrame:
    """Fit and save a model, and return the scored test orders with the run-level metrics on every row."""
    validate_label(features)
    split_df = split_by_time(features)
    model, positive_weight = fit_model(
        select_split(split_df, "train"), model_path, settings
    )
    scored = materialize(
        model.score(select_split(split_df, "test"), RISK_COL).select(
            "order_id", LABEL, RISK_COL
        )
    )
    metrics = (
        compute_risk_metrics(scored).drop("orders_scored", "positives").first().asDict()
    )
    log.info("On the newest fifth of the orders: %s", metrics)
    run_metrics = {"positive_weight": positive_weight, **metrics}
    return scored.withColumns(
        {name: F.lit(value).cast("double") for name, value in run_metrics.items()}
    )
