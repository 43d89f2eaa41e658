"""Streaming risk scoring of orders as their features arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.models.boosting import BoostedModel
from tallyworks.plans.delivery.features import UNLABELLED_SCHEMA
from tallyworks.plans.risk.training import ID_COLUMNS, RISK_COL
from tallyworks.plans.risk.triage import ALERT_CUTOFF, meets_cutoff
from tallyworks.sources.tables import stream_parquet
from tallyworks.streaming.sinks import append_rows


def score_arrivals(
    spark: SparkSession,
    features: str,
    model: str,
    output: str,
    cutoff: float = ALERT_CUTOFF,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming feature files with the saved model, and append each order with its alert flag to a table."""
    feature_stream = stream_parquet(spark, features, UNLABELLED_SCHEMA, files_per_batch)
    scored = BoostedModel.load(spark, model).score(feature_stream, RISK_COL)
    return append_rows(
        scored.select(*ID_COLUMNS, RISK_COL, meets_cutoff(cutoff).alias("flagged")),
        output,
    )
