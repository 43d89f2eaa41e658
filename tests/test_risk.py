"""Tests for training, scoring, triage and explanation of the late-delivery model."""

import csv
import datetime as dt
import itertools
import math

import numpy as np
import pytest
from tallyworks.plans.risk import queries, sql, triage
from tallyworks.plans.risk.training import RISK_COL
from tallyworks.streaming.risk import score_arrivals
from tests.support import assert_rows_equal

NUM_TREES = 12


def test_compare_rules_returns_summary_metrics(spark):
    rows = [("a", 0.9, "x"), ("b", 0.5, "x"), ("c", 0.1, "x"), ("d", 1.0, None)]
    scored_df = spark.createDataFrame(
        rows, f"order_id string, {RISK_COL} double, seller_state string"
    )
    summary_df = triage.compare_rules(
        scored_df, {"seller_state": ["x"], "customer_state": []}
    )
    assert_rows_equal(
        summary_df, [("top_percent", 4, 3, 1, 0.9), ("cutoff", 4, 3, 2, 0.7)]
    )
    no_match_summary_df = triage.compare_rules(scored_df, {"seller_state": ["y"]})
    assert_rows_equal(
        no_match_summary_df, [("top_percent", 4, 0, 0, None), ("cutoff", 4, 0, 0, None)]
    )
