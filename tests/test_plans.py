"""Tests for physical plan properties that determine job scalability."""

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.plans.chat import queries as chat
from tallyworks.plans.delivery import queries as delivery
from tallyworks.plans.game import queries as game
from tallyworks.plans.gestures import queries as gestures
from tallyworks.plans.retail import queries as retail
from tests.support import assert_rows_equal, capture_checkpoints, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, small_tables, plan_of
):
    plan = plan_of(retail.weekly_total_sales(spark, small_tables))
    assert "EqualTo(data_split,train)" in plan
    assert (
        "ReadSchema: struct<week_date:date,weekly_sales:double,data_split:string>"
        in plan
    )


def test_reports_do_not_scan_unused_tables(spark, small_tables, plan_of):
    assert "store_features" not in plan_of(
        retail.avg_sales_by_type(spark, small_tables)
    )
    assert "stores.parquet" not in plan_of(retail.promo_impact(spark, small_tables))


@pytest.mark.parametrize(
    "query", [gestures.gesture_phrases, gestures.gesture_live_words]
)
def test_word_queries_prune_landmarks_and_avoid_python_udfs(
    spark, small_tables, plan_of, monkeypatch, query
):
    checkpoints = capture_checkpoints(monkeypatch, spark)
    plan = plan_of(query(spark, small_tables)) + "".join(map(plan_of, checkpoints))
    assert (
        "hand_frames" in plan and "landmarks" not in plan and "EvalPython" not in plan
    )


def test_windows_shuffle_coordinates_once(spark, small_tables, plan_of):
    assert (
        plan_of(gestures.gesture_windows(spark, small_tables)).count("hashpartitioning")
        == 1
    )


def test_recent_results_are_limited_before_the_shuffle(
    spark, small_tables, split_everything, plan_of
):
    assert "row_number(), 5, Partial" in plan_of(
        game.game_recent_results(spark, small_tables)
    )


@pytest.mark.parametrize(
    "query", [delivery.orders_ingest, delivery.order_timing, chat.chat_requests]
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_lookups_between_aggregations_use_skew_join(spark, plan_of):
    df = spark.range(30_000, numPartitions=8).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    df = df.fillna(0)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(
            df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
        )
        joined_df = lookup_join(
            joined_df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
        )
        counts_df = (
            joined_df.groupBy("key")
            .agg(F.count_if(F.expr("first < id AND id < last")).alias("n"))
            .filter("n > 0")
        )
        assert_rows_equal(counts_df, [(0, 9_998)])
        final_plan = plan_of(counts_df).split("== Initial Plan ==")[0]
        assert final_plan.count("skew=true") == 2
