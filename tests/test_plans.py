"""Tests for physical plans: shuffles, predicate pushdown and skew handling."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import session_settings
from tillcast.jobs import JOBS
from tillcast.operators.as_of import join_as_of
from tillcast.operators.history import StoreHistory, trailing_days
from tillcast.operators.lookup import lookup
from tillcast.operators.skew import detect_hot_keys
from tillcast.settings import MAX_TASK_ROWS, MIN_TASK_ROWS

NUM_ROWS = 60_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition, evaluating every column."""
    rows_pdf = df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert len(rows_pdf) == NUM_ROWS
    return rows_pdf.task.value_counts().max() / NUM_ROWS


@pytest.fixture
def skewed(spark):
    """Yield skewed reports: half share one store and a third share one date and timestamp."""
    settings = {
        MIN_TASK_ROWS.key: 100,
        MAX_TASK_ROWS.key: 3_000,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, settings):
        yield spark.range(NUM_ROWS).selectExpr(
            "id * id * id AS id",
            "if(id % 6 < 3, 'hot', string(id % 997)) AS store",
            "DATE '2024-01-01' + int(if(id % 6 < 2, 0, id % 701)) AS date",
            "cast(date AS timestamp_ntz) AS time",
            "int(id % 1000) AS sales",
        )


def test_detect_hot_keys_returns_exact_counts(skewed):
    key_stats = detect_hot_keys(skewed, ["store"])
    assert (key_stats.total_rows, key_stats.hot.count(), key_stats.hot_rows) == (
        NUM_ROWS,
        1,
        NUM_ROWS // 2,
    )
    assert detect_hot_keys(skewed.limit(0), ["store"]).hot is None


def test_hot_key_count_is_not_capped(spark):
    df = spark.range(75_010).selectExpr("id", "if(id < 75000, id % 25000, id) AS store")
    with session_settings(spark, {MIN_TASK_ROWS.key: 2, MAX_TASK_ROWS.key: 2}):
        regular_df, hot_df = detect_hot_keys(df, ["store"]).split(df, "id")
    assert (regular_df.count(), hot_df.count()) == (10, 75_000)
    assert len(get_executed_plan(hot_df)) < 3000


@pytest.mark.parametrize("with_lag", [False, True])
def test_window_features_spread_hot_stores_and_dates_across_partitions(
    skewed, with_lag
):
    history = StoreHistory()
    features = {"mean": history.mean("sales", trailing_days(90))}
    if with_lag:
        features["before"] = history.lag("sales", 365)
    assert get_max_partition_fraction(history.attach(skewed, features)) < 0.1


def test_lookup_spreads_hot_keys_across_partitions(skewed):
    totals = skewed.groupBy("store").count()
    assert (
        get_max_partition_fraction(lookup(skewed, totals, ["store"], spread_by="id"))
        < 0.1
    )


def test_as_of_join_spreads_hot_keys_and_timestamps_across_partitions(skewed):
    joined = join_as_of(
        skewed,
        skewed,
        key="store",
        time="time",
        question_id="id",
        values={"found": "sales"},
    )
    assert get_max_partition_fraction(joined) < 0.1


def test_dimension_joins_respect_broadcast_threshold(spark, sample_dir):
    assert "BroadcastHashJoin" in get_executed_plan(
        JOBS["competition_features"](spark, sample_dir)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10}):
        assert "Broadcast" not in get_executed_plan(
            JOBS["competition_features"](spark, sample_dir)
        )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("entities_before_cutoff", "LessThan(event_timestamp"),
        ("scoring_features_now", "LessThanOrEqual(event_timestamp"),
        ("baseline_errors_by_store", "GreaterThan(sales,0)"),
        (
            "trend_slopes",
            "ReadSchema: struct<id:bigint,store:string,date:date,sales:int>",
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, pushed
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert pushed in get_executed_plan(JOBS[name](spark, sample_dir))
