"""Test that approximate quantiles stay within their rank error bounds."""

import pytest

from tests.comparison import run_sql
from tests.helpers import session_settings
from tillcast.features.medians import approx_rolling_median
from tillcast.features.sql import CURRENT_PROFILES
from tillcast.monitoring import spread
from tillcast.monitoring.spread import (
    approx_arrival_delay,
    approx_feature_quantiles,
    approx_store_sales_quantiles,
)
from tillcast.settings import MAX_TASK_ROWS, MIN_TASK_ROWS
from tillcast.sources.tables import read_table


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request, as_on_a_cluster):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["one team", "many teams"])
def teams(request, spark, monkeypatch):
    """Run with a single task group, or with one group per task, range-partitioned by sales."""

    def read_partitioned_by_sales(*args):
        df = read_table(*args)
        return df.repartitionByRange(7, "sales") if "sales" in df.columns else df

    if request.param == "many teams":
        monkeypatch.setattr(spread, "_TEAM_TASKS", 1)
        monkeypatch.setattr(spread, "read_table", read_partitioned_by_sales)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


def assert_ranks_within_tolerance(
    data_dir, result, estimates_sql: str, values_sql: str, tolerance: float
) -> None:
    """Assert that the rank error of each estimate is within ``tolerance``.

    ``estimates_sql`` must select key, level, estimate and size; ``values_sql``, key and value.
    """
    violations = run_sql(
        data_dir,
        f"""
        SELECT key, level, estimate, size, count(value) AS true_size,
               avg((value < estimate)::INT) AS below, avg((value <= estimate)::INT) AS up_to
        FROM ({estimates_sql}) FULL JOIN (FROM ({values_sql}) WHERE value IS NOT NULL) USING (key)
        GROUP BY key, level, estimate, size
        HAVING size IS DISTINCT FROM true_size OR (estimate IS NULL) != (true_size = 0)
            OR below > level + {tolerance} OR up_to < level - {tolerance}
        """,
        result=result,
    )
    assert violations.to_pylist() == []


def test_rolling_medians(spark, data_dir):
    result = approx_rolling_median(spark, data_dir).toArrow()

    store_days = run_sql(
        data_dir, "SELECT DISTINCT store, date FROM store_days WHERE date IS NOT NULL"
    )
    assert result.num_rows == store_days.num_rows
    for window in (365, 730):
        assert_ranks_within_tolerance(
            data_dir,
            result,
            f"""SELECT hash(store, date) AS key, 0.5 AS level, median_{window} AS estimate,
                       n_{window} AS size FROM result""",
            f"""SELECT hash(store, result.date) AS key, sales AS value
                FROM result JOIN store_days r USING (store)
                WHERE result.date - r.date BETWEEN 1 AND {window}""",
            tolerance=0.005,
        )


def test_rolling_medians_are_independent_of_hot_key_threshold(spark, sample_dir):
    def compute_medians(task_rows):
        with session_settings(
            spark, {MIN_TASK_ROWS.key: task_rows, MAX_TASK_ROWS.key: task_rows}
        ):
            return sorted(approx_rolling_median(spark, sample_dir).collect())

    assert compute_medians(500) == compute_medians(500_000)


def test_store_sales_quantiles(spark, data_dir):
    assert_ranks_within_tolerance(
        data_dir,
        approx_store_sales_quantiles(spark, data_dir).toArrow(),
        """SELECT (store, promo_flag) AS key, unnest([0.1, 0.5, 0.9]) AS level,
                  unnest([p10, p50, p90]) AS estimate, n_values AS size FROM result""",
        "SELECT (store, (promo IS TRUE)::INT) AS key, sales AS value FROM store_days WHERE open",
        tolerance=0.01,
    )


def test_feature_quantiles(spark, data_dir, teams):
    result = approx_feature_quantiles(spark, data_dir).toArrow()
    values_sql = f"""
        SELECT unnest(['sales', 'customers', 'sales_per_customer', 'competitiondistance']) AS key,
               unnest([sales, customers, sales / nullif(customers, 0), competitiondistance])
                   AS value
        FROM store_days LEFT JOIN {CURRENT_PROFILES} USING (store)
    """

    estimates_sql = "SELECT feature AS key, percent / 100 AS level, estimate, n_values AS size FROM result"
    assert_ranks_within_tolerance(
        data_dir, result, estimates_sql, values_sql, tolerance=0.002
    )
    range_diff_sql = f"""
        SELECT key, min(value), max(value), range(1, 100) FROM ({values_sql}) GROUP BY key
        EXCEPT SELECT feature, min_value, max_value, list(percent ORDER BY percent)
        FROM result GROUP BY ALL
    """
    assert run_sql(data_dir, range_diff_sql, result=result).num_rows == 0


def test_arrival_delays(spark, data_dir, teams):
    result = approx_arrival_delay(spark, data_dir).toArrow()
    values_sql = """
        SELECT strftime(event_timestamp, '%Y-%m') AS key,
               (epoch_us(event_timestamp) - epoch_us(date)) / 3600e6 AS value
        FROM store_days WHERE date IS NOT NULL
    """

    estimates_sql = """SELECT arrival_month AS key, unnest([0.5, 0.95, 0.99]) AS level, reports AS size,
                          unnest([p50_hours, p95_hours, p99_hours]) AS estimate FROM result"""
    assert_ranks_within_tolerance(
        data_dir, result, estimates_sql, values_sql, tolerance=0.002
    )
    exact_stats_diff_sql = f"""
        SELECT key, count(*) FILTER (value > 48), max(value) FROM ({values_sql}) GROUP BY key
        EXCEPT SELECT arrival_month, late_reports, max_hours FROM result
    """
    assert run_sql(data_dir, exact_stats_diff_sql, result=result).num_rows == 0
