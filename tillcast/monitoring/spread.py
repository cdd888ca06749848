"""Approximate quantiles of sales, features and delays, from sketches merged before the shuffle.

A chain-wide aggregation produces a sketch in every partition, too many for one task to merge.
Merging therefore takes two stages: each group of partitions merges its sketches and emits
evenly spaced quantiles, which are then combined, weighted by the group's value count.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile,
    percentile_approx,
    struct,
    to_date,
    trunc,
)

from tillcast.features.profiles import with_profile
from tillcast.functions import measures
from tillcast.functions.calendar import month_label
from tillcast.functions.times import hours_between
from tillcast.schemas import PROFILES, REPORTS
from tillcast.sources.tables import read_table

# A sketch's relative rank error is at most 1 / accuracy.
_STORE_ACCURACY = 500
_CHAIN_ACCURACY = 2_000

# Summarizing a partition group adds a rank error of half the spacing between its quantiles.
_TEAM_TASKS = 1_000
_POINTS_PER_GROUP = 1_000

_NUMERIC_FEATURES = {
    "sales": measures.SALES,
    "customers": measures.CUSTOMERS,
    "sales_per_customer": measures.SALES_PER_CUSTOMER,
    "competitiondistance": "competitiondistance",
}


def approx_store_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's sales quantiles on open days, with and without promotion.

    Unlike the store averages, these are robust to a few outliers.
    """
    sales = col("sales").cast("double")
    percentiles = (10, 50, 90)
    estimates = percentile_approx(
        sales, [p / 100 for p in percentiles], _STORE_ACCURACY
    )
    return (
        read_table(spark, data_dir, REPORTS)
        .filter("open AND sales IS NOT NULL")
        .groupBy("store", expr(measures.PROMO).alias("promo_flag"))
        .agg(
            count("*").alias("n_values"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1-99 of the numeric features, for range checks and binning.

    Counts, minima and maxima are exact, so approximation does not hide out-of-range values.
    """
    reports = with_profile(
        read_table(spark, data_dir, REPORTS),
        read_table(spark, data_dir, PROFILES),
        ["competitiondistance"],
    )
    summaries = (
        struct(
            lit(name).alias("feature"),
            F.min(name).alias("least"),
            F.max(name).alias("greatest"),
            *_summarize_group(name),
        )
        for name in _NUMERIC_FEATURES
    )
    return (
        reports.selectExpr(
            *(f"double({sql}) AS {name}" for name, sql in _NUMERIC_FEATURES.items())
        )
        .withColumn("team", _partition_group_id())
        .groupBy("team")
        .agg(inline(array(*summaries)))
        .withColumn("point", explode("points"))
        .groupBy("feature")
        .agg(
            _sum_group_counts("size").alias("n_values"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
            _merged_percentiles(range(1, 100)).alias("estimates"),
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "feature",
            "place + 1 AS percent",
            "n_values",
            "min_value",
            "max_value",
            "estimate",
        )
    )


def approx_arrival_delay(
    spark: SparkSession, data_dir: str, *, late_hours: float = 48
) -> DataFrame:
    """Estimate monthly arrival delay percentiles, measured from the start of the report date.

    The upper percentiles indicate the lookback window that a feature refresh needs.
    """
    delay = hours_between(col("date").cast("timestamp_ntz"), col("event_timestamp"))
    hours, percentiles = col("hours"), (50, 95, 99)
    estimates = _merged_percentiles(percentiles)
    monthly_delays = (
        read_table(spark, data_dir, REPORTS)
        .filter("date IS NOT NULL")
        .withColumns({"hours": delay, "team": _partition_group_id()})
        .groupBy(
            trunc(to_date("event_timestamp"), "month").alias("arrival_month"), "team"
        )
        .agg(
            count_if(hours > late_hours).alias("late"),
            F.max(hours).alias("greatest"),
            *_summarize_group("hours"),
        )
        .withColumn("point", explode("points"))
        .groupBy("arrival_month")
        .agg(
            _sum_group_counts("size").alias("reports"),
            _sum_group_counts("late").alias("late_reports"),
            F.max("greatest").alias("max_hours"),
            *(estimates[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)),
        )
    )
    return monthly_delays.withColumn("arrival_month", month_label("arrival_month"))


def _partition_group_id() -> Column:
    return expr(f"spark_partition_id() div {_TEAM_TASKS}")


def _summarize_group(name: str) -> tuple[Column, Column]:
    """Return ``size`` (non-null count) and ``points`` (midpoint quantiles of equi-depth bins)."""
    levels = ", ".join(
        f"{(i + 0.5) / _POINTS_PER_GROUP}D" for i in range(_POINTS_PER_GROUP)
    )
    quantiles = expr(f"percentile_approx({name}, array({levels}), {_CHAIN_ACCURACY})")
    return count(name).alias("size"), quantiles.alias("points")


def _sum_group_counts(name: str) -> Column:
    """Sum partition group counts, correcting for their duplication on each exploded ``point``."""
    return expr(f"sum({name}) div {_POINTS_PER_GROUP}")


def _merged_percentiles(percentiles: Iterable[int]) -> Column:
    return percentile("point", [p / 100 for p in percentiles], col("size"))
