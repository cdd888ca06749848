"""Window features computed over each store's report history.

Windows span calendar days and include every report in range, even duplicates. Undated reports
get nulls and are excluded from all windows. Each ``*_columns`` function registers a feature
group with a :class:`StoreHistory`, so any combination of groups is computed in one pass.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions import measures
from tillcast.operators.history import DAY, DayRange, StoreHistory, trailing_days
from tillcast.schemas import REPORTS
from tillcast.sources.tables import read_table

FeatureGroup = Callable[[StoreHistory], dict[str, str]]

# Window sizes for the rolling statistics, in days.
HORIZONS = (30, 90, 180, 365, 730)
QUARTER = trailing_days(90)
HALF_YEAR = trailing_days(180)
YEAR = trailing_days(365)

# Weeks are relative to the report date, not aligned to Monday.
LAST_WEEK = DayRange(-7, -1)
THIS_WEEK = DayRange(0, 6)
NEXT_WEEK = DayRange(1, 7)


def compute_report_features(
    spark: SparkSession, data_dir: str, feature_group: FeatureGroup
) -> DataFrame:
    """Return each report's id, store and date with the features of one group."""
    history = StoreHistory()
    features = feature_group(history)
    reports = read_table(spark, data_dir, REPORTS)
    return history.attach(reports, features).select("id", "store", "date", *features)


def holiday_count(history: StoreHistory, window: DayRange) -> str:
    """Build SQL for the number of holiday reports; null if the window is empty."""
    holidays = history.sum(measures.HOLIDAY, window)
    return history.result(f"if({history.count(DAY, window)} > 0, {holidays}, NULL)")


def sample_stddev(history: StoreHistory, value: str, window: DayRange) -> str:
    """Build SQL for the sample standard deviation of integers; null for fewer than two values."""
    count = history.count(value, window)
    denominator = f"double({count}) * ({count} - 1)"
    return history.result(
        f"sqrt(try_divide({_co_moment(history, value, value, window)}, {denominator}))"
    )


def harmonic_mean(history: StoreHistory, value: str, window: DayRange) -> str:
    """Build SQL for the harmonic mean of the positive values of a 32-bit integer expression."""
    positive_value = f"if({value} > 0, {value}, NULL)"
    # Scale every reciprocal to at least 1 so none is lost to rounding in the running sums.
    scale = f"{2**31}D"
    reciprocal_sum = history.fractional_sum(f"{scale} / {positive_value}", window)
    return f"try_divide({scale} * nullif({history.count(positive_value, window)}, 0), {reciprocal_sum})"


def deviation_slope(history: StoreHistory, window: DayRange) -> str:
    """Build SQL for the sales trend in the feature tables: ``mean(dx * dy) / mean(dx * dx)``.

    ``dx`` and ``dy`` are the deviations of a report's day and sales from the means of that
    report's *own* trailing window, so this is not a true least-squares slope.
    """
    report_count = history.measure(f"int(isnotnull({DAY}))")
    sales_count = history.measure("int(isnotnull(sales))")
    dx = f"({DAY} - {history.mean(DAY, window)})"
    dy_total = f"({history.measure('sales')} - {sales_count} * {history.mean('sales', window)})"

    def build_window_mean(total: str, count: str) -> str:
        non_null_count = history.nested_sum(f"if(isnull({total}), 0, {count})", window)
        return f"try_divide({history.nested_sum(total, window, fractional=True)}, {non_null_count})"

    covariance = build_window_mean(f"{dx} * {dy_total}", sales_count)
    variance = build_window_mean(f"{dx} * {dx} * {report_count}", report_count)
    return history.nested_result(f"try_divide({covariance}, {variance})")


def least_squares_slope(history: StoreHistory, window: DayRange) -> str:
    """Build SQL for the least-squares slope of sales; null for fewer than two distinct dates."""
    day = f"if(isnull(sales), NULL, {DAY})"
    scaled_variance = _co_moment(history, day, day, window)
    return f"try_divide({_co_moment(history, day, 'sales', window)}, {scaled_variance})"


def _co_moment(history: StoreHistory, x: str, y: str, window: DayRange) -> str:
    """Build SQL for ``n * sum(xy) - sum(x) * sum(y)`` over integers.

    Uses decimal arithmetic to avoid catastrophic cancellation.
    """
    sum_of_products = history.sum(f"cast(bigint({x}) * {y} AS decimal(19))", window)
    product_of_sums = (
        f"cast({history.sum(x, window)} AS decimal(19)) * {history.sum(y, window)}"
    )
    return f"double({sum_of_products} * {history.count(x, window)} - {product_of_sums})"


def rolling_mean_columns(history: StoreHistory) -> dict[str, str]:
    return {
        "prevquarter_med": history.mean(measures.SALES, QUARTER),
        "prevhalfyear": history.mean(measures.SALES, HALF_YEAR),
        "prevyear_med": history.mean(measures.SALES, YEAR),
        "prev90_customers_cust": history.mean(measures.CUSTOMERS, QUARTER),
        "prevquarter_dps_med": history.mean(measures.PROMO_SALES, QUARTER),
        "prevquarter_cust_dps_med": history.mean(measures.PROMO_CUSTOMERS, QUARTER),
        "prevyear_cust_dps_med": history.mean(measures.PROMO_CUSTOMERS, YEAR),
    }


def holiday_count_columns(history: StoreHistory) -> dict[str, str]:
    return {
        "holidays_lastweek": holiday_count(history, LAST_WEEK),
        "holidays_thisweek": holiday_count(history, THIS_WEEK),
        "holidays_nextweek": holiday_count(history, NEXT_WEEK),
    }


def trend_columns(history: StoreHistory) -> dict[str, str]:
    return {
        "linmod_quarterly": deviation_slope(history, QUARTER),
        "linmod_yearly": deviation_slope(history, YEAR),
    }


def least_squares_columns(history: StoreHistory) -> dict[str, str]:
    return {
        "ols_slope_90": least_squares_slope(history, QUARTER),
        "ols_slope_365": least_squares_slope(history, YEAR),
    }


def customer_deviation_columns(history: StoreHistory) -> dict[str, str]:
    return {
        f"rolling_std_customers_{days}": sample_stddev(
            history, measures.CUSTOMERS, trailing_days(days)
        )
        for days in HORIZONS
    }


def harmonic_mean_columns(history: StoreHistory) -> dict[str, str]:
    return {
        "hmean_sales_90": harmonic_mean(history, measures.SALES, QUARTER),
        "hmean_sales_180": harmonic_mean(history, measures.SALES, HALF_YEAR),
        "hmean_sales_365": harmonic_mean(history, measures.SALES, YEAR),
        "hmean_promo_sales_90": harmonic_mean(history, measures.PROMO_SALES, QUARTER),
    }


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average sales and customers over the trailing quarter, half-year and year.

    Columns with ``dps`` cover promotion days only. Columns ending in ``med`` are also means;
    use ``rolling_medians`` for true medians.
    """
    return compute_report_features(spark, data_dir, rolling_mean_columns)


def holiday_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a store's holiday reports in the seven days before, starting on and after each date.

    Includes school and public holidays. The lookahead causes no data leakage because holidays
    are known in advance. A week with no reports yields null rather than 0.
    """
    return compute_report_features(spark, data_dir, holiday_count_columns)


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly and yearly sales trends used in the feature tables.

    See :func:`deviation_slope` for the formula. Use ``trend_least_squares`` for a true regression.
    """
    return compute_report_features(spark, data_dir, trend_columns)


def trend_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-day least-squares slope of sales over the trailing quarter and year.

    Each report with non-null sales is one observation. The slope is null unless the
    observations span at least two dates.
    """
    return compute_report_features(spark, data_dir, least_squares_columns)


def rolling_customer_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of store customer counts over five trailing windows.

    The column suffix is the window size in days. Closed days are included, and windows with
    fewer than two values yield null.
    """
    return compute_report_features(spark, data_dir, customer_deviation_columns)


def rolling_harmonic_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing harmonic means of positive sales, which are robust to sales spikes.

    The column suffix is the window size in days. Zero and negative sales are excluded because
    the harmonic mean is only meaningful for positive values.
    """
    return compute_report_features(spark, data_dir, harmonic_mean_columns)
