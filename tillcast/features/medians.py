"""Rolling medians and percentiles, which are robust to outliers and data entry errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillcast.functions import measures
from tillcast.operators.quantiles import Quantile, trailing_quantiles
from tillcast.schemas import REPORTS
from tillcast.sources.tables import read_table

MEDIANS = (
    Quantile("median_sales_90", "sales", 90),
    Quantile("median_sales_365", "sales", 365),
    Quantile("median_promo_sales_90", "promo_sales", 90),
    Quantile("median_promo_customers_90", "promo_customers", 90),
    Quantile("median_promo_customers_365", "promo_customers", 365),
)
PERCENTILES = tuple(
    Quantile(f"p{level}", "sales", 90, level / 100) for level in (10, 25, 75, 90)
)
LONG_MEDIANS = (
    Quantile("median_365", "sales", 365),
    Quantile("median_730", "sales", 730),
)


def rolling_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trailing medians of store sales and customers for each report.

    The column suffix is the window size in days; ``promo`` columns cover promotion days only.
    Unlike the means in the wide table, these are robust to outliers such as a misplaced decimal.
    """
    reports = read_table(spark, data_dir, REPORTS).withColumns(
        {
            "promo_sales": expr(measures.PROMO_SALES),
            "promo_customers": expr(measures.PROMO_CUSTOMERS),
        }
    )
    undated_reports = reports.filter("date IS NULL").select("id", "store", "date")
    return (
        trailing_quantiles(reports, MEDIANS, row_id="id")
        .select("id", "store", "date", *(median.name for median in MEDIANS))
        .unionByName(undated_reports, allowMissingColumns=True)
    )


def rolling_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the trailing quarter's sales, per store and day.

    The percentiles describe the typical range of daily sales and are interpolated between
    adjacent values. ``n_values`` is the sample size.
    """
    return trailing_quantiles(
        read_table(spark, data_dir, REPORTS), PERCENTILES
    ).selectExpr(
        "store",
        "date",
        "p10_count AS n_values",
        *(percentile.name for percentile in PERCENTILES),
    )


def approx_rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one- and two-year median sales per store and day.

    Consumers only need an approximation, but the medians are exact for every store because
    selecting a value by rank costs no more in a two-year window than in a short one.
    """
    reports = read_table(spark, data_dir, REPORTS)
    return trailing_quantiles(reports, LONG_MEDIANS).selectExpr(
        "store",
        "date",
        "median_365_count AS n_365",
        "median_730_count AS n_730",
        "median_365",
        "median_730",
    )
