"""Feature drift between reported data and the data a model was trained on."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log

from tillcast.functions import measures
from tillcast.functions.calendar import month_label
from tillcast.schemas import REPORTS
from tillcast.sources.tables import read_table

_FEATURES = {
    "sales": measures.SALES,
    "customers": measures.CUSTOMERS,
    "sales_per_customer": measures.SALES_PER_CUSTOMER,
    "promo": measures.PROMO,
    "open": measures.OPEN,
}

# Added to every bin count in both periods, so the index stays finite if a bin is empty in one.
_SMOOTHING = 0.5


def feature_drift(
    spark: SparkSession, data_dir: str, *, months_back: int = 12
) -> DataFrame:
    """Measure each month's drift from ``months_back`` months earlier, to signal when to retrain.

    ``stability_index`` is the population stability index (PSI): 0 for identical distributions,
    with 0.25 as the conventional alert threshold. Bins double in width and nulls have their
    own bin, so no extra pass is needed to find bin edges. Months without a baseline are omitted.
    """
    reports = read_table(spark, data_dir, REPORTS).filter("date IS NOT NULL")
    feature_exprs = (f"bigint({sql}) AS {name}" for name, sql in _FEATURES.items())
    feature_values = reports.selectExpr(
        "trunc(date, 'month') AS month", *feature_exprs
    ).unpivot("month", list(_FEATURES), "feature", "value")
    log2_bin = expr("int(signum(value)) * length(bin(abs(value))) AS bin")
    bin_counts = feature_values.groupBy("feature", "month", log2_bin).count()

    stack_sql = (
        f"stack(2, month, count, 0L, add_months(month, {months_back}), 0L, count)"
    )
    paired_counts = (
        bin_counts.selectExpr("feature", "bin", f"{stack_sql} AS (month, now, before)")
        .groupBy("feature", "month", "bin")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    month_window = Window.partitionBy("feature", "month")
    smoothed_counts = (col(period) + _SMOOTHING for period in ("now", "before"))
    actual, expected = (
        count / F.sum(count).over(month_window) for count in smoothed_counts
    )
    return (
        paired_counts.withColumn("shift", (actual - expected) * log(actual / expected))
        .groupBy("feature", "month")
        .agg(
            F.sum("now").alias("reports"),
            F.sum("before").alias("earlier_reports"),
            F.sum("shift").alias("stability_index"),
        )
        .filter("reports > 0 AND earlier_reports > 0")
        .withColumn("month", month_label("month"))
    )
