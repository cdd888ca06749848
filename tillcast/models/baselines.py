"""Naive baseline forecasts to benchmark models against."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline

from tillcast.features.profiles import get_current_profiles
from tillcast.features.windows import QUARTER
from tillcast.functions import measures
from tillcast.models import metrics
from tillcast.operators.history import StoreHistory, trailing_days
from tillcast.schemas import PROFILES, REPORTS
from tillcast.sources.tables import read_table, create_small_dataframe


def baseline_rmspe(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Evaluate each store's trailing mean sales as a forecast, for several window lengths.

    A model is worth running only if it beats these baselines. Zero-sales days dominate
    ``rmspe``, so compare against ``rmspe_nonzero``.
    """
    history = StoreHistory()
    means = {
        days: history.mean(measures.SALES, trailing_days(days)) for days in windows
    }
    forecast_structs = ", ".join(
        f"struct({days} AS window_days, {mean} AS prediction)"
        for days, mean in means.items()
    )
    reports = read_table(spark, data_dir, REPORTS).dropna(subset=["date", "sales"])
    errors = (
        history.attach(reports, {"forecasts": f"array({forecast_structs})"})
        .select("sales", inline("forecasts"))
        .filter("prediction IS NOT NULL")
        .groupBy("window_days")
        .agg(
            count("*").alias("scored_rows"),
            metrics.mse().alias("mse"),
            metrics.rmspe().alias("rmspe"),
            count_if(col("sales") != 0).alias("nonzero_rows"),
            metrics.rmspe(ignore_zero_sales=True).alias("rmspe_nonzero"),
        )
    )
    all_windows = create_small_dataframe(
        spark, [(days,) for days in means], "window_days int"
    )
    scores = all_windows.join(errors, "window_days", "left")
    return scores.fillna(0, ["scored_rows", "nonzero_rows"])


def baseline_errors_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-store forecast errors of the trailing-quarter mean sales by promotion status.

    Only trading days are included: non-null date, open and with positive sales.
    """
    trading_days = read_table(spark, data_dir, REPORTS).filter(
        "date IS NOT NULL AND open AND sales > 0"
    )
    history = StoreHistory()
    promo_mean = history.mean(measures.PROMO_SALES, QUARTER)
    non_promo_mean = history.mean("if(promo, NULL, sales)", QUARTER)
    store_types = get_current_profiles(
        read_table(spark, data_dir, PROFILES), ["storetype"]
    )
    forecast = {"prediction": f"if(promo, {promo_mean}, {non_promo_mean})"}
    return (
        history.attach(trading_days, forecast, per_store=store_types)
        .filter("prediction IS NOT NULL")
        .groupBy("store", "storetype")
        .agg(
            count("*").alias("scored_rows"),
            metrics.mae().alias("mae"),
            metrics.rmspe().alias("rmspe"),
            (F.sum("prediction") / F.sum("sales")).alias("forecast_ratio"),
        )
    )
