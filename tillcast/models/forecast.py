"""Multi-week sales forecasts, trained on data from before a cutoff date.

A store's sales are modelled as its own level times chain-wide factors for weekday, month,
promotion and holidays. The level is an aggregate of the store's sales history, and the
factors come from a single linear regression on the reports aggregated by day type.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, expr, lit, when

from tillcast.features.profiles import get_current_profiles
from tillcast.functions import measures
from tillcast.models import metrics
from tillcast.operators.lookup import lookup
from tillcast.schemas import PROFILES, REPORTS
from tillcast.sources.files import materialize, overwrite_table, work_folder
from tillcast.sources.tables import read_table

# Each day type becomes an indicator feature with its own coefficient.
_OPEN_DAY_CONDITIONS = (
    *(f"dayofweek(date) = {weekday}" for weekday in range(1, 8)),
    *(f"month(date) = {month}" for month in range(2, 13)),
    f"{measures.PROMO} = 1",
    f"{measures.SCHOOL_HOLIDAY} = 1",
    f"{measures.CODED_HOLIDAY} = 1",
)
_DAY_TYPE_CONDITIONS = (
    *(f"open AND {condition}" for condition in _OPEN_DAY_CONDITIONS),
    "NOT open",
    "open IS NULL AND dayofweek(date) = 1",
    "open IS NULL AND dayofweek(date) > 1",
)

# Just enough regularization to keep the normal equations solvable when a day type never occurs.
_RIDGE_PENALTY = 1e-6


def compute_store_levels(
    reports: DataFrame, profiles: DataFrame, is_train: Column
) -> DataFrame:
    """Compute each store's mean sales on open days in the training period.

    A new store falls back to the mean for its store type, then to the chain-wide mean.
    """
    train_sales = when(is_train & col("open"), col("sales"))
    store_levels = materialize(
        reports.groupBy("store")
        .agg(avg(train_sales).alias("own_level"))
        .join(get_current_profiles(profiles, ["storetype"]), "store", "left")
    )
    type_levels = store_levels.groupBy("storetype").agg(
        avg("own_level").alias("type_level")
    )
    chain_level = store_levels.agg(avg("own_level")).first()[0] or 1.0
    return lookup(store_levels, type_levels, ["storetype"], spread_by="store").select(
        "store", coalesce("own_level", "type_level", lit(chain_level)).alias("level")
    )


def fit_day_factor(train_reports: DataFrame) -> Column:
    """Fit the day factor that best predicts sales when multiplied by the store's ``level``.

    Under squared error, reports with the same date and flags reduce to one weighted example.
    """
    indicators = [
        expr(f"if({condition}, 1D, 0D)") for condition in _DAY_TYPE_CONDITIONS
    ]
    daily_aggregates = (
        train_reports.filter("sales IS NOT NULL AND level != 0")
        .groupBy("date", "open", "promo", "schoolholiday", "stateholiday")
        .agg(
            expr("sum(level * level) AS weight"),
            expr("sum(level * sales) / sum(level * level) AS label"),
        )
    )
    examples = materialize(daily_aggregates).withColumn(
        "features", array_to_vector(array(*indicators))
    )
    if examples.isEmpty():
        return lit(1.0)
    regression = LinearRegression(
        weightCol="weight", solver="normal", regParam=_RIDGE_PENALTY
    )
    model = regression.fit(examples)
    effects = (
        indicator * float(coef)
        for indicator, coef in zip(indicators, model.coefficients)
    )
    return sum(effects, lit(model.intercept))


def forecast_holdout_weeks(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "2024-11-20",
    target: str | None = None,
) -> DataFrame:
    """Train on the days before ``first_day`` and write forecasts for all reports from then on.

    Unlike a random split, this time-based split measures the error on unseen dates.
    """
    reports = read_table(spark, data_dir, REPORTS)
    is_train = col("date") < lit(first_day).cast("date")
    levels = materialize(
        compute_store_levels(reports, read_table(spark, data_dir, PROFILES), is_train)
    )
    with_levels = lookup(reports, levels, ["store"], spread_by="id")
    prediction = (col("level") * fit_day_factor(with_levels.filter(is_train))).alias(
        "prediction"
    )
    forecasts = overwrite_table(
        with_levels.filter(~is_train).select(
            "id", "store", "date", "sales", prediction
        ),
        work_folder(spark, target, "forecasts"),
    )
    (rmspe,) = forecasts.agg(metrics.rmspe(ignore_zero_sales=True)).first()
    return forecasts.withColumn("rmspe_nonzero", metrics.constant(rmspe))
