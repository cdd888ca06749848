"""State-level weather features, both absolute and relative to the previous week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, struct, unix_date, when

from tillcast.features.profiles import with_profile
from tillcast.operators.lookup import lookup, materialize_if_large
from tillcast.schemas import PROFILES, REPORTS, WEATHER
from tillcast.sources.tables import read_table

STATE_DATE_KEYS = ["storestate", "date"]

# Maps each feature name suffix to its source column.
READING_COLUMNS = {"maxtemp": "maxtemperaturec", "precip": "precipitationmm"}
WEATHER_FEATURES = (
    "weather_maxtemp",
    "weather_precip",
    "relativeweather_maxtemp",
    "relativeweather_precip",
)
_SUMMARY_COLUMNS = (
    "maxtemperaturec",
    "meantemperaturec",
    "mintemperaturec",
    "meanhumidity",
    "precipitationmm",
)

# A weekly mean this close to zero is floating-point noise and is not a meaningful divisor.
_EPSILON = 1e-9


def get_keyed_readings(weather: DataFrame) -> DataFrame:
    """Rename ``state`` to match the profile column and drop readings with a null join key."""
    return weather.withColumnRenamed("state", "storestate").dropna(
        subset=STATE_DATE_KEYS
    )


def compute_daily_weather(weather: DataFrame) -> DataFrame:
    """Compute the weather features for each state and day."""
    daily_weather = (
        get_keyed_readings(weather)
        .groupBy(*STATE_DATE_KEYS)
        .agg(
            *(
                avg(column).alias(f"weather_{name}")
                for name, column in READING_COLUMNS.items()
            )
        )
    )
    ratios = {
        f"relativeweather_{name}": _safe_ratio(
            F.col(f"weather_{name}"),
            avg(f"weather_{name}").over(_previous_week_window()),
        )
        for name in READING_COLUMNS
    }
    return materialize_if_large(daily_weather.withColumns(ratios))


def with_daily_weather(reports: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Like :func:`with_weather`, but takes the output of :func:`compute_daily_weather`."""
    return lookup(reports, daily_weather, STATE_DATE_KEYS, spread_by="id")


def with_weather(reports: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the weather features to reports that have a ``storestate`` column.

    The ratios are computed on one row per state and day before the join, so duplicate
    readings cause no fan-out and no window runs over all of a state's reports.
    """
    return with_daily_weather(reports, compute_daily_weather(weather))


def relative_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's daily state weather and its ratio to the previous week's mean.

    Shoppers react more to weather changes than to absolute values. Days are weighted equally
    regardless of reading count. The precipitation ratio is null after a dry week.
    """
    reports = with_profile(
        read_table(spark, data_dir, REPORTS),
        read_table(spark, data_dir, PROFILES),
        ["storestate"],
    )
    weather = read_table(spark, data_dir, WEATHER)
    return with_weather(reports, weather).select(
        "id", "store", "date", *WEATHER_FEATURES
    )


def weather_state_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings to one row per state and day, with the previous week's means.

    Use this table for joins. ``distinct_readings`` above 1 indicates conflicting station
    readings rather than exact duplicates.
    """
    readings = get_keyed_readings(read_table(spark, data_dir, WEATHER))
    daily_weather = readings.groupBy(*STATE_DATE_KEYS).agg(
        count("*").alias("readings"),
        count_distinct(struct(*readings.columns)).alias("distinct_readings"),
        *(avg(column).alias(column) for column in _SUMMARY_COLUMNS),
    )
    weekly_means = {
        f"avg_{name}_7": avg(column).over(_previous_week_window())
        for name, column in READING_COLUMNS.items()
    }
    return daily_weather.withColumns(weekly_means).withColumnRenamed(
        "storestate", "state"
    )


def relative_weather_row_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative weather without deduplicating profiles or readings.

    Each report is joined to all profiles of its store and all readings for that state and
    day. The weekly mean is taken over the joined rows, so days with more rows weigh more.
    Weights are pre-aggregated per state and day to avoid a window over the joined rows.
    """
    profiles = read_table(spark, data_dir, PROFILES).select(
        "store", "load_id", "storestate"
    )
    report_profiles = lookup(
        read_table(spark, data_dir, REPORTS), profiles, ["store"], spread_by="id"
    )
    readings = get_keyed_readings(read_table(spark, data_dir, WEATHER)).select(
        *STATE_DATE_KEYS, *READING_COLUMNS.values()
    )
    weights = report_profiles.groupBy(*STATE_DATE_KEYS).agg(count("*").alias("pairs"))

    def compute_weighted_ratio(column: str) -> Column:
        value, weight = F.col(column), F.col("pairs")
        weighted_sum = F.sum(value.cast("double") * weight).over(
            _previous_week_window()
        )
        total_weight = F.sum(when(value.isNotNull(), weight)).over(
            _previous_week_window()
        )
        return _safe_ratio(value, weighted_sum / total_weight)

    ratios = {
        f"weighted_relative_{name}": compute_weighted_ratio(col)
        for name, col in READING_COLUMNS.items()
    }
    with_ratios = readings.join(weights, STATE_DATE_KEYS).withColumns(
        {**ratios, "state": F.col("storestate")}
    )
    return lookup(
        report_profiles,
        materialize_if_large(with_ratios),
        STATE_DATE_KEYS,
        spread_by="id",
    ).select("id", "date", "load_id", "state", *READING_COLUMNS.values(), *ratios)


def _previous_week_window() -> WindowSpec:
    return (
        Window.partitionBy("storestate").orderBy(unix_date("date")).rangeBetween(-7, -1)
    )


def _safe_ratio(value: Column, mean: Column) -> Column:
    return when(F.abs(mean) > _EPSILON, value / mean)
