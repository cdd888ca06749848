"""Data quality checks for missing and duplicate records, to review before a feature run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    inline,
    lag,
    lit,
    trunc,
)

from tillcast.features.profiles import get_current_profiles, with_profile
from tillcast.features.weather import STATE_DATE_KEYS, get_keyed_readings, with_weather
from tillcast.functions.calendar import month_label
from tillcast.operators.lookup import lookup, materialize_if_large
from tillcast.schemas import PROFILES, REPORTS, WEATHER
from tillcast.sources.tables import read_table

_PROFILE_CANDIDATES = (
    "assortment",
    "promo2sinceyear",
    "promointerval",
    "competitiondistance",
    "competitionopensinceyear",
)
# Model features that can be null.
CANDIDATE_FEATURES = (
    "date",
    "sales",
    "schoolholiday",
    "stateholiday",
    *_PROFILE_CANDIDATES,
    "weather_maxtemp",
    "weather_precip",
)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per month that match zero or multiple profiles or weather readings.

    ``joined_rows`` is the row count that joining without deduplication would produce. It is
    computed from per-key counts, without running the fan-out joins.
    """
    profile_counts = (
        read_table(spark, data_dir, PROFILES)
        .filter("store IS NOT NULL")
        .groupBy("store", "storestate")
        .agg(count("*").alias("in_state"), F.max("load_id").alias("last_load"))
        .selectExpr(
            "store",
            "storestate",
            "in_state",
            "sum(in_state) OVER (PARTITION BY store) AS profiles",
            "last_load < max(last_load) OVER (PARTITION BY store) AS outdated",
        )
    )
    weather = get_keyed_readings(read_table(spark, data_dir, WEATHER))
    weather_counts = weather.groupBy(*STATE_DATE_KEYS).agg(count("*").alias("readings"))
    joined = lookup(
        read_table(spark, data_dir, REPORTS),
        materialize_if_large(profile_counts),
        ["store"],
        spread_by="id",
    )
    joined = lookup(
        joined, materialize_if_large(weather_counts), STATE_DATE_KEYS, spread_by="id"
    )

    # A report joins to every state in its store's profile history; count only the current one.
    conditions = {
        "reports": "true",
        "no_profile": "profiles IS NULL",
        "many_profiles": "profiles > 1",
        "no_weather": "readings IS NULL",
        "many_weather": "readings > 1",
    }
    by_date = joined.groupBy("date").agg(
        *(
            expr(f"count_if(outdated IS NOT TRUE AND {condition}) AS {name}")
            for name, condition in conditions.items()
        ),
        expr("sum(coalesce(in_state, 1) * coalesce(readings, 1)) AS joined_rows"),
    )
    month = coalesce(month_label("date"), lit("none")).alias("month")
    return by_date.groupBy(month).agg(
        *(F.sum(name).alias(name) for name in by_date.columns[1:])
    )


def store_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a store has no reports.

    Gaps shift row-based lags and leave fewer rows in trailing windows. Closed days with a
    report and dates before a store's first report do not count as gaps.
    """
    store_dates = (
        read_table(spark, data_dir, REPORTS).select("store", "date").dropna().distinct()
    )
    previous_date = lag("date").over(Window.partitionBy("store").orderBy("date"))
    return store_dates.select(
        "store",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", previous_date) - 1).alias("missing_days"),
    ).filter("missing_days > 0")


def training_null_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports lost per candidate feature if rows with nulls were dropped.

    ``only_null_rows`` counts the reports that excluding just that feature would recover.
    """
    reports = with_profile(
        read_table(spark, data_dir, REPORTS),
        read_table(spark, data_dir, PROFILES),
        ["storestate", *_PROFILE_CANDIDATES],
    )
    enriched = with_weather(reports, read_table(spark, data_dir, WEATHER))
    null_count_sql = " + ".join(f"int(isnull({name}))" for name in CANDIDATE_FEATURES)
    null_stats_sql = ", ".join(
        f"struct('{name}' AS feature, count_if(isnull({name})) AS null_rows, "
        f"count_if(isnull({name}) AND nulls = 1) AS only_null_rows)"
        for name in CANDIDATE_FEATURES
    )
    totals = enriched.withColumn("nulls", expr(null_count_sql)).selectExpr(
        f"array({null_stats_sql}) AS losses",
        "count_if(nulls = 0) AS complete_rows",
        "count(*) AS total_rows",
    )
    return totals.select(inline("losses"), "complete_rows", "total_rows")


def approx_reporting_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports, distinct stores and distinct store-days per state and month, with totals.

    The days of each store-month are encoded as a bitmask that is partially aggregated before
    the shuffle. It is smaller than a sketch, so the distinct counts are both cheap and exact.
    """
    store_months = (
        read_table(spark, data_dir, REPORTS)
        .filter("date IS NOT NULL")
        .groupBy("store", trunc("date", "month").alias("first_day"))
        .agg(
            count("*").alias("reports"),
            expr("bit_count(bit_or(shiftleft(1L, day(date)))) AS days"),
        )
    )
    store_states = get_current_profiles(
        read_table(spark, data_dir, PROFILES), ["storestate"]
    )
    enriched = store_months.join(store_states, "store", "left").withColumns(
        {
            "state": coalesce("storestate", lit("unknown")),
            "month": month_label("first_day"),
            "is_first": expr("first_day = min(first_day) OVER (PARTITION BY store)"),
        }
    )
    totals = enriched.rollup("state", "month").agg(
        expr(
            "elt(bit_count(grouping_id()) + 1, 'state_month', 'state', 'total') AS level"
        ),
        F.sum("reports").alias("reports"),
        expr("if(grouping(month) = 0, count(*), count_if(is_first)) AS stores"),
        F.sum("days").alias("store_dates"),
    )
    return totals.fillna("all", ["state", "month"]).select(
        "level", "state", "month", "reports", "stores", "store_dates"
    )
