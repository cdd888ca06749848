"""Promotion cycle features based on each store's actual promotions."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    datediff,
    expr,
    lag,
    lit,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

from tillcast.features.profiles import get_current_profiles
from tillcast.operators.lookup import lookup, materialize_if_large
from tillcast.schemas import PROFILES, REPORTS
from tillcast.sources.tables import read_table

# Three-letter prefixes used to match month names.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def get_promotion_days(reports: DataFrame) -> DataFrame:
    """Return each store's promotion days with a 1-based ``run_day`` per consecutive run.

    Reports are deduplicated by store and date, so the windows process one row per day.
    """
    store_window = Window.partitionBy("store").orderBy("date")
    promo_days = (
        reports.filter("promo AND date IS NOT NULL").select("store", "date").distinct()
    )
    is_consecutive = datediff("date", lag("date").over(store_window)) == 1
    with_run_starts = promo_days.withColumn(
        "start", when(is_consecutive, None).otherwise(col("date"))
    )
    run_day = datediff("date", F.max("start").over(store_window)) + 1
    return with_run_starts.select("store", "date", run_day.alias("run_day"))


def get_recurring_promotions(profiles: DataFrame) -> DataFrame:
    """Return each store's ``promo2_start`` and the ``months`` (1-12) in which cycles start."""
    year = "if(promo2 AND promo2sinceyear BETWEEN 1000 AND 9999, promo2sinceyear, NULL)"
    # January 4 always falls in the first ISO week of the year, and December 28 in the last.
    weeks_in_year = f"weekofyear(make_date({year}, 12, 28))"
    jan_4 = f"make_date({year}, 1, 4)"
    week_start = f"date_add({jan_4}, 7 * (promo2sinceweek - 1) - weekday({jan_4}))"

    lowercase_interval = translate(
        "promointerval", string.ascii_uppercase, string.ascii_lowercase
    )
    months = transform(
        split(lowercase_interval, ","),
        lambda item: array_position(
            lit(list(MONTH_NAMES)), substring(trim(item), 1, 3)
        ),
    )
    columns = ["promo2", "promo2sinceweek", "promo2sinceyear", "promointerval"]
    return get_current_profiles(profiles, columns).select(
        "store",
        expr(
            f"if(promo2sinceweek BETWEEN 1 AND {weeks_in_year}, {week_start}, NULL) AS promo2_start"
        ),
        array_remove(months.cast("array<int>"), 0).alias("months"),
    )


def promotion_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's day within its store's promotion run and recurring promotion cycle.

    ``promo_run_day`` counts consecutive promotion days through the report date and is 0 on
    non-promotion days. Cycles start on ``promo2_start`` and then on the first of each listed
    month; ``promo2_cycle_day`` is 0-based. The feature tables only have fixed-length cycles.
    """
    reports = read_table(spark, data_dir, REPORTS)
    promo_schedules = materialize_if_large(
        get_recurring_promotions(read_table(spark, data_dir, PROFILES))
    )
    with_run_days = lookup(
        reports,
        materialize_if_large(get_promotion_days(reports)),
        ["store", "date"],
        spread_by="id",
    )
    latest_month_start = (
        "add_months(trunc(date, 'month'), -pmod(month(date) - number, 12))"
    )
    cycle_start = f"greatest(promo2_start, array_max(transform(months, number -> {latest_month_start})))"
    return lookup(with_run_days, promo_schedules, ["store"], spread_by="id").selectExpr(
        "id",
        "store",
        "date",
        "if(date IS NULL, NULL, coalesce(run_day, 0)) AS promo_run_day",
        "if(date IS NULL, NULL, promo2_start) AS promo2_start",
        f"if(date >= promo2_start, datediff(date, {cycle_start}), NULL) AS promo2_cycle_day",
    )
