"""Row-level features derived from a single daily report."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions import measures
from tillcast.functions.calendar import calendar_columns
from tillcast.schemas import REPORTS
from tillcast.sources.tables import read_table

DAY_FLAGS = {
    "open_flag": measures.OPEN,
    "promo_flag": measures.PROMO,
    "schoolholiday_flag": measures.SCHOOL_HOLIDAY,
    "stateholiday_flag": measures.STATE_HOLIDAY,
    "holiday_flag": measures.HOLIDAY,
    "holiday_code_flag": measures.CODED_HOLIDAY,
    "closurefeat": measures.CLOSED,
    "sales_per_customer": measures.SALES_PER_CUSTOMER,
}


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts and promotion-cycle days from each report's business date.

    The day of week is recomputed from the date because stores sometimes report it incorrectly.
    """
    features = calendar_columns()
    reports = read_table(spark, data_dir, REPORTS)
    return reports.withColumns(features).select("id", "store", "date", *features)


def day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the open, promotion and holiday fields as 0/1 flags and add sales per customer.

    Models do not accept nulls, so null flags default to 0 and a null ``open`` counts as closed.
    ``holiday_code_flag`` also includes public holidays identified by a letter code.
    """
    reports = read_table(spark, data_dir, REPORTS)
    return reports.selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in DAY_FLAGS.items())
    )
