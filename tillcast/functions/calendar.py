"""Calendar and promotion cycle features derived from the business date."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    month,
    pmod,
    unix_date,
    weekofyear,
    year,
)

# Lengths of the two promotion cycles in days; both start on 1970-01-01.
PROMO_CYCLE_DAYS = 14
SECONDARY_PROMO_CYCLE_DAYS = 90

# Default calendar features for the sales models.
CALENDAR_INPUTS = ("day", "dayofweek", "dayofyear", "week")


def calendar_columns(date_column: str = "date") -> dict[str, Column]:
    """Return calendar feature expressions by name, using Sunday = 1 and ISO week numbers."""
    epoch_day = unix_date(date_column)
    return {
        "day": dayofmonth(date_column),
        "dayofweek": dayofweek(date_column),
        "dayofyear": dayofyear(date_column),
        "month": month(date_column),
        "week": weekofyear(date_column),
        "year": year(date_column),
        "date_num": epoch_day,
        "daysinpromocycle": pmod(epoch_day, PROMO_CYCLE_DAYS),
        "secondary_promo_cycle_day": pmod(epoch_day, SECONDARY_PROMO_CYCLE_DAYS),
    }


def month_label(date_column: Column | str) -> Column:
    return date_format(date_column, "yyyy-MM")
