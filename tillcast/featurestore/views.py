"""Feature view and feature service definitions for the retail chain."""

from collections.abc import Sequence
from datetime import timedelta

from tillcast.featurestore.definitions import (
    FeatureCatalog,
    FeatureService,
    FeatureView,
    OnDemandView,
)
from tillcast.schemas import REPORTS, SIGNALS
from tillcast.sources.tables import table_path

# Reports effectively never expire; footfall signals expire after one day.
REPORT_TTL = timedelta(days=7000)
SIGNAL_TTL = timedelta(hours=24)

# Wide table features available to models, mapped to their serving types.
REPORT_FEATURE_TYPES = {
    "storetype": "string",
    "assortment": "string",
    "shopavg_open": "float",
    "shopavg_salespercustomer": "float",
    "shopavg_schoolholiday": "float",
    "shopsales_holiday": "float",
    "shopsales_promo": "float",
    "shopsales_saturday": "float",
    "day": "bigint",
    "dayofweek": "bigint",
    "dayofyear": "bigint",
    "month": "bigint",
    "week": "bigint",
    "year": "bigint",
    "dayavg_openyesterday": "float",
    "promo2": "string",
    "promo2sinceweek": "bigint",
    "promo2sinceyear": "bigint",
    "daysinpromocycle": "bigint",
    "primpromocycle": "bigint",
    "promo": "string",
    "promointerval": "string",
    "competitiondistance": "float",
    "competitionopensincemonth": "bigint",
    "competitionopensinceyear": "bigint",
    "daysincompetition": "bigint",
    "daysincompetition_unrounded": "bigint",
    "rnd_competitiondistance": "float",
    "schoolholiday": "string",
    "stateholiday": "string",
    "holidays_lastweek": "float",
    "holidays_nextweek": "float",
    "holidays_thisweek": "float",
    "prevquarter_dps_med": "float",
    "prevhalfyear": "float",
    "prevyear_med": "float",
    "prevquarter_cust_dps_med": "float",
    "prevyear_cust_dps_med": "float",
    "lastmonth_yoy": "float",
    "linmod_quarterly": "float",
    "linmod_yearly": "float",
    "weather_maxtemp": "float",
    "weather_precip": "float",
    "relativeweather_maxtemp": "float",
    "relativeweather_precip": "float",
    "closurefeat": "bigint",
    "sales": "float",
}

ADJUSTED_CONVERSION = OnDemandView(
    "adjusted",
    inputs=["signals:conv_rate"],
    expressions={
        "conv_rate_plus_val1": "signals__conv_rate + val_to_add",
        "conv_rate_plus_val2": "signals__conv_rate + val_to_add_2",
    },
)
STORE_CONVERSION = FeatureService(
    "store_conversion",
    [
        "signals:acc_rate",
        "adjusted:conv_rate_plus_val1",
        "adjusted:conv_rate_plus_val2",
    ],
)
STORE_ACTIVITY = FeatureService(
    "store_activity",
    [
        "daily:event_timestamp",
        "daily:sales",
        "daily:customers",
        "signals:event_timestamp",
        "signals:conv_rate",
        "signals:avg_daily_trips",
    ],
)


def build_report_view(
    source: str, features: Sequence[str] = tuple(REPORT_FEATURE_TYPES)
) -> FeatureView:
    """Build the report-level view over the wide feature table or a subset of its columns."""
    return FeatureView(
        "reports",
        source,
        key="id",
        time_field="event_timestamp",
        lifetime=REPORT_TTL,
        fields={
            name: dtype
            for name, dtype in REPORT_FEATURE_TYPES.items()
            if name in features
        },
        one_row_per_key=True,
    )


def build_arrival_view(source: str) -> FeatureView:
    """Build the view of raw report fields, available from each report's arrival time."""
    return FeatureView(
        "arrivals",
        source,
        key="id",
        time_field="event_timestamp",
        lifetime=REPORT_TTL,
        fields={"store": "string", "date": "date", "sales": "int"},
        one_row_per_key=True,
    )


def build_daily_view(source: str) -> FeatureView:
    """Build the view of daily reports, keyed by store and versioned by arrival time."""
    return FeatureView(
        "daily",
        source,
        key="store",
        time_field="event_timestamp",
        lifetime=REPORT_TTL,
        fields={"date": "date", "sales": "int", "customers": "int", "promo": "boolean"},
        tie_breakers=["id"],
    )


def build_signal_view(source: str) -> FeatureView:
    """Build the view of hourly footfall signals pushed by stores. Recomputed values take precedence."""
    return FeatureView(
        "signals",
        source,
        key="store",
        time_field="event_timestamp",
        lifetime=SIGNAL_TTL,
        fields={"conv_rate": "double", "acc_rate": "double", "avg_daily_trips": "int"},
        tie_breakers=["created", "push_id"],
    )


def build_store_catalog(data_dir: str) -> FeatureCatalog:
    """Build the catalog of store-level views and services over the tables in ``data_dir``."""
    return FeatureCatalog(
        [
            build_daily_view(table_path(data_dir, REPORTS)),
            build_signal_view(table_path(data_dir, SIGNALS)),
            ADJUSTED_CONVERSION,
            STORE_CONVERSION,
            STORE_ACTIVITY,
        ]
    )
