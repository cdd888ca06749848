"""Jobs that serve point-in-time feature requests from historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, to_date, when

from tillcast.features.profiles import get_current_profiles
from tillcast.features.stores import shop_average_aggregates
from tillcast.featurestore.definitions import FeatureCatalog
from tillcast.featurestore.retrieval import (
    ENTITY_TIME,
    get_features_as_of,
    get_historical_features,
)
from tillcast.featurestore.views import (
    REPORT_FEATURE_TYPES,
    SIGNAL_TTL,
    STORE_ACTIVITY,
    build_arrival_view,
    build_store_catalog,
)
from tillcast.functions.times import timestamp_literal, seconds_between
from tillcast.operators.as_of import accumulate_as_of, join_as_of
from tillcast.operators.lookup import lookup, materialize_if_large
from tillcast.schemas import PROFILES, REPORTS, REQUESTS, SIGNALS
from tillcast.sources.files import materialize
from tillcast.sources.tables import read_table, table_path


def record_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve features for requested reports that had arrived by the request timestamp.

    Store-level features are joined only to the small set of matched reports.
    """
    catalog = FeatureCatalog([build_arrival_view(table_path(data_dir, REPORTS))])
    requests_df = read_table(spark, data_dir, REQUESTS).select(
        "request_id", "id", ENTITY_TIME
    )
    feature_refs = ["arrivals:event_timestamp", "arrivals:store", "arrivals:sales"]
    matched_df = materialize(
        get_historical_features(catalog, requests_df, feature_refs, row_id="request_id")
    )

    profile_columns = ["storetype", "assortment"]
    avg_columns = ["shopavg_open", "shopavg_salespercustomer"]
    stores_df = (
        read_table(spark, data_dir, REPORTS)
        .groupBy("store")
        .agg(*shop_average_aggregates(*avg_columns))
        .join(
            get_current_profiles(
                read_table(spark, data_dir, PROFILES), profile_columns
            ),
            "store",
            "left",
        )
    )
    return lookup(
        matched_df, materialize_if_large(stores_df), ["store"], spread_by="request_id"
    ).select(
        *requests_df.columns,
        col("arrivals__event_timestamp").isNotNull().alias("found"),
        *(
            col(name).cast(REPORT_FEATURE_TYPES[name])
            for name in ("sales", *profile_columns, *avg_columns)
        ),
    )


def store_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the store's latest report as of each request timestamp.

    Reports are ordered by arrival time rather than business date to avoid training-serving
    skew. Ties are broken by highest id.
    """
    requests_df = read_table(spark, data_dir, REQUESTS).select(
        "request_id", "store", ENTITY_TIME
    )
    features = ("id", ENTITY_TIME, "date", "sales", "customers", "promo")
    feature_refs = [f"daily:{name}" for name in features]
    feature_df = get_historical_features(
        build_store_catalog(data_dir), requests_df, feature_refs, row_id="request_id"
    )
    return feature_df.withColumnsRenamed(
        {"id": "record_id", "daily__event_timestamp": "feature_timestamp"}
    )


def feature_service_as_of(
    spark: SparkSession, data_dir: str, *, service: str = STORE_ACTIVITY.name
) -> DataFrame:
    """Retrieve a service's features as of each request, across views with different TTLs.

    Columns are named ``view__feature``. Views are joined independently, so expired values
    in one view become null without affecting the others.
    """
    requests_df = read_table(spark, data_dir, REQUESTS)
    feature_df = get_historical_features(
        build_store_catalog(data_dir),
        requests_df,
        service,
        row_id="request_id",
        full_names=True,
    )
    return feature_df.drop(
        *(name for name in requests_df.columns if name != "request_id")
    )


def scoring_features_now(
    spark: SparkSession, data_dir: str, *, run_time: str = "2024-12-15 12:00"
) -> DataFrame:
    """Retrieve each requested store's latest report as of the scoring run time.

    Request timestamps are ignored. ``age_seconds`` is the report's age at ``run_time``.
    """
    requests_df = read_table(spark, data_dir, REQUESTS).select("request_id", "store")
    feature_refs = [
        f"daily:{name}" for name in (ENTITY_TIME, "date", "sales", "customers")
    ]
    age = seconds_between(col(ENTITY_TIME), timestamp_literal(run_time))
    return (
        get_features_as_of(
            build_store_catalog(data_dir),
            requests_df,
            feature_refs,
            run_time,
            row_id="request_id",
        )
        .withColumn("age_seconds", age.cast("long"))
        .withColumnRenamed(ENTITY_TIME, "feature_timestamp")
    )


def on_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-demand features from store footfall signals and request data.

    These features depend on the request, so they cannot be precomputed. Signals are joined
    as of the request timestamp, and the sums are null when no valid signal exists.
    """
    feature_refs = [
        "signals:conv_rate",
        "signals:acc_rate",
        "signals:avg_daily_trips",
        "adjusted:conv_rate_plus_val1",
        "adjusted:conv_rate_plus_val2",
    ]
    requests_df = read_table(spark, data_dir, REQUESTS)
    feature_df = get_historical_features(
        build_store_catalog(data_dir), requests_df, feature_refs, row_id="request_id"
    )
    return feature_df.drop("id", "store", ENTITY_TIME)


def rolling_mean_as_known(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Compute the store's rolling mean sales per request, with and without late-arriving data.

    A report enters the window the day after its business date and exits ``days`` days later.
    ``final_*`` columns cover all reports in the window; ``known_*`` columns cover only those
    that had arrived by the request timestamp. A cumulative sum of entry and exit deltas
    avoids a range join between requests and reports.
    """
    reports_df = read_table(spark, data_dir, REPORTS).dropna(subset=["date", "sales"])
    deltas_df = reports_df.selectExpr(
        "store",
        "bigint(sales) AS sales",
        "event_timestamp AS arrives",
        "cast(date + 1 AS timestamp_ntz) AS enters",
        f"cast(date + {days + 1} AS timestamp_ntz) AS leaves",
    ).selectExpr(
        "store",
        f"""stack(3,
            enters,                                  0,  0L,     1,  sales,
            least(greatest(arrives, enters), leaves), 1,  sales,  0,  0L,
            leaves,                                  -1, -sales, -1, -sales
        ) AS ({ENTITY_TIME}, known_rows, known_sales, final_rows, final_sales)""",
    )
    requests_df = read_table(spark, data_dir, REQUESTS).select(
        "request_id", "store", ENTITY_TIME
    )
    totals_df = accumulate_as_of(
        requests_df,
        deltas_df,
        F.sum,
        key="store",
        time=ENTITY_TIME,
        question_id="request_id",
    )
    return totals_df.selectExpr(
        "request_id",
        "coalesce(known_rows, 0) AS known_rows",
        "try_divide(known_sales, known_rows) AS known_mean",
        "coalesce(final_rows, 0) AS final_rows",
        "try_divide(final_sales, final_rows) AS final_mean",
    )


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day with fresh, expired or missing footfall signals.

    A high ``expired`` count means stores push too infrequently for the view's TTL.
    ``missing`` requests have no prior signal. Age statistics cover fresh requests only.
    """
    requests_df = read_table(spark, data_dir, REQUESTS).dropna(subset=[ENTITY_TIME])
    joined_df = join_as_of(
        requests_df,
        read_table(spark, data_dir, SIGNALS),
        key="store",
        time=ENTITY_TIME,
        question_id="request_id",
        values={"signal_time": ENTITY_TIME},
    )
    age = seconds_between(col("signal_time"), col(ENTITY_TIME)).cast("double")
    is_fresh = age <= SIGNAL_TTL.total_seconds()
    return joined_df.groupBy(to_date(ENTITY_TIME).alias("request_day")).agg(
        count("*").alias("requests"),
        count_if(is_fresh).alias("fresh"),
        count_if(~is_fresh).alias("expired"),
        count_if(age.isNull()).alias("missing"),
        avg(when(is_fresh, age)).alias("mean_age_seconds"),
        F.max(when(is_fresh, age)).alias("max_age_seconds"),
    )
