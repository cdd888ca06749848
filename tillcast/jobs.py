"""Registry of the jobs available from the command line.

Each job takes a SparkSession, a data directory and keyword options, and returns a DataFrame.
"""

from tillcast.features.daily import calendar_features, day_flags
from tillcast.features.lags import calendar_lag_features, row_lag_features
from tillcast.features.medians import (
    approx_rolling_median,
    rolling_medians,
    rolling_percentiles,
)
from tillcast.features.profiles import competition_features, record_store_join
from tillcast.features.promotions import promotion_cycles
from tillcast.features.refresh import refresh_late_features
from tillcast.features.stores import (
    shop_averages,
    shop_averages_to_date,
    store_sales_ratios,
)
from tillcast.features.tables import (
    build_rolling_feature_table,
    build_wide_feature_table,
)
from tillcast.features.weather import (
    relative_weather,
    relative_weather_row_weighted,
    weather_state_days,
)
from tillcast.features.windows import (
    holiday_week_counts,
    rolling_customer_deviations,
    rolling_harmonic_means,
    rolling_means,
    trend_least_squares,
    trend_slopes,
)
from tillcast.featurestore.latest_values import feature_store_cycle, materialize_latest
from tillcast.featurestore.serving import (
    feature_freshness,
    feature_service_as_of,
    on_demand_features,
    record_features_as_of,
    rolling_mean_as_known,
    scoring_features_now,
    store_features_as_of,
)
from tillcast.featurestore.training import (
    entities_before_cutoff,
    retrieve_training_data,
    typed_feature_view,
)
from tillcast.ingest.archive import archive_records, reconcile_archive
from tillcast.ingest.csv_files import (
    encode_store_csv,
    load_record_files,
    merge_weather_files,
    publish_record_files,
)
from tillcast.ingest.feeds import (
    assign_record_ids,
    feed_rejects,
    ingest_records,
    ingest_stores,
    ingest_weather,
)
from tillcast.ingest.merges import dedup_records, upsert_records, upsert_store_profiles
from tillcast.ingest.topic_schemas import evolve_topic_schema, import_topic_schemas
from tillcast.ingest.wire import decode_wire_messages, ingest_wire_records
from tillcast.models.baselines import baseline_errors_by_store, baseline_rmspe
from tillcast.models.examples import train_test_split
from tillcast.models.forecast import forecast_holdout_weeks
from tillcast.models.linear import (
    linear_descent_trace,
    linear_least_squares,
    standardize_features,
    train_linear_model,
)
from tillcast.models.scoring import batch_score_requests
from tillcast.models.search import retrain_best_model, search_hyperparameters
from tillcast.models.training import (
    boosting_round_errors,
    train_boosted_all_features,
    train_boosted_trees,
)
from tillcast.monitoring.coverage import (
    approx_reporting_stores,
    join_coverage,
    store_date_gaps,
    training_null_losses,
)
from tillcast.monitoring.drift import feature_drift
from tillcast.monitoring.spread import (
    approx_arrival_delay,
    approx_feature_quantiles,
    approx_store_sales_quantiles,
)
from tillcast.plans.database import database_feature_job, database_scheduled_run
from tillcast.plans.exports import retrain_from_exports
from tillcast.plans.scheduled import ingest_features_archive_run
from tillcast.plans.weather_files import deliver_weather_files
from tillcast.streaming.features import stream_push_signals, stream_refresh_features
from tillcast.streaming.joins import stream_join_weather, stream_profile_as_of
from tillcast.streaming.reports import (
    stream_dedup_records,
    stream_enrich_records,
    stream_score_records,
)
from tillcast.streaming.totals import (
    stream_daily_arrivals,
    stream_drain_progress,
    stream_shop_averages,
)

JOBS = {
    job.__name__: job
    for job in (
        database_feature_job,
        database_scheduled_run,
        ingest_features_archive_run,
        deliver_weather_files,
        retrain_from_exports,
        archive_records,
        reconcile_archive,
        merge_weather_files,
        publish_record_files,
        load_record_files,
        encode_store_csv,
        ingest_records,
        ingest_stores,
        ingest_weather,
        feed_rejects,
        assign_record_ids,
        dedup_records,
        upsert_records,
        upsert_store_profiles,
        decode_wire_messages,
        ingest_wire_records,
        import_topic_schemas,
        evolve_topic_schema,
        calendar_features,
        day_flags,
        row_lag_features,
        calendar_lag_features,
        rolling_medians,
        rolling_percentiles,
        approx_rolling_median,
        competition_features,
        record_store_join,
        promotion_cycles,
        refresh_late_features,
        shop_averages,
        store_sales_ratios,
        shop_averages_to_date,
        build_wide_feature_table,
        build_rolling_feature_table,
        relative_weather,
        relative_weather_row_weighted,
        weather_state_days,
        holiday_week_counts,
        rolling_means,
        trend_slopes,
        rolling_customer_deviations,
        rolling_harmonic_means,
        trend_least_squares,
        feature_store_cycle,
        materialize_latest,
        record_features_as_of,
        store_features_as_of,
        feature_service_as_of,
        scoring_features_now,
        on_demand_features,
        rolling_mean_as_known,
        feature_freshness,
        retrieve_training_data,
        typed_feature_view,
        entities_before_cutoff,
        stream_refresh_features,
        stream_push_signals,
        stream_join_weather,
        stream_profile_as_of,
        stream_dedup_records,
        stream_enrich_records,
        stream_score_records,
        stream_drain_progress,
        stream_daily_arrivals,
        stream_shop_averages,
        baseline_rmspe,
        baseline_errors_by_store,
        train_test_split,
        forecast_holdout_weeks,
        train_linear_model,
        standardize_features,
        linear_descent_trace,
        linear_least_squares,
        batch_score_requests,
        search_hyperparameters,
        retrain_best_model,
        train_boosted_trees,
        boosting_round_errors,
        train_boosted_all_features,
        join_coverage,
        store_date_gaps,
        training_null_losses,
        approx_reporting_stores,
        approx_store_sales_quantiles,
        approx_feature_quantiles,
        approx_arrival_delay,
        feature_drift,
    )
}
