"""DuckDB reference queries that give the expected output for the end-to-end pipeline tests."""

import re

from tillcast.features.sql import CURRENT_PROFILES, WIDE_FEATURE_TABLE
from tillcast.ingest.sql import (
    LOADED_RECORD_FILES,
    MERGED_WEATHER_FILES,
    PROFILE_MESSAGES,
    REPORT_MESSAGES,
    WEATHER_MESSAGES,
    build_typed_rows_query,
)
from tillcast.schemas import WEATHER_FIELDS

SCHEDULED_RUN_OUTCOME = f"""
    WITH reports AS (
        SELECT id, store, date, sales, open FROM store_days
        UNION ALL SELECT NULL, store, date, sales, open FROM {REPORT_MESSAGES}
    ), profiles AS (
        FROM (
            SELECT 0 AS era, load_id, store, storetype, storestate FROM store_profiles
            UNION ALL SELECT 1, message_id, store, storetype, storestate FROM {PROFILE_MESSAGES}
        ) QUALIFY row_number() OVER (PARTITION BY store ORDER BY era DESC, load_id DESC) = 1
    ), measured AS (
        SELECT state, date FROM weather_days WHERE maxtemperaturec IS NOT NULL
        UNION SELECT state, date FROM {WEATHER_MESSAGES} WHERE maxtemperaturec IS NOT NULL
    ), archive AS (
        SELECT store FROM archived_days
        UNION ALL SELECT store FROM reports ANTI JOIN archived_days USING (id)
    ), featured AS (
        SELECT *, avg(sales) FILTER (date IS NOT NULL) OVER (
                   PARTITION BY store ORDER BY date
                   RANGE BETWEEN INTERVAL 180 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
               ) AS prevhalfyear
        FROM reports
    )
    SELECT r.store, count(*) AS feature_rows, count(*) - count(id) AS new_rows,
           (SELECT count(*) FROM archive WHERE archive.store = r.store) AS archived_rows,
           storetype, avg((open IS TRUE)::INT) AS shopavg_open, count(w.state) AS weather_rows,
           avg(prevhalfyear) AS mean_prevhalfyear
    FROM featured r
    LEFT JOIN profiles p ON p.store = r.store
    LEFT JOIN measured w ON w.state = p.storestate AND w.date = r.date
    GROUP BY r.store, storetype
"""

DATABASE_REPORT_FEATURES = f"""
    SELECT r.*, storetype, promointerval, sales / nullif(customers, 0) AS sales_per_customer
    FROM store_days r LEFT JOIN {CURRENT_PROFILES} p ON p.store = r.store
"""

_EXTENDED_FEATURES = re.sub(
    "store_days|store_profiles|weather_days", r"all_\g<0>", WIDE_FEATURE_TABLE
)

FEATURES_AFTER_INGEST = f"""
    WITH all_store_days AS (
        FROM store_days UNION ALL BY NAME
        SELECT * EXCLUDE (message_id, sent_at), row_number() OVER (ORDER BY message_id) + (
            SELECT coalesce(max(id), 0) FROM (FROM store_days UNION ALL FROM archived_days)
        ) AS id FROM {REPORT_MESSAGES}
    ), all_store_profiles AS (
        FROM store_profiles UNION ALL BY NAME
        SELECT * EXCLUDE (message_id, sent_at), row_number() OVER (ORDER BY message_id) + (
            SELECT coalesce(max(load_id), 0) FROM store_profiles
        ) AS load_id FROM {PROFILE_MESSAGES}
    ), all_weather_days AS (
        FROM weather_days UNION ALL BY NAME FROM {WEATHER_MESSAGES}
    ), archive AS (
        FROM archived_days UNION ALL BY NAME FROM all_store_days ANTI JOIN archived_days USING (id)
    )
    SELECT f.* EXCLUDE (event_timestamp), f.id NOT IN (SELECT id FROM store_days) AS is_new,
           a.sales AS archived_sales,
           (SELECT count(*) FROM archive WHERE archive.store = f.store) AS archived_rows
    FROM ({_EXTENDED_FEATURES}) f LEFT JOIN archive a ON a.id = f.id
"""

EXAMPLES_WITH_EXPORTS = f"""
    WITH all_store_days AS MATERIALIZED (
        FROM store_days UNION ALL BY NAME
        SELECT *, row_number() OVER () + (SELECT max(id) FROM store_days) AS id
        FROM ({LOADED_RECORD_FILES})
    ), all_store_profiles AS (FROM store_profiles), all_weather_days AS (FROM weather_days)
    SELECT store, date, sales, storetype, prevhalfyear, weather_maxtemp,
           id NOT IN (SELECT id FROM store_days) AS from_export
    FROM ({_EXTENDED_FEATURES}) WHERE date IS NOT NULL AND sales IS NOT NULL
"""

DELIVERED_WEATHER_FILES = "SELECT * FROM " + build_typed_rows_query(
    f"({MERGED_WEATHER_FILES})", WEATHER_FIELDS
)
