"""DuckDB reference queries that tests compare with the final output of the streaming jobs."""

from tillcast.features.sql import (
    COMPETITION_START,
    CURRENT_PROFILES,
    HOLIDAY_WEEK_COUNTS,
    ROLLING_MEANS,
    ROW_LAG_FEATURES,
    SHOP_AVERAGES,
)
from tillcast.featurestore.sql import LATEST_SIGNAL_FILTER
from tillcast.ingest.sql import PROFILE_MESSAGES, REPORT_MESSAGES, WEATHER_MESSAGES

_ALL_MESSAGES = """(
    SELECT 'Record' AS topic, message_id, topic_partition, sent_at, error FROM record_feed
    UNION ALL SELECT 'Store', message_id, topic_partition, sent_at, error FROM store_feed
    UNION ALL SELECT 'Weather', message_id, topic_partition, sent_at, error FROM weather_feed
)"""

DRAIN_PROGRESS = f"""
    SELECT topic, topic_partition, count(*) - count(error) AS delivered, count(error) AS skipped,
           min(message_id) AS first_message_id, max(message_id) AS last_message_id,
           max(sent_at) AS last_sent_at
    FROM {_ALL_MESSAGES} GROUP BY ALL
"""

DAILY_ARRIVALS = f"""
    SELECT topic, sent_at::DATE AS sent_day, count(*) AS messages, count(error) AS errored
    FROM {_ALL_MESSAGES} GROUP BY ALL
"""

RUNNING_SHOP_AVERAGES = f"""
    SELECT store, count(*) AS reports, max(date) AS last_date,
           avg((open IS TRUE)::INT) AS shopavg_open,
           avg(sales / nullif(customers, 0)) AS shopavg_salespercustomer,
           avg(sales) FILTER (promo) AS shopsales_promo,
           avg(sales) FILTER (isodow(date) = 6) AS shopsales_saturday
    FROM {REPORT_MESSAGES} GROUP BY store
"""

FIRST_REPORTS = f"""
    SELECT * EXCLUDE (sent_at) FROM {REPORT_MESSAGES}
    QUALIFY date IS NULL OR message_id = min(message_id) OVER (PARTITION BY store, date)
"""

ENRICHED_REPORTS = f"""
    SELECT message_id, store, date, sales, storetype, assortment, storestate,
           (dayofweek(date) + 1)::INT AS dayofweek, weekofyear(date)::INT AS week,
           (date - {COMPETITION_START})::INT AS daysincompetition,
           sales / nullif(customers, 0) AS sales_per_customer,
           coalesce(schoolholiday OR stateholiday = 't', false)::INT AS holiday_flag
    FROM {REPORT_MESSAGES} LEFT JOIN {CURRENT_PROFILES} USING (store)
"""

REPORTS_WITH_WEATHER = f"""
    SELECT r.message_id, r.store, r.date, sales, storestate, count(w.message_id) AS readings,
           avg(maxtemperaturec) AS mean_maxtemp, avg(precipitationmm) AS mean_precip
    FROM {REPORT_MESSAGES} r
    LEFT JOIN {CURRENT_PROFILES} p ON p.store = r.store
    LEFT JOIN {WEATHER_MESSAGES} w ON w.state = p.storestate AND w.date = r.date
    GROUP BY ALL
"""

REPORTS_WITH_PROFILE_IN_FORCE = f"""
    SELECT r.message_id, r.store, r.sent_at, p.message_id AS profile_message_id,
           storetype, assortment, competitiondistance, promo2
    FROM {REPORT_MESSAGES} r
    LEFT JOIN {PROFILE_MESSAGES} p ON p.store = r.store AND p.sent_at <= r.sent_at
    QUALIFY row_number()
        OVER (PARTITION BY r.message_id ORDER BY p.sent_at DESC, p.message_id DESC) = 1
"""

REFRESHED_FEATURES = f"""
    SELECT id, r.store, r.date, shopavg_open, prevhalfyear, holidays_nextweek, dayavg_openyesterday
    FROM store_days r
    JOIN ({SHOP_AVERAGES}) USING (id) JOIN ({ROLLING_MEANS}) USING (id)
    JOIN ({HOLIDAY_WEEK_COUNTS}) USING (id) JOIN ({ROW_LAG_FEATURES}) USING (id)
"""

LATEST_SIGNALS = f"""
    SELECT store, * EXCLUDE (store),
           count(DISTINCT push_id) OVER (PARTITION BY store) AS history_rows
    FROM store_signals {LATEST_SIGNAL_FILTER}
"""
