"""DuckDB reference queries that produce the expected results for feature store job tests."""

from tillcast.features.sql import (
    CALENDAR_FEATURES,
    CURRENT_PROFILES,
    SHOP_AVERAGES,
    WIDE_FEATURE_TABLE,
)

TRAINING_DATA = f"""
    SELECT id, event_timestamp, day::BIGINT AS day, c.dayofweek::BIGINT AS dayofweek,
           dayofyear::BIGINT AS dayofyear, week::BIGINT AS week, sales::FLOAT AS sales
    FROM store_days JOIN ({CALENDAR_FEATURES}) c USING (id)
"""

TYPED_FEATURE_VIEW = f"""
    SELECT id, event_timestamp, storetype, assortment, COLUMNS('^shop')::FLOAT,
           COLUMNS('^(day|dayofweek|dayofyear|month|week|year)$')::BIGINT,
           dayavg_openyesterday::FLOAT AS dayavg_openyesterday, promo2::VARCHAR AS promo2,
           COLUMNS('promo2since|promocycle')::BIGINT, promo::VARCHAR AS promo, promointerval,
           competitiondistance::FLOAT AS competitiondistance,
           COLUMNS('competitionopensince|daysincompetition')::BIGINT,
           rnd_competitiondistance::FLOAT AS rnd_competitiondistance,
           schoolholiday::VARCHAR AS schoolholiday, stateholiday,
           COLUMNS('^holidays_|^prev|_yoy|^linmod|weather')::FLOAT,
           closurefeat::BIGINT AS closurefeat, sales::FLOAT AS sales
    FROM ({WIDE_FEATURE_TABLE})
"""

ENTITIES_BEFORE_CUTOFF = """
    SELECT DISTINCT id, event_timestamp FROM (FROM store_days UNION ALL FROM archived_days)
    WHERE event_timestamp < TIMESTAMP '2024-12-01'
"""

RECORD_FEATURES_AS_OF = f"""
    SELECT request_id, q.id, q.event_timestamp, r.id IS NOT NULL AS found, sales::FLOAT AS sales,
           storetype, assortment, shopavg_open::FLOAT AS shopavg_open,
           shopavg_salespercustomer::FLOAT AS shopavg_salespercustomer
    FROM feature_requests q
    LEFT JOIN store_days r ON r.id = q.id
     AND r.event_timestamp BETWEEN q.event_timestamp - INTERVAL 7000 DAYS AND q.event_timestamp
    LEFT JOIN ({SHOP_AVERAGES}) a ON a.id = r.id
    LEFT JOIN {CURRENT_PROFILES} p ON p.store = r.store
"""


def _build_as_of_query(table: str, as_of: str, ttl: str, tie_breakers: str) -> str:
    """Build a subquery for each request's latest store record as of a timestamp, within the TTL."""
    return f"""(
        SELECT request_id, v.*
        FROM (SELECT request_id, store, {as_of} AS asked_at FROM feature_requests q) q
        ASOF JOIN (
            FROM {table} v
            QUALIFY row_number() OVER (PARTITION BY store, event_timestamp ORDER BY {tie_breakers}) = 1
        ) v ON v.store = q.store AND v.event_timestamp <= asked_at
        WHERE v.event_timestamp >= asked_at - INTERVAL {ttl}
    )"""


_RUN_TIME = "TIMESTAMP '2024-12-15 12:00:00'"
_REPORT_AT_EVENT_TIME = _build_as_of_query(
    "store_days", "q.event_timestamp", "7000 DAYS", "v.id DESC"
)
_REPORT_AT_RUN_TIME = _build_as_of_query(
    "store_days", _RUN_TIME, "7000 DAYS", "v.id DESC"
)
_SIGNAL_AT_EVENT_TIME = _build_as_of_query(
    "store_signals", "q.event_timestamp", "24 HOURS", "created DESC, push_id DESC"
)

STORE_FEATURES_AS_OF = f"""
    SELECT request_id, q.store, q.event_timestamp, r.id AS record_id,
           r.event_timestamp AS feature_timestamp, date, sales, customers, promo
    FROM feature_requests q LEFT JOIN {_REPORT_AT_EVENT_TIME} r USING (request_id)
"""

FEATURE_SERVICE_AS_OF = f"""
    SELECT request_id, r.event_timestamp AS daily__event_timestamp, sales AS daily__sales,
           customers AS daily__customers, s.event_timestamp AS signals__event_timestamp,
           conv_rate AS signals__conv_rate, avg_daily_trips AS signals__avg_daily_trips
    FROM feature_requests
    LEFT JOIN {_REPORT_AT_EVENT_TIME} r USING (request_id) LEFT JOIN {_SIGNAL_AT_EVENT_TIME} s USING (request_id)
"""

SCORING_FEATURES_NOW = f"""
    SELECT request_id, q.store, r.event_timestamp AS feature_timestamp, date, sales, customers,
           (epoch_us({_RUN_TIME}) - epoch_us(r.event_timestamp)) // 1000000 AS age_seconds
    FROM feature_requests q LEFT JOIN {_REPORT_AT_RUN_TIME} r USING (request_id)
"""

ON_DEMAND_FEATURES = f"""
    SELECT request_id, val_to_add, val_to_add_2, conv_rate, acc_rate, avg_daily_trips,
           conv_rate + val_to_add AS conv_rate_plus_val1,
           conv_rate + val_to_add_2 AS conv_rate_plus_val2
    FROM feature_requests LEFT JOIN {_SIGNAL_AT_EVENT_TIME} USING (request_id)
"""

ROLLING_MEAN_AS_KNOWN = """
    SELECT request_id,
           count(sales) FILTER (r.event_timestamp <= q.event_timestamp) AS known_rows,
           avg(sales) FILTER (r.event_timestamp <= q.event_timestamp) AS known_mean,
           count(sales) AS final_rows, avg(sales) AS final_mean
    FROM feature_requests q
    LEFT JOIN store_days r
      ON r.store = q.store
     AND r.date BETWEEN q.event_timestamp::DATE - 30 AND q.event_timestamp::DATE - 1
    GROUP BY request_id
"""

FEATURE_FRESHNESS = """
    SELECT asked::DATE AS request_day, count(*) AS requests,
           count(*) FILTER (age <= 86400) AS fresh, count(*) FILTER (age > 86400) AS expired,
           count(*) FILTER (age IS NULL) AS missing,
           avg(age) FILTER (age <= 86400) AS mean_age_seconds,
           max(age) FILTER (age <= 86400) AS max_age_seconds
    FROM (
        SELECT q.event_timestamp AS asked,
               min(epoch_us(q.event_timestamp) - epoch_us(s.event_timestamp)) / 1e6 AS age
        FROM feature_requests q
        LEFT JOIN store_signals s ON s.store = q.store AND s.event_timestamp <= q.event_timestamp
        WHERE q.event_timestamp IS NOT NULL GROUP BY request_id, q.event_timestamp
    ) GROUP BY 1
"""

MATERIALIZED_LATEST = """
    SELECT store, id, event_timestamp, date, sales, customers,
           CASE WHEN event_timestamp <= TIMESTAMP '2024-01-01' THEN 1
                WHEN event_timestamp <= TIMESTAMP '2024-07-01' THEN 2 ELSE 3 END AS run
    FROM store_days WHERE event_timestamp <= TIMESTAMP '2024-12-15'
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY event_timestamp DESC, id DESC) = 1
"""

LATEST_SIGNAL_FILTER = """
    QUALIFY row_number()
        OVER (PARTITION BY store ORDER BY event_timestamp DESC, created DESC, push_id DESC) = 1
"""

LOOKUPS_AROUND_PUSH = f"""
    SELECT request_id, store, old.acc_rate AS acc_rate_before,
           old.conv_rate + val_to_add AS conv_rate_plus_val1_before,
           old.conv_rate + val_to_add_2 AS conv_rate_plus_val2_before,
           new.acc_rate AS acc_rate_after,
           new.conv_rate + val_to_add AS conv_rate_plus_val1_after,
           new.conv_rate + val_to_add_2 AS conv_rate_plus_val2_after
    FROM feature_requests
    LEFT JOIN (FROM store_signals WHERE created < TIMESTAMP '2024-12-15' {LATEST_SIGNAL_FILTER}) old
        USING (store)
    LEFT JOIN (FROM store_signals {LATEST_SIGNAL_FILTER}) new USING (store)
"""
