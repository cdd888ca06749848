"""DuckDB reference queries used by the tests to verify the exact monitoring jobs."""

from tillcast.features.sql import CURRENT_PROFILES, RELATIVE_WEATHER

JOIN_COVERAGE = f"""
    WITH joined AS (
        SELECT id, r.date, count(*) AS joined_rows, count(DISTINCT p.load_id) AS profiles,
               count(w.state) FILTER (p.load_id = newest.load_id) AS readings
        FROM store_days r
        LEFT JOIN store_profiles p ON p.store = r.store
        LEFT JOIN {CURRENT_PROFILES} newest ON newest.store = r.store
        LEFT JOIN weather_days w ON w.state = p.storestate AND w.date = r.date
        GROUP BY id, r.date
    )
    SELECT coalesce(strftime(date, '%Y-%m'), 'none') AS month, count(*) AS reports,
           count(*) FILTER (profiles = 0) AS no_profile,
           count(*) FILTER (profiles > 1) AS many_profiles,
           count(*) FILTER (readings = 0) AS no_weather,
           count(*) FILTER (readings > 1) AS many_weather,
           sum(joined_rows)::BIGINT AS joined_rows
    FROM joined GROUP BY 1
"""

STORE_DATE_GAPS = """
    SELECT store, date + 1 AS gap_start, later - 1 AS gap_end,
           (later - date - 1)::INT AS missing_days
    FROM (
        SELECT store, date, lead(date) OVER (PARTITION BY store ORDER BY date) AS later
        FROM store_days WHERE date IS NOT NULL
    ) WHERE later - date > 1
"""

TRAINING_NULL_LOSSES = f"""
    WITH missing AS (
        SELECT id, COLUMNS(* EXCLUDE (id)) IS NULL FROM (
            SELECT id, r.date, sales, schoolholiday, stateholiday, assortment, promo2sinceyear,
                   promointerval, competitiondistance, competitionopensinceyear,
                   weather_maxtemp, weather_precip
            FROM store_days r JOIN ({RELATIVE_WEATHER}) USING (id)
            LEFT JOIN {CURRENT_PROFILES} p ON p.store = r.store
        )
    ), cells AS (
        SELECT *, count(*) FILTER (is_null) OVER (PARTITION BY id) AS nulls
        FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE is_null)
    )
    SELECT feature, count(*) FILTER (is_null) AS null_rows,
           count(*) FILTER (is_null AND nulls = 1) AS only_null_rows,
           count(*) FILTER (nulls = 0) AS complete_rows, count(id) AS total_rows
    FROM cells RIGHT JOIN (
        SELECT column_name AS feature FROM (DESCRIBE FROM missing) WHERE column_name != 'id'
    ) USING (feature)
    GROUP BY feature
"""

REPORTING_STORES = f"""
    SELECT CASE grouping(s, m) WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' ELSE 'total' END
               AS level,
           coalesce(s, 'all') AS state, coalesce(m, 'all') AS month, count(*) AS reports,
           count(DISTINCT store) AS stores, count(DISTINCT (store, date)) AS store_dates
    FROM (
        SELECT store, date, coalesce(storestate, 'unknown') AS s, strftime(date, '%Y-%m') AS m
        FROM store_days LEFT JOIN {CURRENT_PROFILES} USING (store) WHERE date IS NOT NULL
    ) GROUP BY ROLLUP (s, m) HAVING count(*) > 0
"""

YEARLY_FEATURE_DRIFT = """
    WITH figures AS (
        SELECT date_trunc('month', date) AS month,
               unnest(['sales', 'customers', 'sales_per_customer', 'promo', 'open']) AS feature,
               unnest([sales, customers, trunc(sales / nullif(customers, 0)),
                       (promo IS TRUE)::INT, (open IS TRUE)::INT]) AS value
        FROM store_days WHERE date IS NOT NULL
    ), counts AS (
        SELECT feature, month, count(*) AS n,
               coalesce(sign(value) * floor(log2(2 * abs(value) + 1)), 99) AS bin
        FROM figures GROUP BY ALL
    ), earlier AS (
        SELECT feature, month + INTERVAL 1 YEAR AS month, bin, n AS m FROM counts
    ), shares AS (
        SELECT *, (coalesce(n, 0) + 0.5) / sum(coalesce(n, 0) + 0.5) OVER bins AS p,
                  (coalesce(m, 0) + 0.5) / sum(coalesce(m, 0) + 0.5) OVER bins AS q
        FROM counts FULL JOIN earlier USING (feature, month, bin)
        WINDOW bins AS (PARTITION BY feature, month)
    )
    SELECT feature, strftime(month, '%Y-%m') AS month, sum(n)::BIGINT AS reports,
           sum(m)::BIGINT AS earlier_reports, sum((p - q) * ln(p / q)) AS stability_index
    FROM shares GROUP BY ALL HAVING reports > 0 AND earlier_reports > 0
"""
