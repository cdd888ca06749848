"""DuckDB reference queries that tests use to verify the output of the feature jobs.

The queries use straightforward row-level window functions and share no code with the jobs.
"""

CURRENT_PROFILES = """(
    SELECT * FROM store_profiles WHERE store IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY load_id DESC) = 1
)"""

_DATED_REPORTS = """(
    SELECT *, date - DATE '1970-01-01' AS day_number,
           coalesce(schoolholiday OR stateholiday = 't', false)::INT AS holiday
    FROM store_days WHERE date IS NOT NULL
)"""
_HORIZONS = (30, 90, 180, 365, 730)
_WINDOWS = "WINDOW by_row AS (PARTITION BY store ORDER BY date, id), " + ", ".join(
    f"{name} AS (PARTITION BY store ORDER BY day_number RANGE BETWEEN {frame})"
    for name, frame in {
        **{
            f"last{days}": f"{days} PRECEDING AND 1 PRECEDING"
            for days in (7, *_HORIZONS)
        },
        **{
            f"ago{days}": f"{days} PRECEDING AND {days} PRECEDING"
            for days in (1, 30, 365)
        },
        "this7": "CURRENT ROW AND 6 FOLLOWING",
        "next7": "1 FOLLOWING AND 7 FOLLOWING",
        "earlier": "UNBOUNDED PRECEDING AND 1 PRECEDING",
    }.items()
)


def _build_report_window_query(columns: str, source: str = _DATED_REPORTS) -> str:
    """Build a query that computes window columns per report, with nulls for undated reports."""
    return f"""
        SELECT r.id, r.store, r.date, f.* EXCLUDE (id)
        FROM store_days r LEFT JOIN (SELECT id, {columns} FROM {source} {_WINDOWS}) f USING (id)
    """


CALENDAR_FEATURES = """
    SELECT id, store, date, day(date)::INT AS day, (dayofweek(date) + 1)::INT AS dayofweek,
           dayofyear(date)::INT AS dayofyear, month(date)::INT AS month,
           weekofyear(date)::INT AS week, year(date)::INT AS year,
           (date - DATE '1970-01-01')::INT AS date_num,
           (date_num % 14 + 14) % 14 AS daysinpromocycle,
           (date_num % 90 + 90) % 90 AS secondary_promo_cycle_day
    FROM store_days
"""

DAY_FLAGS = """
    SELECT id, (open IS TRUE)::INT AS open_flag, (promo IS TRUE)::INT AS promo_flag,
           (schoolholiday IS TRUE)::INT AS schoolholiday_flag,
           (stateholiday IS NOT DISTINCT FROM 't')::INT AS stateholiday_flag,
           greatest(schoolholiday_flag, stateholiday_flag) AS holiday_flag,
           (coalesce(stateholiday, '') NOT IN ('', '0'))::INT AS holiday_code_flag,
           1 - open_flag AS closurefeat, sales / nullif(customers, 0) AS sales_per_customer
    FROM store_days
"""

COMPETITION_START = """
    CASE WHEN competitionopensincemonth BETWEEN 1 AND 12
          AND competitionopensinceyear BETWEEN 1000 AND 9999
         THEN make_date(competitionopensinceyear, competitionopensincemonth, 1) END
"""

COMPETITION_FEATURES = f"""
    SELECT id, store, date, {COMPETITION_START} AS competition_start,
           (date - competition_start)::INT AS daysincompetition,
           daysincompetition AS daysincompetition_unrounded, competitiondistance,
           CASE WHEN competitiondistance > 0 THEN round(ln(competitiondistance)) END
               AS rnd_competitiondistance
    FROM store_days LEFT JOIN {CURRENT_PROFILES} USING (store)
"""

RECORD_STORE_JOIN = """
    SELECT id, r.store, date, sales, customers, p.* EXCLUDE (store)
    FROM store_days r LEFT JOIN store_profiles p ON r.store = p.store
"""

SHOP_AVERAGES = """
    SELECT id, store,
           avg((open IS TRUE)::INT) OVER shop AS shopavg_open,
           avg(sales / nullif(customers, 0)) OVER shop AS shopavg_salespercustomer,
           avg((schoolholiday IS TRUE)::INT) OVER shop AS shopavg_schoolholiday,
           avg(sales) FILTER (schoolholiday OR stateholiday = 't') OVER shop AS shopsales_holiday,
           avg(sales) FILTER (promo) OVER shop AS shopsales_promo,
           avg(sales) FILTER (isodow(date) = 6) OVER shop AS shopsales_saturday
    FROM store_days WINDOW shop AS (PARTITION BY store)
"""

STORE_SALES_RATIOS = """
    SELECT store, count(*) AS reports, avg(sales) AS avg_sales_overall,
           avg(sales) FILTER (promo) AS avg_sales_promo,
           avg(sales) FILTER (isodow(date) = 6) AS avg_sales_saturday,
           avg_sales_promo / nullif(avg_sales_overall, 0) AS promo_sales_ratio,
           avg_sales_saturday / nullif(avg_sales_overall, 0) AS saturday_sales_ratio,
           count(*) FILTER (open) / count(*) AS prop_open
    FROM store_days GROUP BY store
"""

SHOP_AVERAGES_TO_DATE = _build_report_window_query("""
    avg((open IS TRUE)::INT) OVER earlier AS past_open,
    avg(sales / nullif(customers, 0)) OVER earlier AS past_salespercustomer,
    avg((schoolholiday IS TRUE)::INT) OVER earlier AS past_schoolholiday,
    avg(sales) FILTER (holiday = 1) OVER earlier AS past_sales_holiday,
    avg(sales) FILTER (promo) OVER earlier AS past_sales_promo,
    avg(sales) FILTER (isodow(date) = 6) OVER earlier AS past_sales_saturday
""")

ROW_LAG_FEATURES = _build_report_window_query(
    """
    lag((open IS TRUE)::INT) OVER by_row AS dayavg_openyesterday,
    (lag(sales::DOUBLE, 30) OVER by_row - lag(sales, 365) OVER by_row)
        / nullif(lag(sales, 365) OVER by_row, 0) AS lastmonth_yoy,
    yearly - lag(yearly, 365) OVER by_row AS yoy_trend
    """,
    f"(SELECT *, avg(sales) OVER last365 AS yearly FROM {_DATED_REPORTS} {_WINDOWS})",
)

CALENDAR_LAG_FEATURES = _build_report_window_query("""
    max((open IS TRUE)::INT) OVER ago1 AS open_day_before,
    avg(sales) OVER ago30 AS sales_30_days_ago,
    avg(sales) OVER ago365 AS sales_365_days_ago,
    (sales_30_days_ago - sales_365_days_ago) / nullif(sales_365_days_ago, 0) AS calendar_yoy
""")

HOLIDAY_WEEK_COUNTS = _build_report_window_query("""
    (sum(holiday) OVER last7)::BIGINT AS holidays_lastweek,
    (sum(holiday) OVER this7)::BIGINT AS holidays_thisweek,
    (sum(holiday) OVER next7)::BIGINT AS holidays_nextweek
""")

ROLLING_MEANS = _build_report_window_query("""
    avg(sales) OVER last90 AS prevquarter_med,
    avg(sales) OVER last180 AS prevhalfyear,
    avg(sales) OVER last365 AS prevyear_med,
    avg(customers) OVER last90 AS prev90_customers_cust,
    avg(sales) FILTER (promo) OVER last90 AS prevquarter_dps_med,
    avg(customers) FILTER (promo) OVER last90 AS prevquarter_cust_dps_med,
    avg(customers) FILTER (promo) OVER last365 AS prevyear_cust_dps_med
""")

TREND_SLOPES = _build_report_window_query(
    """
    avg(dx90 * dy90) OVER last90 / avg(dx90 * dx90) OVER last90 AS linmod_quarterly,
    avg(dx365 * dy365) OVER last365 / avg(dx365 * dx365) OVER last365 AS linmod_yearly
    """,
    f"""(
        SELECT *, day_number - avg(day_number) OVER last90 AS dx90,
               sales - avg(sales) OVER last90 AS dy90,
               day_number - avg(day_number) OVER last365 AS dx365,
               sales - avg(sales) OVER last365 AS dy365
        FROM {_DATED_REPORTS} {_WINDOWS}
    )""",
)

TREND_LEAST_SQUARES = _build_report_window_query(
    ", ".join(
        f"""CASE WHEN min(day_number) FILTER (sales IS NOT NULL) OVER last{days}
                    < max(day_number) FILTER (sales IS NOT NULL) OVER last{days}
                 THEN regr_slope(sales, day_number) OVER last{days} END AS ols_slope_{days}"""
        for days in (90, 365)
    )
)

ROLLING_CUSTOMER_DEVIATIONS = _build_report_window_query(
    ", ".join(
        f"stddev_samp(customers) OVER last{days} AS rolling_std_customers_{days}"
        for days in _HORIZONS
    )
)

ROLLING_HARMONIC_MEANS = _build_report_window_query("""
    1 / avg(1 / sales) FILTER (sales > 0) OVER last90 AS hmean_sales_90,
    1 / avg(1 / sales) FILTER (sales > 0) OVER last180 AS hmean_sales_180,
    1 / avg(1 / sales) FILTER (sales > 0) OVER last365 AS hmean_sales_365,
    1 / avg(1 / sales) FILTER (sales > 0 AND promo) OVER last90 AS hmean_promo_sales_90
""")

ROLLING_MEDIANS = _build_report_window_query("""
    median(sales::DOUBLE) OVER last90 AS median_sales_90,
    median(sales::DOUBLE) OVER last365 AS median_sales_365,
    median(sales::DOUBLE) FILTER (promo) OVER last90 AS median_promo_sales_90,
    median(customers::DOUBLE) FILTER (promo) OVER last90 AS median_promo_customers_90,
    median(customers::DOUBLE) FILTER (promo) OVER last365 AS median_promo_customers_365
""")

ROLLING_PERCENTILES = f"""
    SELECT DISTINCT store, date, count(sales) OVER last90 AS n_values,
           quantile_cont(sales::DOUBLE, 0.10) OVER last90 AS p10,
           quantile_cont(sales::DOUBLE, 0.25) OVER last90 AS p25,
           quantile_cont(sales::DOUBLE, 0.75) OVER last90 AS p75,
           quantile_cont(sales::DOUBLE, 0.90) OVER last90 AS p90
    FROM {_DATED_REPORTS} {_WINDOWS}
"""

_STATE_WEEK_WINDOW = """
    WINDOW week AS (
        PARTITION BY state ORDER BY date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
"""

WEATHER_STATE_DAYS = f"""
    SELECT *, avg(maxtemperaturec) OVER week AS avg_maxtemp_7,
           avg(precipitationmm) OVER week AS avg_precip_7
    FROM (
        SELECT state, date, count(*) AS readings, count(DISTINCT w) AS distinct_readings,
               avg(maxtemperaturec) AS maxtemperaturec, avg(meantemperaturec) AS meantemperaturec,
               avg(mintemperaturec) AS mintemperaturec, avg(meanhumidity) AS meanhumidity,
               avg(precipitationmm) AS precipitationmm
        FROM weather_days w WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY state, date
    ) {_STATE_WEEK_WINDOW}
"""

RELATIVE_WEATHER = f"""
    SELECT id, r.store, r.date,
           maxtemperaturec AS weather_maxtemp, precipitationmm AS weather_precip,
           CASE WHEN abs(avg_maxtemp_7) > 1e-9 THEN maxtemperaturec / avg_maxtemp_7 END
               AS relativeweather_maxtemp,
           CASE WHEN abs(avg_precip_7) > 1e-9 THEN precipitationmm / avg_precip_7 END
               AS relativeweather_precip
    FROM store_days r
    LEFT JOIN {CURRENT_PROFILES} p ON p.store = r.store
    LEFT JOIN ({WEATHER_STATE_DAYS}) w ON w.state = p.storestate AND w.date = r.date
"""

RELATIVE_WEATHER_ROW_WEIGHTED = f"""
    SELECT *,
           CASE WHEN abs(avg(maxtemperaturec) OVER week) > 1e-9
                THEN maxtemperaturec / avg(maxtemperaturec) OVER week
           END AS weighted_relative_maxtemp,
           CASE WHEN abs(avg(precipitationmm) OVER week) > 1e-9
                THEN precipitationmm / avg(precipitationmm) OVER week
           END AS weighted_relative_precip
    FROM (
        SELECT id, r.date, load_id, state, maxtemperaturec, precipitationmm
        FROM store_days r
        LEFT JOIN store_profiles p ON p.store = r.store
        LEFT JOIN weather_days w ON w.state = p.storestate AND w.date = r.date
    ) {_STATE_WEEK_WINDOW}
"""

WIDE_FEATURE_TABLE = f"""
    SELECT id, r.store, customers, storetype, assortment,
           shopavg_open, shopavg_salespercustomer, shopavg_schoolholiday,
           shopsales_holiday, shopsales_promo, shopsales_saturday,
           r.date, day, c.dayofweek, dayofyear, month, week, year, dayavg_openyesterday,
           promo2, promo2sinceweek, promo2sinceyear, daysinpromocycle,
           promo_flag AS primpromocycle, promo, promointerval,
           p.competitiondistance, competitionopensincemonth, competitionopensinceyear,
           daysincompetition, daysincompetition_unrounded, rnd_competitiondistance,
           schoolholiday, stateholiday, holidays_lastweek, holidays_nextweek, holidays_thisweek,
           prevquarter_dps_med, prevhalfyear, prevyear_med,
           prevquarter_cust_dps_med, prevyear_cust_dps_med,
           lastmonth_yoy, linmod_quarterly, linmod_yearly,
           weather_maxtemp, weather_precip, relativeweather_maxtemp, relativeweather_precip,
           closurefeat, event_timestamp, sales
    FROM store_days r
    JOIN ({CALENDAR_FEATURES}) c USING (id)
    JOIN ({DAY_FLAGS}) USING (id)
    JOIN ({COMPETITION_FEATURES}) USING (id)
    JOIN ({SHOP_AVERAGES}) USING (id)
    JOIN ({ROW_LAG_FEATURES}) USING (id)
    JOIN ({HOLIDAY_WEEK_COUNTS}) USING (id)
    JOIN ({ROLLING_MEANS}) USING (id)
    JOIN ({TREND_SLOPES}) USING (id)
    JOIN ({RELATIVE_WEATHER}) USING (id)
    LEFT JOIN {CURRENT_PROFILES} p ON p.store = r.store
"""

_ROLLING_STATISTICS = _build_report_window_query(
    ", ".join(
        [
            f"avg(sales) OVER last{days} AS rolling_avg_sales_{days}, "
            f"stddev_samp(sales) OVER last{days} AS rolling_std_sales_{days}"
            for days in _HORIZONS
        ]
        + [
            f"avg(customers) OVER last{days} AS rolling_avg_customers_{days}"
            for days in _HORIZONS
        ]
    )
)

ROLLING_FEATURE_TABLE = f"""
    SELECT id, r.store, r.date, sales, customers, s.* EXCLUDE (id, store, date),
           c.dayofweek AS day_of_week, week AS week_of_year, month, year,
           daysincompetition AS days_since_competition, daysinpromocycle AS promo_cycle_day,
           secondary_promo_cycle_day, holidays_thisweek AS holidays_current_week,
           holidays_lastweek AS holidays_last_week, holidays_nextweek AS holidays_next_week,
           linmod_quarterly AS trend_slope_90, yoy_trend, sales_per_customer,
           promo_sales_ratio, saturday_sales_ratio, prop_open,
           storetype, assortment, p.competitiondistance, promo2, promointerval
    FROM store_days r
    JOIN ({_ROLLING_STATISTICS}) s USING (id)
    JOIN ({CALENDAR_FEATURES}) c USING (id)
    JOIN ({DAY_FLAGS}) USING (id)
    JOIN ({COMPETITION_FEATURES}) USING (id)
    JOIN ({ROW_LAG_FEATURES}) USING (id)
    JOIN ({HOLIDAY_WEEK_COUNTS}) USING (id)
    JOIN ({TREND_SLOPES}) USING (id)
    JOIN ({STORE_SALES_RATIOS}) ratios ON ratios.store = r.store
    LEFT JOIN {CURRENT_PROFILES} p ON p.store = r.store
"""

LATE_REFRESHED_FEATURES = f"""
    WITH late AS (SELECT * FROM store_days WHERE event_timestamp >= TIMESTAMP '2024-12-18'),
         late_days AS (SELECT DISTINCT store, date FROM late)
    SELECT id, r.store, r.date,
           CASE WHEN id IN (SELECT id FROM late) THEN 'inserted' ELSE 'updated' END AS action,
           prevhalfyear, holidays_nextweek
    FROM store_days r JOIN ({ROLLING_MEANS}) USING (id) JOIN ({HOLIDAY_WEEK_COUNTS}) USING (id)
    WHERE id IN (SELECT id FROM late) OR EXISTS (
        SELECT 1 FROM late_days n
        WHERE n.store = r.store
          AND (r.date - n.date BETWEEN 1 AND 180 OR n.date - r.date BETWEEN 1 AND 7)
    )
"""

PROMOTION_CYCLES = f"""
    WITH islands AS (
        SELECT *, date - row_number() OVER (PARTITION BY store ORDER BY date)::INT AS island
        FROM (SELECT DISTINCT store, date FROM store_days WHERE promo AND date IS NOT NULL)
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY store, island ORDER BY date) AS run_day
        FROM islands
    ), starts AS (
        SELECT store, promointerval, day AS start
        FROM (
            SELECT *, make_date(promo2sinceyear, 1, 1) + unnest(range(-7, 372))::INT AS day
            FROM {CURRENT_PROFILES} WHERE promo2 AND promo2sinceyear BETWEEN 1000 AND 9999
        ) WHERE isodow(day) = 1 AND isoyear(day) = promo2sinceyear AND week(day) = promo2sinceweek
    ), firsts AS (
        SELECT id, start, promointerval,
               (date_trunc('month', date) - to_months(unnest(range(12))::INT))::DATE AS day
        FROM store_days JOIN starts USING (store)
    ), rounds AS (
        SELECT id, max(day) AS begun FROM firsts
        WHERE day > start
          AND regexp_matches(lower(promointerval), '(^|,) *' || lower(strftime(day, '%b')))
        GROUP BY id
    )
    SELECT id, store, date,
           CASE WHEN date IS NOT NULL THEN coalesce(run_day, 0)::INT END AS promo_run_day,
           CASE WHEN date IS NOT NULL THEN start END AS promo2_start,
           CASE WHEN date >= start THEN (date - coalesce(begun, start))::INT END AS promo2_cycle_day
    FROM store_days LEFT JOIN runs USING (store, date)
    LEFT JOIN starts USING (store) LEFT JOIN rounds USING (id)
"""
