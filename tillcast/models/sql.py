"""DuckDB reference queries used by the tests to verify the exact model jobs."""

STANDARDIZED_FEATURES = """
    SELECT id, sales,
           coalesce(
               (COLUMNS('^z_(.*)') - avg(COLUMNS('^z_(.*)')) OVER ())
                   / nullif(stddev_pop(COLUMNS('^z_(.*)')) OVER (), 0),
               0
           ) AS 'z_\\1'
    FROM (
        SELECT id, sales, day(date) AS z_day, dayofweek(date) + 1 AS z_dayofweek,
               dayofyear(date) AS z_dayofyear, weekofyear(date) AS z_week, sales AS z_sales
        FROM store_days WHERE date IS NOT NULL AND sales IS NOT NULL
    )
"""

_PERCENTAGE_ERROR = "pow((sales - prediction) / (sales + 1e-6), 2)"

BASELINE_RMSPE = " UNION ALL ".join(f"""
    SELECT {days} AS window_days, count(*) AS scored_rows,
           avg(pow(sales - prediction, 2)) AS mse, sqrt(avg({_PERCENTAGE_ERROR})) AS rmspe,
           count(*) FILTER (sales != 0) AS nonzero_rows,
           sqrt(avg({_PERCENTAGE_ERROR}) FILTER (sales != 0)) AS rmspe_nonzero
    FROM (
        SELECT sales, avg(sales) OVER (
                   PARTITION BY store ORDER BY date
                   RANGE BETWEEN INTERVAL {days} DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
               ) AS prediction
        FROM store_days WHERE date IS NOT NULL
    ) WHERE sales IS NOT NULL AND prediction IS NOT NULL
    """ for days in (30, 90, 365))

BASELINE_ERRORS_BY_STORE = f"""
    SELECT store,
           (SELECT storetype FROM store_profiles p WHERE p.store = scored.store
            ORDER BY load_id DESC LIMIT 1) AS storetype,
           count(*) AS scored_rows, avg(abs(sales - prediction)) AS mae,
           sqrt(avg({_PERCENTAGE_ERROR})) AS rmspe, sum(prediction) / sum(sales) AS forecast_ratio
    FROM (
        SELECT store, sales, avg(sales) OVER (
                   PARTITION BY store, promo IS TRUE ORDER BY date
                   RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
               ) AS prediction
        FROM store_days WHERE date IS NOT NULL AND open AND sales > 0
    ) scored WHERE prediction IS NOT NULL GROUP BY store
"""
