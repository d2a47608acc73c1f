-- How far each site's feeds lag.
WITH feeds AS (
    SELECT site_id, count(listed) > 0 AS registered, count(run_date) AS weather_rows,
           count(local_date) AS revenue_rows, max(run_date) AS last_run_date, max(local_date) AS last_revenue_date
    FROM (
        SELECT site_id, true AS listed FROM sites
        UNION ALL BY NAME SELECT site_id, run_date FROM weather_hourly
        UNION ALL BY NAME SELECT site_id, local_date FROM revenue_daily
    )
    GROUP BY site_id
)
SELECT *, (max(last_run_date) OVER () - last_run_date)::INT AS weather_lag_days,
       (max(last_revenue_date) OVER () - last_revenue_date)::INT AS revenue_lag_days,
       coalesce(weather_lag_days > 2, true) OR coalesce(revenue_lag_days > 2, true) AS stale
FROM feeds
