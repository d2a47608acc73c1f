-- The newest row of each site and time.
SELECT site_id, ts, * EXCLUDE (site_id, ts) FROM weather_hourly
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY run_date DESC, reading_id DESC) = 1
