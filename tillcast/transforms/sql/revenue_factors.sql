-- Each revenue day with its weather measures and day-off flags.
-- uses: daily_weather
SELECT site_id, local_date, revenue, avg_temp, avg_feels_like, avg_humidity, avg_wind, total_rain, avg_cloud,
       dominant_condition, is_day_off, is_weekend
FROM revenue_daily
LEFT JOIN daily_weather USING (site_id, local_date)
LEFT JOIN calendar_days USING (local_date)
