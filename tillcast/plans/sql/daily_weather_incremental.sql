-- The days that loading the responses changes.
-- uses: daily_weather, refreshed_daily_weather
SELECT site_id, local_date,
       CASE WHEN o.site_id IS NULL THEN 'insert' WHEN n.site_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       n.avg_temp, n.avg_feels_like, n.avg_humidity, n.avg_wind, n.total_rain, n.avg_cloud,
       n.dominant_condition, n.dominant_description
FROM daily_weather o FULL JOIN refreshed_daily_weather n USING (site_id, local_date)
WHERE o IS DISTINCT FROM n
