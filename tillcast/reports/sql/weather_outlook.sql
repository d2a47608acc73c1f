-- The coming days and the mean revenue of days like them.
-- uses: daily_weather
WITH days AS (
    SELECT site_id, local_date, if(isodow(local_date) >= 5, 'Weekend', 'Weekday') AS day_type, holiday_name,
           avg_temp, total_rain,
           CASE WHEN total_rain = 0 THEN 'Tidak Hujan' WHEN total_rain <= 2 THEN 'Hujan Ringan'
                WHEN total_rain <= 5 THEN 'Hujan Sedang' WHEN total_rain > 5 THEN 'Hujan Lebat' END AS rain_category,
           CASE WHEN avg_temp < 26 THEN 'Dingin' WHEN avg_temp <= 27 THEN 'Hangat'
                WHEN avg_temp <= 28 THEN 'Normal' WHEN avg_temp > 28 THEN 'Panas' END AS temp_category
    FROM daily_weather LEFT JOIN holidays USING (local_date)
), history AS (
    SELECT site_id, day_type, rain_category, count(revenue) AS seen, avg(revenue) AS typical_revenue
    FROM days JOIN revenue_daily USING (site_id, local_date) GROUP BY ALL
)
SELECT days.*, coalesce(seen, 0) AS like_days, typical_revenue
FROM days LEFT JOIN history USING (site_id, day_type, rain_category)
WHERE local_date > (SELECT max(local_date) FROM revenue_daily)
