-- Each site's mean revenue by weekday, holidays aside.
SELECT site_id, count(*) AS day_count,
       avg(revenue) FILTER (isodow(local_date) = 1) AS avg_mon, avg(revenue) FILTER (isodow(local_date) = 2) AS avg_tue,
       avg(revenue) FILTER (isodow(local_date) = 3) AS avg_wed, avg(revenue) FILTER (isodow(local_date) = 4) AS avg_thu,
       avg(revenue) FILTER (isodow(local_date) = 5) AS avg_fri, avg(revenue) FILTER (isodow(local_date) = 6) AS avg_sat,
       avg(revenue) FILTER (isodow(local_date) = 7) AS avg_sun,
       avg(revenue) FILTER (isodow(local_date) >= 5)
           / nullif(avg(revenue) FILTER (isodow(local_date) < 5), 0) AS weekend_ratio
FROM revenue_daily LEFT JOIN calendar_days USING (local_date)
WHERE revenue IS NOT NULL AND is_public_holiday IS NOT TRUE
GROUP BY site_id
