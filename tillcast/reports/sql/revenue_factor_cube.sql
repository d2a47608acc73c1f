-- Revenue by every subset of the three labels.
-- uses: revenue_analysis
SELECT coalesce(day_type, 'ALL') AS day_type, coalesce(rain_category, 'ALL') AS rain_category,
       coalesce(temp_category, 'ALL') AS temp_category, count(*) AS site_days, count(DISTINCT site_id) AS site_count,
       count(*) FILTER (total_rain IS NULL OR avg_temp IS NULL) AS days_without_weather,
       sum(revenue)::BIGINT AS total_revenue, avg(revenue) AS avg_revenue
FROM revenue_analysis a
WHERE revenue IS NOT NULL
GROUP BY CUBE (a.day_type, a.rain_category, a.temp_category)
HAVING count(*) > 0
