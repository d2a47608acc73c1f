-- The dashboard's opening overview.
-- uses: revenue_analysis
SELECT date_trunc('month', local_date)::DATE AS month_start, day_type, rain_category,
       count(*) AS site_days, avg(revenue) AS avg_revenue, avg(avg_temp) AS avg_temp
FROM revenue_analysis
WHERE revenue IS NOT NULL AND total_rain IS NOT NULL
GROUP BY ALL
