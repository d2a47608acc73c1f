-- The reported days whose labels are defaults.
-- uses: revenue_analysis
SELECT site_id, date_trunc('month', local_date)::DATE AS month_start, count(*) AS day_count,
       count(*) - count(total_rain) AS heavy_by_default, count(*) - count(avg_temp) AS hot_by_default,
       count(*) - count(is_weekend) AS outside_calendar,
       count(*) FILTER (is_weekend IS NULL AND isodow(local_date) >= 5) AS weekends_missed,
       sum(if(total_rain IS NULL OR avg_temp IS NULL OR is_weekend IS NULL, revenue, 0))::BIGINT AS blind_revenue
FROM revenue_analysis
WHERE revenue IS NOT NULL
GROUP BY ALL
