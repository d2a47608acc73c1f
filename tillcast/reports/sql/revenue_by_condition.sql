-- Each site's revenue by dominant condition.
-- uses: daily_weather
WITH days AS (
    SELECT site_id, coalesce(dominant_condition, '(none)') AS dominant_condition, revenue,
           avg(revenue) OVER (PARTITION BY site_id) AS site_mean
    FROM revenue_daily LEFT JOIN daily_weather USING (site_id, local_date)
    WHERE revenue IS NOT NULL
)
SELECT site_id, dominant_condition, count(*) AS day_count, avg(revenue) AS avg_revenue,
       median(revenue::DOUBLE) AS median_revenue, avg(revenue) / nullif(max(site_mean), 0) AS revenue_index
FROM days GROUP BY ALL
