-- Each site's correlation of revenue with each measure.
-- uses: daily_weather
WITH days AS (
    SELECT site_id, measure, reading, revenue,
           rank() OVER (PARTITION BY site_id, measure ORDER BY reading)
               + (count(*) OVER (PARTITION BY site_id, measure, reading) - 1) / 2 AS reading_rank,
           rank() OVER (PARTITION BY site_id, measure ORDER BY revenue)
               + (count(*) OVER (PARTITION BY site_id, measure, revenue) - 1) / 2 AS revenue_rank
    FROM (SELECT * FROM revenue_daily JOIN daily_weather USING (site_id, local_date) WHERE revenue IS NOT NULL)
    UNPIVOT (reading FOR measure IN (avg_temp, avg_feels_like, avg_humidity, avg_wind, total_rain, avg_cloud))
), scored AS (
    SELECT site_id, measure, count(*) AS day_count, corr(reading, revenue) AS plain,
           corr(reading_rank, revenue_rank) AS ranked,
           count(*) >= 3 AND min(reading) < max(reading) AND min(revenue) < max(revenue) AS varies
    FROM days GROUP BY site_id, measure
)
SELECT site_id, measure, day_count, if(varies, plain, NULL) AS pearson, if(varies, ranked, NULL) AS spearman FROM scored
