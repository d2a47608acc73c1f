-- The five most similar past days of each coming day.
-- uses: daily_weather
WITH days AS (
    SELECT site_id, local_date, isodow(local_date) >= 5 AS half, revenue, avg_temp::DECIMAL(18, 2) AS t,
           total_rain::DECIMAL(18, 2) AS r, avg_humidity::DECIMAL(18, 2) AS h
    FROM daily_weather LEFT JOIN revenue_daily USING (site_id, local_date)
    WHERE avg_temp + total_rain + avg_humidity IS NOT NULL
), measured AS (
    SELECT site_id, c.local_date, p.local_date AS past_date, p.revenue AS past_revenue,
           abs(c.t - p.t) + 0.5 * abs(c.r - p.r) + 0.1 * abs(c.h - p.h) AS apart
    FROM days c JOIN days p USING (site_id, half)
    WHERE c.local_date > (SELECT max(local_date) FROM revenue_daily) AND p.revenue IS NOT NULL
)
SELECT site_id, local_date,
       (row_number() OVER (PARTITION BY site_id, local_date ORDER BY apart, past_date DESC))::INT AS match_rank,
       past_date, apart::DOUBLE AS distance, past_revenue
FROM measured
QUALIFY match_rank <= 5
