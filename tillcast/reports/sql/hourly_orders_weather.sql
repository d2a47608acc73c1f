-- The ten trading hours of each day with orders.
-- uses: current_orders, weather_latest
WITH slots AS (
    SELECT site_id, local_date + to_hours(unnest(range(14, 24))) AS ts
    FROM (SELECT DISTINCT site_id, local_date FROM current_orders)
), sold AS (
    SELECT site_id, date_trunc('hour', ordered_at) AS ts, count(*) AS n, sum(amount)::BIGINT AS taken
    FROM current_orders GROUP BY ALL
)
SELECT site_id, ts AS hour_start, coalesce(n, 0) AS order_count, coalesce(taken, 0) AS revenue,
       temperature, rain, weather_condition
FROM slots LEFT JOIN sold USING (site_id, ts) LEFT JOIN weather_latest USING (site_id, ts)
