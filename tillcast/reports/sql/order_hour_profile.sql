-- Orders by weekday and hour.
-- uses: current_orders
WITH placed AS (
    SELECT *, isodow(local_date)::INT AS weekday_no, count(*) OVER (PARTITION BY site_id) AS site_orders,
           count(DISTINCT local_date) OVER (PARTITION BY site_id, isodow(local_date)) AS open_days
    FROM current_orders
)
SELECT site_id, weekday_no, order_hour, count(*) AS order_count, sum(amount)::BIGINT AS revenue,
       count(*) / max(open_days) AS orders_per_open_day, count(*) / max(site_orders) AS order_share
FROM placed GROUP BY ALL
