-- Order types by the rain at the moment of ordering.
-- uses: current_orders, weather_latest
WITH kinds AS (
    SELECT o.site_id,
           CASE WHEN ts IS NULL OR ordered_at - ts >= INTERVAL 2 HOUR THEN 'unknown' WHEN rain > 0 THEN 'wet'
                ELSE 'dry' END AS rain_state,
           coalesce(order_type, '(none)') AS order_type, count(*) AS order_count, sum(amount)::BIGINT AS revenue
    FROM current_orders o
    ASOF LEFT JOIN (SELECT * FROM weather_latest WHERE rain IS NOT NULL) w ON w.site_id = o.site_id AND ts <= ordered_at
    GROUP BY ALL
)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY site_id, rain_state) AS order_share FROM kinds
