-- Daily revenue after the newest exports replace their months.
-- uses: current_orders
SELECT r.* FROM revenue_daily r
ANTI JOIN current_orders o ON o.site_id = r.site_id AND o.month_start = date_trunc('month', r.local_date)
UNION ALL
SELECT site_id, local_date, sum(amount)::BIGINT FROM current_orders GROUP BY ALL
