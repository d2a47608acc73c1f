-- Stored revenue against the current orders, in the months that have any.
-- uses: current_orders
WITH exported AS (
    SELECT site_id, local_date, month_start, sum(amount)::BIGINT AS revenue FROM current_orders GROUP BY ALL
), held AS (
    SELECT r.* FROM revenue_daily r
    SEMI JOIN exported e ON e.site_id = r.site_id AND e.month_start = date_trunc('month', r.local_date)
)
SELECT site_id, local_date, h.revenue AS stored_revenue, e.revenue AS export_revenue,
       coalesce(e.revenue, 0) - coalesce(h.revenue, 0) AS difference,
       CASE WHEN h.site_id IS NULL THEN 'only_export' WHEN e.site_id IS NULL THEN 'only_stored'
            WHEN h.revenue = e.revenue THEN 'equal' ELSE 'differs' END AS status
FROM held h FULL JOIN exported e USING (site_id, local_date)
