-- The orders of each export's own, latest month.
-- uses: parsed_orders
SELECT o.*, exported_at, ordered_at::DATE AS local_date, date_trunc('month', ordered_at)::DATE AS month_start
FROM parsed_orders o JOIN order_exports USING (export_id)
QUALIFY month_start = max(month_start) OVER (PARTITION BY export_id)
