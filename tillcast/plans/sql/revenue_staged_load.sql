-- Daily revenue after the accepted batches replace their months.
-- uses: standing_staged_revenue
SELECT r.* FROM revenue_daily r
ANTI JOIN standing_staged_revenue s ON s.site_id = r.site_id AND s.month_start = date_trunc('month', r.local_date)
UNION ALL
SELECT site_id, local_date, revenue FROM standing_staged_revenue
