-- Monthly totals with growth, rank and share.
WITH months AS (
    SELECT site_id, date_trunc('month', local_date)::DATE AS month_start, coalesce(area, '(none)') AS area,
           count(*) AS open_days, sum(revenue)::BIGINT AS total_revenue
    FROM revenue_daily LEFT JOIN sites USING (site_id) WHERE revenue IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.total_revenue / nullif(p.total_revenue, 0) AS growth_ratio,
       (rank() OVER (PARTITION BY m.area, m.month_start ORDER BY m.total_revenue DESC))::INT AS area_rank,
       m.total_revenue / nullif(sum(m.total_revenue) OVER (PARTITION BY m.area, m.month_start), 0) AS area_share
FROM months m LEFT JOIN months p ON p.site_id = m.site_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
