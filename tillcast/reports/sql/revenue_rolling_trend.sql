-- Trailing means and sums over calendar days.
SELECT d.site_id, d.local_date, d.revenue,
       avg(p.revenue) FILTER (d.local_date - p.local_date < 7) AS avg_7d,
       avg(p.revenue) FILTER (d.local_date - p.local_date < 28) AS avg_28d,
       (sum(p.revenue) FILTER (p.local_date >= date_trunc('month', d.local_date)))::BIGINT AS month_to_date,
       max(p.revenue) FILTER (d.local_date - p.local_date = 7) AS week_before
FROM revenue_daily d
JOIN revenue_daily p ON p.site_id = d.site_id AND p.local_date BETWEEN d.local_date - 31 AND d.local_date
GROUP BY ALL
