-- The days more than five spreads from their median.
-- uses: revenue_analysis
WITH usual AS (
    SELECT site_id, day_type, median(revenue::DOUBLE) AS median_revenue, mad(revenue::DOUBLE) AS spread
    FROM revenue_analysis GROUP BY ALL HAVING count(revenue) >= 10 AND spread > 0
)
SELECT site_id, local_date, day_type, revenue, median_revenue, (revenue - median_revenue) / spread AS score,
       day_note, total_rain
FROM revenue_analysis JOIN usual USING (site_id, day_type)
WHERE abs(score) > 5
