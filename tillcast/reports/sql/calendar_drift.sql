-- The stored flags that differ from the generated ones.
-- uses: calendar_generate
WITH flags AS (
    SELECT local_date, unnest(['is_day_off', 'is_weekend', 'is_public_holiday', 'is_collective_leave']) AS flag,
           unnest([s.is_day_off, s.is_weekend, s.is_public_holiday, s.is_collective_leave]) AS stored_value,
           unnest([g.is_day_off, g.is_weekend, g.is_public_holiday, g.is_collective_leave]) AS expected_value
    FROM calendar_days s JOIN calendar_generate g USING (local_date)
)
SELECT flags.*, count(revenue) AS site_days, coalesce(sum(revenue), 0)::BIGINT AS total_revenue
FROM flags LEFT JOIN revenue_daily USING (local_date)
WHERE stored_value <> expected_value
GROUP BY ALL
