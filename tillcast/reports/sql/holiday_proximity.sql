-- The revenue index by distance to the nearest holiday.
WITH days AS (
    SELECT *, avg(revenue) OVER (PARTITION BY site_id, isodow(local_date)) AS usual
    FROM revenue_daily WHERE revenue IS NOT NULL
), near AS (
    SELECT (d.local_date - c.local_date)::INT AS offset_days, c.local_date AS holiday, revenue / usual AS ratio
    FROM days d JOIN calendar_days c ON c.local_date BETWEEN d.local_date - 3 AND d.local_date + 3
    WHERE usual > 0 AND is_public_holiday
    QUALIFY row_number() OVER (PARTITION BY site_id, d.local_date ORDER BY abs(offset_days), holiday DESC) = 1
)
SELECT offset_days, count(*) AS site_days, count(DISTINCT holiday) AS holiday_count, avg(ratio) AS avg_index
FROM near GROUP BY offset_days
