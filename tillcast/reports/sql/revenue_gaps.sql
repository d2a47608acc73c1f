-- The unreported stretches between reported days.
WITH gaps AS (
    SELECT site_id, local_date + 1 AS gap_start,
           lead(local_date) OVER (PARTITION BY site_id ORDER BY local_date) - 1 AS gap_end
    FROM revenue_daily WHERE revenue IS NOT NULL
)
SELECT *, gap_end - gap_start + 1 AS day_count,
       (SELECT count(*) FROM calendar_days WHERE is_day_off AND local_date BETWEEN gap_start AND gap_end) AS days_off
FROM gaps WHERE gap_start <= gap_end
