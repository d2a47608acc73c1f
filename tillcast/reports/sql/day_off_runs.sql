-- Each site's revenue over each run of days off.
WITH islands AS (
    SELECT *, local_date - (row_number() OVER (ORDER BY local_date))::INT AS island FROM calendar_days WHERE is_day_off
), runs AS (
    SELECT local_date, min(local_date) OVER run AS run_start, count(*) OVER run AS run_days,
           count(*) FILTER (is_public_holiday) OVER run AS holiday_days
    FROM islands WINDOW run AS (PARTITION BY island)
)
SELECT site_id, run_start, run_days, holiday_days, count(*) AS open_days, sum(revenue)::BIGINT AS total_revenue,
       avg(revenue) AS avg_revenue, first(local_date ORDER BY revenue DESC, local_date) AS best_date
FROM revenue_daily JOIN runs USING (local_date)
WHERE revenue IS NOT NULL
GROUP BY ALL
