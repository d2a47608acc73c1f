-- Counts of each stored year.
SELECT year(local_date)::INT AS calendar_year, count(*) AS day_count, count(*) FILTER (is_day_off) AS days_off,
       count(*) FILTER (is_public_holiday) AS public_holidays,
       count(*) FILTER (is_collective_leave) AS collective_leave_days,
       count(*) FILTER (is_weekend) AS weekend_days
FROM calendar_days
GROUP BY ALL
