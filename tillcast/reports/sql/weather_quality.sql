-- The faults of each site's stored weather, day by day.
WITH days AS (
    SELECT site_id, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS local_date
    FROM weather_hourly GROUP BY site_id
)
SELECT d.site_id, local_date, count(ts) AS stored_rows, count(ts) - count(DISTINCT ts) AS surplus_rows,
       24 - count(DISTINCT hour(ts)) AS missing_hours,
       10 - count(DISTINCT hour(ts)) FILTER (hour(ts) >= 14) AS missing_evening_hours,
       count(ts) FILTER (temperature + feels_like + humidity + wind + rain + cloud IS NULL) AS null_rows,
       count(ts) FILTER (
           temperature < -10 OR temperature > 50 OR humidity < 0 OR humidity > 100 OR cloud < 0 OR cloud > 100
           OR wind < 0 OR rain < 0
       ) AS impossible_rows
FROM days d LEFT JOIN weather_hourly h ON h.site_id = d.site_id AND ts::DATE = local_date
GROUP BY ALL
