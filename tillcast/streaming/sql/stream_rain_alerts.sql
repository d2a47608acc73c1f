-- The three-hour windows with more than 5 mm in one response.
-- uses: forecast_last_positions
SELECT fetch_id, date_trunc('hour', ts) - to_hours(back) AS window_start, site_id, run_date,
       sum(rain::DECIMAL(18, 6))::DOUBLE AS window_rain
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM forecast_last_positions)
GROUP BY ALL
HAVING sum(rain::DECIMAL(18, 6)) > 5
