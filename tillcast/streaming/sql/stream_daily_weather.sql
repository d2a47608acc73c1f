-- Daily weather over the newest row of each hour, with the number of those rows.
-- uses: weather_latest, repaired_daily_weather
SELECT * FROM (
    SELECT site_id, ts::DATE AS local_date, count(*) AS readings FROM weather_latest WHERE hour(ts) >= 14 GROUP BY ALL
) JOIN repaired_daily_weather USING (site_id, local_date)
