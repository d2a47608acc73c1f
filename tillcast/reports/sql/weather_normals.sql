-- Each area's weather by month and hour.
-- uses: weather_latest
SELECT coalesce(area, '(none)') AS area, month(ts)::INT AS month_no, hour(ts)::INT AS hour_of_day,
       count(*) AS readings, avg(temperature) AS avg_temp, stddev_samp(temperature) AS sd_temp,
       count(*) FILTER (rain > 0) / nullif(count(rain), 0) AS wet_share
FROM weather_latest LEFT JOIN sites USING (site_id)
GROUP BY ALL
