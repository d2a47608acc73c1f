-- Each located site's request for the run date 2026-01-19.
SELECT site_id, latitude, longitude, coalesce(time_zone, 'Asia/Jakarta') AS time_zone,
       '2026-01-19' AS start_date, '2026-02-02' AS end_date,
       ['temperature_2m', 'apparent_temperature', 'relative_humidity_2m', 'weather_code',
        'wind_speed_10m', 'precipitation', 'cloud_cover'] AS hourly
FROM sites
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
