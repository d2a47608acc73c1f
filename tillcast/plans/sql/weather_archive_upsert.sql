-- The archive after every good response is merged into it.
-- uses: weather_archive_load, forecast_hours
SELECT site_id, strftime(ts, '%Y-%m-%dT%H:%M') AS ts_text, temperature, feels_like, humidity,
       weather_condition, weather_description, wind, rain, cloud
FROM (
    SELECT *, false AS is_new FROM weather_archive_load WHERE ts IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM forecast_hours
)
QUALIFY row_number() OVER (
    PARTITION BY site_id, ts_text
    ORDER BY is_new DESC, run_date DESC, fetch_id DESC, position DESC, file_id DESC, line_no DESC
) = 1
