-- The outcome of each landed response.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS body FROM forecast_payloads
), arrays AS (
    SELECT *, json_extract_string(body, '$.hourly.time[*]') AS times,
           list_transform(
               ['time', 'temperature_2m', 'apparent_temperature', 'relative_humidity_2m', 'weather_code',
                'wind_speed_10m', 'precipitation', 'cloud_cover'],
               lambda name: coalesce(json_array_length(body, '$.hourly.' || name), 0)
           ) AS lengths
    FROM bodies
), judged AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
        WHEN list_min(lengths) = 0 THEN 'missing_array'
        WHEN list_min(lengths) <> list_max(lengths) THEN 'unequal_lengths'
        WHEN len(list_filter(times, lambda t:
            regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d')
            AND try_cast(t[:10] AS DATE) BETWEEN run_date AND run_date + 14
        )) < len(times) THEN 'bad_time'
        ELSE 'ok'
    END AS outcome
    FROM arrays
)
SELECT fetch_id, site_id, run_date, outcome, CASE WHEN outcome = 'ok' THEN len(times) END AS hour_count
FROM judged
