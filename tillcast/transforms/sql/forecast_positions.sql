-- Every array position of every good response, with its raw weather code.
-- uses: forecast_validation
SELECT fetch_id, p.site_id, p.run_date, landed_at,
       unnest(generate_series(1, hour_count))::INT AS position,
       (unnest(json_extract_string(payload, '$.hourly.time[*]')) || ':00')::TIMESTAMP AS ts,
       unnest(json_extract_string(payload, '$.hourly.temperature_2m[*]'))::DOUBLE AS temperature,
       unnest(json_extract_string(payload, '$.hourly.apparent_temperature[*]'))::DOUBLE AS feels_like,
       unnest(json_extract_string(payload, '$.hourly.relative_humidity_2m[*]'))::DOUBLE AS humidity,
       unnest(json_extract_string(payload, '$.hourly.weather_code[*]'))::BIGINT AS weather_code,
       unnest(json_extract_string(payload, '$.hourly.wind_speed_10m[*]'))::DOUBLE AS wind,
       unnest(json_extract_string(payload, '$.hourly.precipitation[*]'))::DOUBLE AS rain,
       unnest(json_extract_string(payload, '$.hourly.cloud_cover[*]'))::DOUBLE AS cloud
FROM forecast_payloads p JOIN forecast_validation USING (fetch_id)
WHERE outcome = 'ok'
