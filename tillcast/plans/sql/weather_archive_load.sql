-- The archive's lines with their texts read.
WITH numbers AS (
    SELECT file_id, line_no, site_id, trim(ts_text, ' ') AS moment, weather_condition, weather_description,
           try_cast(regexp_extract(
               COLUMNS(['temperature', 'feels_like', 'humidity', 'wind', 'rain', 'cloud']),
               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
           ) AS DOUBLE)
    FROM weather_archive
)
SELECT file_id, line_no, site_id,
       CASE WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
            THEN try_cast(moment || if(len(moment) = 16, ':00', '') AS TIMESTAMP) END AS ts,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(feels_like), feels_like, NULL) AS feels_like,
       if(isfinite(humidity), humidity, NULL) AS humidity,
       nullif(weather_condition, '') AS weather_condition, nullif(weather_description, '') AS weather_description,
       if(isfinite(wind), wind, NULL) AS wind, if(isfinite(rain), rain, NULL) AS rain,
       if(isfinite(cloud), cloud, NULL) AS cloud
FROM numbers
