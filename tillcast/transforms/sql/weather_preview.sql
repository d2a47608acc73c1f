-- Each site's first five stored rows.
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY ts NULLS LAST, reading_id))::INT AS row_no,
       * EXCLUDE (site_id)
FROM weather_hourly
QUALIFY row_no <= 5
