-- The hourly table after every good response is loaded.
-- uses: forecast_validation, forecast_last_positions
WITH best AS (
    SELECT site_id, run_date + ahead::INT AS local_date, run_date, fetch_id
    FROM (SELECT *, unnest(range(15)) AS ahead FROM forecast_validation WHERE outcome = 'ok')
    QUALIFY row_number() OVER (PARTITION BY site_id, local_date ORDER BY run_date DESC, fetch_id DESC) = 1
), won AS (
    SELECT b.* FROM best b
    ANTI JOIN weather_hourly h ON h.site_id = b.site_id AND h.ts::DATE = b.local_date AND h.run_date > b.run_date
)
SELECT h.* EXCLUDE (reading_id) FROM weather_hourly h
ANTI JOIN won ON h.site_id = won.site_id AND h.ts::DATE = won.local_date
UNION ALL BY NAME
SELECT f.* EXCLUDE (fetch_id, position) FROM forecast_last_positions f
JOIN won ON f.fetch_id = won.fetch_id AND f.ts::DATE = won.local_date
