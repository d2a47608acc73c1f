-- The rain category of each date that a response has trading-hour rain for.
-- uses: forecast_last_positions
WITH days AS (
    SELECT fetch_id, site_id, run_date, ts::DATE AS local_date, sum(rain::DECIMAL(18, 6)) AS mm
    FROM forecast_last_positions
    WHERE hour(ts) >= 14 AND rain IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN mm = 0 THEN 'Tidak Hujan' WHEN mm <= 2 THEN 'Hujan Ringan'
               WHEN mm <= 5 THEN 'Hujan Sedang' ELSE 'Hujan Lebat' END AS category
FROM days
