-- Each site's hourly temperature with short gaps bridged.
-- uses: weather_latest
WITH full_hours AS (
    SELECT site_id, ts, temperature FROM weather_latest WHERE ts = date_trunc('hour', ts)
), known AS (
    SELECT * FROM full_hours WHERE temperature IS NOT NULL
), grid AS (
    SELECT site_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM full_hours GROUP BY site_id
)
SELECT g.site_id, g.ts,
       CASE WHEN a.ts = g.ts THEN a.temperature WHEN b.ts - a.ts <= INTERVAL 6 HOUR
            THEN a.temperature + (b.temperature - a.temperature) * epoch(g.ts - a.ts) / epoch(b.ts - a.ts)
       END AS temperature,
       CASE WHEN a.ts = g.ts THEN 'stored' WHEN b.ts - a.ts <= INTERVAL 6 HOUR THEN 'filled' ELSE 'missing'
       END AS origin
FROM grid g
ASOF LEFT JOIN known a ON a.site_id = g.site_id AND a.ts <= g.ts
ASOF LEFT JOIN known b ON b.site_id = g.site_id AND b.ts >= g.ts
