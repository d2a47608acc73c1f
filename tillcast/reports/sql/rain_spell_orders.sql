-- The orders around each spell of rain.
-- uses: current_orders, weather_latest
WITH wet AS (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY site_id ORDER BY ts)) AS island
    FROM weather_latest WHERE ts = date_trunc('hour', ts) AND rain > 0
), spells AS (
    SELECT site_id, min(ts) AS spell_start, max(ts) + INTERVAL 1 HOUR AS spell_end, sum(rain) AS total_rain,
           max(rain) AS peak_rain
    FROM wet GROUP BY site_id, island
)
SELECT s.*, count(*) FILTER (ordered_at < spell_start) AS orders_before,
       count(*) FILTER (ordered_at >= spell_start AND ordered_at < spell_end) AS orders_during,
       count(*) FILTER (ordered_at >= spell_end) AS orders_after
FROM spells s
LEFT JOIN current_orders o ON o.site_id = s.site_id
 AND ordered_at >= spell_start - INTERVAL 2 HOUR AND ordered_at < spell_end + INTERVAL 2 HOUR
GROUP BY ALL
