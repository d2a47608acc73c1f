-- The chains of order times with pauses of at most three hours.
-- uses: parsed_orders
WITH pauses AS (
    SELECT *, ordered_at - lag(ordered_at) OVER (PARTITION BY site_id ORDER BY ordered_at) AS pause
    FROM (SELECT DISTINCT site_id, ordered_at FROM parsed_orders)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 3 HOUR) OVER (PARTITION BY site_id ORDER BY ordered_at) AS session_no
    FROM pauses
)
SELECT site_id, min(ordered_at) AS opened_at, max(ordered_at) AS closed_at, count(*) AS order_times
FROM numbered GROUP BY site_id, session_no
