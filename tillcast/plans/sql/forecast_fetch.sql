-- How each request ends against the recorded answers.
-- uses: forecast_validation
WITH requests AS (
    SELECT site_id, unnest(
               (SELECT generate_series(min(run_date), max(run_date), INTERVAL 1 DAY) FROM forecast_payloads)
           )::DATE AS run_date
    FROM sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), answers AS (
    SELECT site_id, run_date, fetch_id AS answer_id, outcome = 'ok' AS good,
           row_number() OVER (PARTITION BY site_id, run_date ORDER BY fetch_id) AS attempt
    FROM forecast_validation
    QUALIFY attempt <= 3
)
SELECT site_id, run_date,
       CASE WHEN bool_or(good) THEN 'fetched' WHEN count(attempt) = 0 THEN 'unanswered' ELSE 'failed' END AS outcome,
       coalesce(min(attempt) FILTER (good), count(attempt)) AS attempts, min(answer_id) FILTER (good) AS fetch_id
FROM requests LEFT JOIN answers USING (site_id, run_date)
GROUP BY site_id, run_date
