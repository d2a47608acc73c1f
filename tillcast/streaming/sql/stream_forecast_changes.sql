-- The runs whose category for a day differs from the run before.
-- uses: forecast_validation, forecast_day_categories
SELECT site_id, local_date, run_date, lag(run_date) OVER by_run AS previous_run_date,
       lag(category) OVER by_run AS old_category, category AS new_category
FROM forecast_day_categories
WHERE fetch_id IN (SELECT max(fetch_id) FROM forecast_validation WHERE outcome = 'ok' GROUP BY site_id, run_date)
WINDOW by_run AS (PARTITION BY site_id, local_date ORDER BY run_date)
QUALIFY old_category <> new_category
