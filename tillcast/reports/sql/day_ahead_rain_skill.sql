-- The category known the night before against the same-day one.
-- uses: forecast_day_categories
WITH expected AS (
    SELECT c.site_id, local_date, first(category ORDER BY c.run_date DESC, fetch_id DESC) AS expected_category
    FROM forecast_day_categories c JOIN forecast_payloads USING (fetch_id)
    WHERE landed_at < local_date GROUP BY ALL
), same_day AS (
    SELECT site_id, local_date, first(category ORDER BY fetch_id DESC) AS final_category
    FROM forecast_day_categories WHERE run_date = local_date GROUP BY ALL
)
SELECT expected_category, final_category, count(*) AS site_days,
       count(*) / sum(count(*)) OVER (PARTITION BY expected_category) AS share_of_expected
FROM expected JOIN same_day USING (site_id, local_date)
GROUP BY expected_category, final_category
