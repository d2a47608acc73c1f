-- The days whose rain differs once repeated hours are removed.
-- uses: daily_weather, repaired_daily_weather
WITH days AS (
    SELECT site_id, local_date, s.total_rain AS stored_rain, c.total_rain AS clean_rain, list_transform(
               [s.total_rain, c.total_rain],
               lambda mm: CASE WHEN mm = 0 THEN 'Tidak Hujan' WHEN mm <= 2 THEN 'Hujan Ringan'
                               WHEN mm <= 5 THEN 'Hujan Sedang' ELSE 'Hujan Lebat' END
           ) AS categories
    FROM daily_weather s JOIN repaired_daily_weather c USING (site_id, local_date)
    WHERE s.total_rain IS DISTINCT FROM c.total_rain
)
SELECT * EXCLUDE (categories), categories[1] AS stored_category, categories[2] AS clean_category,
       categories[1] <> categories[2] AS category_changed
FROM days
