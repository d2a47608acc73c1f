-- The nearest donor of each revenue day without weather.
-- uses: daily_weather, site_distances
WITH known AS (
    SELECT * FROM daily_weather WHERE avg_temp IS NOT NULL AND total_rain IS NOT NULL
), offers AS (
    SELECT d.site_id, local_date, other_id AS donor_site_id, distance_m, avg_temp, total_rain
    FROM site_distances d JOIN known ON known.site_id = other_id
    WHERE distance_m <= 25000
    QUALIFY row_number() OVER (PARTITION BY d.site_id, local_date ORDER BY distance_m, other_id) = 1
)
SELECT site_id, local_date, donor_site_id, distance_m, avg_temp, total_rain
FROM (SELECT * FROM revenue_daily ANTI JOIN known USING (site_id, local_date))
LEFT JOIN offers USING (site_id, local_date)
