-- The sites that chains of neighbours link.
-- uses: site_distances
WITH RECURSIVE reached AS (
    SELECT site_id, other_id FROM site_distances WHERE site_id = other_id
    UNION
    SELECT r.site_id, d.other_id FROM reached r JOIN site_distances d ON d.site_id = r.other_id AND distance_m <= 5000
)
SELECT r.site_id, min(other_id) AS zone_id, count(*) AS zone_size,
       avg(latitude) AS zone_latitude, avg(longitude) AS zone_longitude
FROM reached r JOIN sites ON sites.site_id = other_id
GROUP BY r.site_id
