-- The haversine distance between located sites that are within 25 km of each other in latitude.
SELECT a.site_id, b.site_id AS other_id, round(2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
       ))))::BIGINT AS distance_m
FROM sites a JOIN sites b ON b.latitude BETWEEN a.latitude - 0.23 AND a.latitude + 0.23
WHERE a.longitude IS NOT NULL AND b.longitude IS NOT NULL
