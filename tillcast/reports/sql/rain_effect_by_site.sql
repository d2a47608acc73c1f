-- Each site's rainy days against its dry ones.
-- uses: revenue_analysis
WITH kinds AS (
    SELECT site_id, day_type, rain_category, count(*) AS day_count, avg(revenue) AS avg_revenue
    FROM revenue_analysis WHERE revenue IS NOT NULL AND total_rain IS NOT NULL GROUP BY ALL
)
SELECT wet.*, dry.avg_revenue AS dry_avg_revenue, wet.avg_revenue / nullif(dry.avg_revenue, 0) AS ratio_to_dry,
       (dry.avg_revenue - wet.avg_revenue) * wet.day_count AS lost_revenue
FROM kinds wet
LEFT JOIN kinds dry ON dry.site_id = wet.site_id AND dry.day_type = wet.day_type AND dry.rain_category = 'Tidak Hujan'
WHERE wet.rain_category <> 'Tidak Hujan'
