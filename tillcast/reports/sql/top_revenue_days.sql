-- Each site's five best and five worst days.
-- uses: revenue_analysis
SELECT site_id, side,
       (row_number() OVER (
           PARTITION BY site_id, side ORDER BY if(side = 'best', -revenue, revenue), local_date
       ))::INT AS day_rank,
       local_date, revenue, day_type, day_note, total_rain, rain_category, temp_category
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM revenue_analysis WHERE revenue IS NOT NULL)
QUALIFY day_rank <= 5
