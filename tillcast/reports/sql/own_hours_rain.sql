-- Each day's rain in the site's ten busiest consecutive hours and in the standard ones.
-- uses: current_orders, weather_latest
WITH busiest AS (
    SELECT site_id, first_hour::INT AS first_hour
    FROM (SELECT site_id, order_hour, unnest(range(15)) AS first_hour FROM current_orders)
    GROUP BY site_id, first_hour
    QUALIFY row_number() OVER (
        PARTITION BY site_id
        ORDER BY count(*) FILTER (order_hour BETWEEN first_hour AND first_hour + 9) DESC, first_hour DESC
    ) = 1
), days AS (
    SELECT site_id, ts::DATE AS local_date, first_hour,
           sum(rain::DECIMAL(18, 6)) FILTER (hour(ts) BETWEEN first_hour AND first_hour + 9) AS own,
           sum(rain::DECIMAL(18, 6)) FILTER (hour(ts) >= 14) AS standard
    FROM weather_latest JOIN busiest USING (site_id)
    GROUP BY ALL
), labelled AS (
    SELECT *, list_transform(
               [round(own, 2), round(standard, 2)],
               lambda mm: CASE WHEN mm = 0 THEN 'Tidak Hujan' WHEN mm <= 2 THEN 'Hujan Ringan'
                               WHEN mm <= 5 THEN 'Hujan Sedang' WHEN mm > 5 THEN 'Hujan Lebat' END
           ) AS categories
    FROM days
)
SELECT site_id, local_date, first_hour, round(own, 2)::DOUBLE AS own_rain, round(standard, 2)::DOUBLE AS standard_rain,
       categories[1] AS own_category, categories[2] AS standard_category
FROM labelled
