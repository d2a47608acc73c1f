-- Exponential smoothing, one reported day per step of the recursion.
WITH RECURSIVE days AS (
    SELECT *, isodow(local_date) AS dow, row_number() OVER (PARTITION BY site_id ORDER BY local_date) AS step
    FROM revenue_daily WHERE revenue IS NOT NULL
), smoothed AS (
    SELECT site_id, local_date, revenue, step, NULL::DOUBLE AS expected_revenue, revenue::DOUBLE AS smoothed_level,
           [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS offsets
    FROM days WHERE step = 1
    UNION ALL
    SELECT d.site_id, d.local_date, d.revenue, d.step, s.smoothed_level + s.offsets[dow],
           s.smoothed_level + 0.2 * (d.revenue - s.smoothed_level - s.offsets[dow]),
           list_transform(s.offsets, lambda o, i: if(i = dow, o + 0.15 * (d.revenue - s.smoothed_level - o), o))
    FROM smoothed s JOIN days d ON d.site_id = s.site_id AND d.step = s.step + 1
)
SELECT * EXCLUDE (step, offsets) FROM smoothed
