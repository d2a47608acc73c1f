-- Each holiday against the same weekday in the four weeks on either side.
WITH days AS (
    SELECT * FROM revenue_daily JOIN calendar_days USING (local_date) WHERE revenue IS NOT NULL
)
SELECT h.site_id, h.local_date, h.day_note, h.is_collective_leave, h.revenue, count(b.revenue) AS baseline_days,
       avg(b.revenue) AS baseline_revenue, h.revenue / nullif(avg(b.revenue), 0) AS uplift_ratio
FROM days h
LEFT JOIN days b
  ON b.site_id = h.site_id AND NOT b.is_public_holiday AND abs(b.local_date - h.local_date) IN (7, 14, 21, 28)
WHERE h.is_public_holiday
GROUP BY h.site_id, h.local_date, h.day_note, h.is_collective_leave, h.revenue
