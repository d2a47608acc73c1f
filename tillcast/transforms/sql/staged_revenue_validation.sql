-- The faults of each staged batch.
-- uses: typed_staged_revenue
SELECT batch_id, count(*) AS line_count, count(*) - count(local_date) AS invalid_dates,
       min(line_no) FILTER (local_date IS NULL) AS first_invalid_line,
       count(local_date) - count(DISTINCT (site_id, local_date)) FILTER (local_date IS NOT NULL) AS repeated_dates,
       count(DISTINCT month_start) AS month_count, count(*) - count(revenue) AS unreadable_amounts,
       count(*) = count(local_date) AS accepted
FROM typed_staged_revenue
GROUP BY batch_id
