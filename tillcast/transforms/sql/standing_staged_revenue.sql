-- The staged lines that stand after all accepted batches are loaded.
-- uses: typed_staged_revenue, staged_revenue_validation
SELECT site_id, local_date, month_start, revenue
FROM typed_staged_revenue JOIN staged_revenue_validation USING (batch_id)
WHERE accepted
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY site_id, month_start)
    AND line_no = max(line_no) OVER (PARTITION BY batch_id, site_id, local_date)
