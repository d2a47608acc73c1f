-- The stream ends in the same table as the batch job.
-- uses: revenue_refresh
SELECT * FROM revenue_refresh
