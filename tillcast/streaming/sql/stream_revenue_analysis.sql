-- The stream ends in the same rows as the view.
-- uses: revenue_analysis
SELECT * FROM revenue_analysis
