-- The responses that the requests accept.
-- uses: forecast_fetch, forecast_validation
SELECT * FROM forecast_validation SEMI JOIN forecast_fetch USING (fetch_id)
