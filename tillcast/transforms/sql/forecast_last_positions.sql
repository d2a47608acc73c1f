-- The decoded hours, with only the last position of a time that a response repeats.
-- uses: forecast_hours
SELECT * FROM forecast_hours
QUALIFY position = max(position) OVER (PARTITION BY fetch_id, ts)
