-- Each run's last word on each hour.
-- uses: forecast_hours
SELECT *, (ts::DATE - run_date)::INT AS lead_days FROM forecast_hours
QUALIFY row_number() OVER (PARTITION BY site_id, run_date, ts ORDER BY fetch_id DESC, position DESC) = 1
