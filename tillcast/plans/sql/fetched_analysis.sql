-- The analysis view after fetching and the three loads.
-- uses: fetched_daily_weather, revenue_refresh, calendar_refresh
-- like: revenue_analysis with fetched_daily_weather for daily_weather, revenue_refresh for revenue_daily,
--       calendar_refresh for calendar_days
