-- The analysis view over the three refreshed tables.
-- uses: refreshed_daily_weather, revenue_refresh, calendar_refresh
-- like: revenue_analysis with refreshed_daily_weather for daily_weather, revenue_refresh for revenue_daily,
--       calendar_refresh for calendar_days
