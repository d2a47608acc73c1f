-- Daily weather after every good response is loaded.
-- uses: weather_refresh
-- like: daily_weather with weather_refresh for weather_hourly
