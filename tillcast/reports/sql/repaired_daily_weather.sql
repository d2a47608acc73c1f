-- Daily weather over only the newest row of each hour.
-- uses: weather_latest
-- like: daily_weather with weather_latest for weather_hourly
