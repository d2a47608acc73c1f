-- Daily weather after only the accepted responses are loaded.
-- uses: fetched_weather
-- like: daily_weather with fetched_weather for weather_hourly
