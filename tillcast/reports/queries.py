"""Entry points that run the audits and reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.reports import (
    blind_spots,
    calendar_effects,
    export_audits,
    forecast_skill,
    order_patterns,
    outlook,
    places,
    trends,
    weather_audits,
    weather_effects,
)
from tillcast.sources.tables import read_table, read_tables
from tillcast.transforms.folder import (
    load_revenue_analysis,
    load_validated_payloads,
    load_till_exports,
    load_daily_weather,
)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sites' weather or revenue feeds are stale or have never delivered data."""
    return weather_audits.feed_freshness(
        *read_tables(spark, data_dir, "sites", "weather_hourly", "revenue_daily")
    )


def weather_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing hours and extra, incomplete or invalid rows per site and day."""
    return weather_audits.weather_quality(read_table(spark, data_dir, "weather_hourly"))


def double_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose rainfall total is wrong because of duplicate hourly rows."""
    return weather_audits.double_load_impact(
        read_table(spark, data_dir, "weather_hourly")
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly temperature series per site, filling short gaps."""
    return weather_audits.fill_temperature_gaps(
        read_table(spark, data_dir, "weather_hourly")
    )


def analysis_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per site and month for which the analysis view falls back to default labels."""
    return blind_spots.analysis_blind_spots(load_revenue_analysis(spark, data_dir))


def calendar_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored calendar flags that conflict with the holiday list, and the revenue they mislabel."""
    return blind_spots.calendar_drift(
        *read_tables(spark, data_dir, "calendar_days", "holidays", "revenue_daily")
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that each file load would receive, insert, skip and reject."""
    input_tables = read_tables(
        spark, data_dir, "calendar_staged", "calendar_days", "revenue_staged"
    )
    return export_audits.load_counts(*input_tables, load_till_exports(spark, data_dir))


def export_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were voided, corrected or synced late between consecutive exports."""
    return export_audits.snapshot_changes(load_till_exports(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored daily revenue with the latest till exports."""
    stored = read_table(spark, data_dir, "revenue_daily")
    return export_audits.revenue_reconciliation(
        load_till_exports(spark, data_dir), stored
    )


def unknown_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecast weather codes that are missing from the lookup table, with their rainfall."""
    weather_codes = read_table(spark, data_dir, "weather_codes")
    return forecast_skill.unknown_weather_codes(
        load_validated_payloads(spark, data_dir), weather_codes
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error against the same-day forecast, by lead time in days and measure."""
    return forecast_skill.error_by_lead(load_validated_payloads(spark, data_dir))


def day_ahead_rain_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the day-ahead rain category matched the same-day forecast."""
    return forecast_skill.day_ahead_rain_skill(load_validated_payloads(spark, data_dir))


def weather_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's average weather by month and hour of day."""
    return places.weather_normals(
        *read_tables(spark, data_dir, "weather_hourly", "sites")
    )


def weather_bucket_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's approximate quartiles of daily temperature and rainfall."""
    return places.weather_quartiles(
        load_daily_weather(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def nearest_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather on revenue days from the nearest site."""
    revenue, sites = read_tables(spark, data_dir, "revenue_daily", "sites")
    return places.impute_weather_from_nearest_site(
        revenue, load_daily_weather(spark, data_dir), sites
    )


def forecast_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring sites into zones that can share one forecast request."""
    return places.forecast_zones(read_table(spark, data_dir, "sites"))


def revenue_factor_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day type, rain and temperature, with all subtotals."""
    return weather_effects.factor_cube(load_revenue_analysis(spark, data_dir))


def revenue_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's revenue by dominant weather condition."""
    revenue = read_table(spark, data_dir, "revenue_daily")
    return weather_effects.revenue_by_condition(
        revenue, load_daily_weather(spark, data_dir)
    )


def rain_effect_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue impact of each rain category per site."""
    return weather_effects.rain_effect_by_site(load_revenue_analysis(spark, data_dir))


def weather_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between revenue and each weather measure per site."""
    revenue = read_table(spark, data_dir, "revenue_daily")
    return weather_effects.weather_revenue_correlation(
        revenue, load_daily_weather(spark, data_dir)
    )


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top five and bottom five days by revenue."""
    return weather_effects.top_revenue_days(load_revenue_analysis(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose revenue is an outlier for the site."""
    return weather_effects.revenue_anomalies(load_revenue_analysis(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's mean revenue per weekday, excluding public holidays."""
    return calendar_effects.weekday_profile(
        *read_tables(spark, data_dir, "revenue_daily", "calendar_days")
    )


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's revenue with the same weekday in the surrounding weeks."""
    return calendar_effects.holiday_uplift(
        *read_tables(spark, data_dir, "revenue_daily", "calendar_days")
    )


def holiday_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative revenue from three days before to three days after a public holiday."""
    return calendar_effects.holiday_proximity(
        *read_tables(spark, data_dir, "revenue_daily", "calendar_days")
    )


def day_off_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's revenue per run of consecutive days off."""
    return calendar_effects.day_off_runs(
        *read_tables(spark, data_dir, "revenue_daily", "calendar_days")
    )


def revenue_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's rolling revenue trends."""
    return trends.rolling_trend(read_table(spark, data_dir, "revenue_daily"))


def revenue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with missing revenue for each site."""
    return trends.revenue_gaps(
        *read_tables(spark, data_dir, "revenue_daily", "calendar_days")
    )


def monthly_site_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's monthly revenue, growth and rank within its area."""
    return trends.monthly_site_ranking(
        *read_tables(spark, data_dir, "revenue_daily", "sites")
    )


def weather_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather and holidays for upcoming days, with each site's mean revenue on comparable days."""
    revenue, holidays = read_tables(spark, data_dir, "revenue_daily", "holidays")
    return outlook.weather_outlook(
        load_daily_weather(spark, data_dir), revenue, holidays
    )


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each upcoming day, find the site's five past days with the most similar weather."""
    return outlook.similar_days(
        load_daily_weather(spark, data_dir),
        read_table(spark, data_dir, "revenue_daily"),
    )


def hourly_orders_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order count and revenue to the weather for each trading hour."""
    hourly_weather = read_table(spark, data_dir, "weather_hourly")
    return order_patterns.hourly_orders_weather(
        load_till_exports(spark, data_dir), hourly_weather
    )


def order_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's order volume and revenue by weekday and hour."""
    return order_patterns.order_hour_profile(load_till_exports(spark, data_dir))


def own_hours_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily rainfall in each site's inferred trading hours with that in the standard trading hours."""
    return order_patterns.own_hours_rain(
        load_till_exports(spark, data_dir),
        read_table(spark, data_dir, "weather_hourly"),
    )


def order_type_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of dine-in, take-away and delivery orders by rain state at order time."""
    hourly_weather = read_table(spark, data_dir, "weather_hourly")
    return order_patterns.order_type_by_rain(
        load_till_exports(spark, data_dir), hourly_weather
    )


def rain_spell_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders before, during and after each run of consecutive wet hours."""
    hourly_weather = read_table(spark, data_dir, "weather_hourly")
    return order_patterns.rain_spell_orders(
        load_till_exports(spark, data_dir), hourly_weather
    )


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order amount quantiles per site and month."""
    return order_patterns.order_amount_quantiles(load_till_exports(spark, data_dir))


def distinct_order_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct order count across overlapping exports."""
    sites = read_table(spark, data_dir, "sites")
    return order_patterns.distinct_order_estimate(
        load_till_exports(spark, data_dir), sites
    )
