"""Explicit schemas for inputs and stored tables. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType(
        [field for base_schema in base_schemas for field in base_schema] + extra_fields
    )


MEASURES = ("temperature", "feels_like", "humidity", "wind", "rain", "cloud")
LABELS = ("weather_condition", "weather_description")
CALENDAR_FLAGS = (
    "is_day_off",
    "is_weekend",
    "is_public_holiday",
    "is_collective_leave",
)

READING = schema(
    temperature=DOUBLE,
    feels_like=DOUBLE,
    humidity=DOUBLE,
    weather_condition=TEXT,
    weather_description=TEXT,
    wind=DOUBLE,
    rain=DOUBLE,
    cloud=DOUBLE,
)

# Lookups

SITES = schema(
    site_id=LONG,
    site_name=TEXT,
    area=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    time_zone=TEXT,
    onboarded_on=DATE,
)
WEATHER_CODES = schema(
    weather_code=LONG, weather_condition=TEXT, weather_description=TEXT
)
HOLIDAYS = schema(local_date=DATE, holiday_name=TEXT)

# Raw input

FORECAST_PAYLOADS = schema(
    fetch_id=LONG,
    site_id=LONG,
    run_date=DATE,
    landed_at=TIMESTAMP_NTZ,
    http_status=INT,
    payload=TEXT,
)
WEATHER_ARCHIVE = schema(
    file_id=LONG,
    line_no=LONG,
    site_id=LONG,
    ts_text=TEXT,
    **dict.fromkeys(READING.names, TEXT)
)
NAMED_ARCHIVE = schema(
    file_id=LONG,
    line_no=LONG,
    site_name=TEXT,
    ts_text=TEXT,
    **dict.fromkeys(READING.names, TEXT)
)
ORDER_EXPORTS = schema(
    export_id=LONG,
    site_id=LONG,
    exported_at=TIMESTAMP_NTZ,
    file_name=TEXT,
    header_line=TEXT,
)
EXPORT_LINES = schema(export_id=LONG, line_no=LONG, site_id=LONG, line_text=TEXT)
REVENUE_STAGED = schema(
    batch_id=LONG, line_no=LONG, site_id=LONG, date_text=TEXT, revenue_text=TEXT
)
CALENDAR_STAGED = schema(
    line_no=LONG,
    date_text=TEXT,
    day_name=TEXT,
    **dict.fromkeys(CALENDAR_FLAGS, TEXT),
    day_note=TEXT
)

# Stored tables

WEATHER_HOURLY = schema(
    schema(reading_id=LONG, site_id=LONG, ts=TIMESTAMP_NTZ, run_date=DATE), READING
)
REVENUE_DAILY = schema(site_id=LONG, local_date=DATE, revenue=LONG)
CALENDAR_DAYS = schema(
    calendar_id=LONG,
    local_date=DATE,
    day_name=TEXT,
    **dict.fromkeys(CALENDAR_FLAGS, BOOLEAN),
    day_note=TEXT
)

# Views

SITE_DAY = schema(site_id=LONG, local_date=DATE)
WEATHER_SUMMARY = schema(
    avg_temp=DOUBLE,
    avg_feels_like=DOUBLE,
    avg_humidity=DOUBLE,
    avg_wind=DOUBLE,
    total_rain=DOUBLE,
    avg_cloud=DOUBLE,
    dominant_condition=TEXT,
    dominant_description=TEXT,
)
DAILY_WEATHER = schema(SITE_DAY, WEATHER_SUMMARY)
REVENUE_ANALYSIS = schema(
    REVENUE_DAILY,
    is_weekend=BOOLEAN,
    day_type=TEXT,
    is_day_off=BOOLEAN,
    day_note=TEXT,
    avg_temp=DOUBLE,
    avg_humidity=DOUBLE,
    avg_wind=DOUBLE,
    total_rain=DOUBLE,
    avg_cloud=DOUBLE,
    dominant_condition=TEXT,
    dominant_description=TEXT,
    rain_category=TEXT,
    temp_category=TEXT,
)
