"""Build forecast requests for sites, and validate, flatten and decode the responses into hourly rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    date_add,
    datediff,
    element_at,
    exists,
    explode,
    format_string,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast import schemas
from tillcast.functions.clock import (
    DEFAULT_TIME_ZONE,
    truncate_to_date,
    in_trading_hours,
)
from tillcast.functions.exact import from_millionths, to_millionths
from tillcast.functions.text import non_finite_to_null, parse_minute
from tillcast.operators.evaluation import with_columns_once
from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.series import with_date_spine

# A forecast covers its run date and this many days after it.
DAYS_AHEAD = 14

# Hourly variables to request from the forecast service, mapped to their output column names.
VARIABLES = {
    "temperature_2m": "temperature",
    "apparent_temperature": "feels_like",
    "relative_humidity_2m": "humidity",
    "weather_code": "weather_code",
    "wind_speed_10m": "wind",
    "precipitation": "rain",
    "cloud_cover": "cloud",
}

# Default labels for weather codes that are null or missing from the lookup table.
UNKNOWN_CONDITION = "Unknown"
UNKNOWN_DESCRIPTION = "Tidak Diketahui"

_HOURLY_SCHEMA = f"struct<time: array<string>, {', '.join(f'{name}: array<double>' for name in VARIABLES)}>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}


def filter_sites_with_coordinates(sites: DataFrame) -> DataFrame:
    return sites.filter(col("latitude").isNotNull() & col("longitude").isNotNull())


def forecast_requests(
    sites: DataFrame, first_run: date, last_run: date | None = None
) -> DataFrame:
    """Build one request per geocoded site and run date. Ignores the current time, so any date can be backfilled."""
    runs = with_date_spine(
        filter_sites_with_coordinates(sites),
        lit(first_run),
        lit(last_run or first_run),
        "run_date",
    )
    return runs.select(
        "site_id",
        "run_date",
        "latitude",
        "longitude",
        coalesce("time_zone", lit(DEFAULT_TIME_ZONE)).alias("time_zone"),
        col("run_date").cast("string").alias("start_date"),
        date_add("run_date", DAYS_AHEAD).cast("string").alias("end_date"),
        lit(list(VARIABLES)).alias("hourly"),
    )


def covered_dates() -> Column:
    """Return an array of all dates in the forecast horizon, including those with no hourly data."""
    return array(
        *[date_add("run_date", lead_days) for lead_days in range(DAYS_AHEAD + 1)]
    )


def deduplicate_fetches(payloads: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by `fetch_id`."""
    return payloads.dropDuplicates(["fetch_id"])


def validate_payloads(payloads: DataFrame, keep_bodies: bool = False) -> DataFrame:
    """Parse each response once and add its validation `outcome` and the parsed `hourly` and `times` columns.

    The outcome is `ok` or the first failed check: `http_error`, `bad_json`, `missing_array`, `unequal_lengths`
    or `bad_time`. Unless `keep_bodies` is set, `payload` is retained only for failed responses.
    """
    is_object = (
        _has_valid_sentinels(col("_envelope")) & get("_envelope.bodies", 1).isNotNull()
    )
    hourly = get("_envelope.bodies", 1)["hourly"]
    parsed = _with_envelope(payloads).withColumns(
        {"hourly": hourly, "times": transform(hourly["time"], parse_minute)}
    )

    lengths = [
        zeroifnull(array_size(col("hourly")[name])) for name in ("time", *VARIABLES)
    ]
    outcome = (
        when(~col("http_status").eqNullSafe(200), "http_error")
        .when(~is_object.eqNullSafe(True), "bad_json")
        .when(least(*lengths) == 0, "missing_array")
        .when(least(*lengths) != greatest(*lengths), "unequal_lengths")
        .when(exists("times", isnull), "bad_time")
        .when(truncate_to_date(array_min("times")) < col("run_date"), "bad_time")
        .when(
            truncate_to_date(array_max("times")) > date_add("run_date", DAYS_AHEAD),
            "bad_time",
        )
        .otherwise("ok")
    )
    validated = with_columns_once(parsed, outcome=outcome).drop("_envelope", "_seal")
    return (
        validated
        if keep_bodies
        else validated.withColumn("payload", when(~is_ok(), col("payload")))
    )


def _with_envelope(payloads: DataFrame) -> DataFrame:
    """Parse each body wrapped in a JSON array, between two sentinels that contain a hash of the body.

    Spark's parsers stop after the first value and would ignore trailing content. A body that closes the array
    early cannot forge the sentinels. The fast typed parser cannot distinguish malformed JSON from a type mismatch,
    so the few bodies it rejects are reparsed as a variant or, since variants reject duplicate keys, as a string.
    """
    sentinel = format_string('{"seal":%d}', "_seal")
    json_text = concat(
        lit('{"bodies":['), sentinel, lit(","), "payload", lit(","), sentinel, lit("]}")
    )
    hashed = with_columns_once(payloads, _seal=xxhash64("payload"))
    parsed = with_columns_once(
        hashed,
        _envelope=from_json(
            json_text, _envelope_schema(_HOURLY_SCHEMA), _STRICT_JSON_OPTIONS
        ),
    )
    as_variant = try_variant_get(
        try_parse_json(json_text), "$", _envelope_schema(_HOURLY_SCHEMA)
    )
    well_formed = F.filter(
        array(from_json(json_text, _envelope_schema("string"), _STRICT_JSON_OPTIONS)),
        _is_well_formed,
    )
    typed_bodies = transform(
        get(well_formed, 0)["bodies"],
        lambda body: body.withField(
            "hourly", from_json(body["hourly"], _HOURLY_SCHEMA)
        ),
    )
    fallback = coalesce(
        as_variant, struct(typed_bodies.alias("bodies"), lit("").alias("irregular"))
    )
    return parsed.withColumn(
        "_envelope",
        when(_is_well_formed(col("_envelope")), col("_envelope")).otherwise(fallback),
    )


def _envelope_schema(hourly_type: str) -> str:
    return f"struct<bodies: array<struct<seal: bigint, hourly: {hourly_type}>>, irregular: string>"


def _is_well_formed(envelope: Column) -> Column:
    return envelope["irregular"].isNull()


def _has_valid_sentinels(envelope: Column) -> Column:
    sentinels = envelope["bodies"]["seal"]
    return (
        (size(sentinels) == 3)
        & (get(sentinels, 0) == col("_seal"))
        & (get(sentinels, 2) == col("_seal"))
    )


def is_ok() -> Column:
    return col("outcome") == "ok"


def validation_report(validated: DataFrame) -> DataFrame:
    """Return each response's validation outcome and, for valid responses, the hour count."""
    hour_count = when(is_ok(), size("times").cast("long"))
    return validated.select(
        "fetch_id", "site_id", "run_date", "outcome", hour_count.alias("hour_count")
    )


def flatten_hours(validated: DataFrame, keep_repeats: bool = True) -> DataFrame:
    """Explode each valid response into one row per array `position`, passing through its metadata columns.

    If `keep_repeats` is false, deduplicate timestamps within each response, keeping the last occurrence.
    """
    passthrough_columns = _passthrough_columns(validated)
    arrays = [
        col("hourly")[variable].alias(name) for variable, name in VARIABLES.items()
    ]
    forecasts = validated.filter(is_ok()).select(*passthrough_columns, "times", *arrays)
    positions = _all_positions() if keep_repeats else _last_positions()
    exploded = with_columns_once(forecasts, position=positions).withColumn(
        "position", explode("position")
    )
    return exploded.select(
        *passthrough_columns,
        "position",
        try_element_at("times", "position").alias("ts"),
        *[
            non_finite_to_null(try_element_at(name, "position")).alias(name)
            for name in VARIABLES.values()
        ],
    )


def _all_positions() -> Column:
    return sequence(lit(1), size("times"))


def _last_positions() -> Column:
    """Return the last position of each distinct value in `times`. Computed within the row to avoid a shuffle."""
    count = size("times")
    distinct_times = array_distinct("times")
    positions = transform(
        distinct_times,
        lambda ts: (count + 1 - array_position(reverse("times"), ts)).cast("int"),
    )
    return when(size(distinct_times) < count, positions).otherwise(_all_positions())


def _passthrough_columns(validated: DataFrame) -> list[str]:
    return [
        name
        for name in validated.columns
        if name not in ("payload", "outcome", "hourly", "times")
    ]


def decode_weather_codes(hourly: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace `weather_code` with its condition and description from the lookup table."""
    labelled = hourly.join(broadcast_if_small(codes), "weather_code", "left").drop(
        "weather_code"
    )
    return labelled.fillna(
        {
            "weather_condition": UNKNOWN_CONDITION,
            "weather_description": UNKNOWN_DESCRIPTION,
        }
    )


def forecast_hours(
    validated: DataFrame, codes: DataFrame, keep_repeats: bool = True
) -> DataFrame:
    """Return the decoded hourly rows of all valid responses, including every version of each hour."""
    decoded = decode_weather_codes(flatten_hours(validated, keep_repeats), codes)
    return decoded.select(
        "fetch_id", "position", "site_id", "run_date", "ts", *schemas.READING.names
    )


def forecast_day_rain(validated: DataFrame) -> DataFrame:
    """Compute exact trading-hours rainfall per valid response and covered date, or null if there are no readings.

    The sums are computed within each response's row, so this needs no shuffle and supports streaming DataFrames.
    """

    def get_trading_hour_rain(position: Column) -> Column:
        ts = element_at("times", position)
        rain = non_finite_to_null(element_at("hourly.precipitation", position))
        return when(
            in_trading_hours(ts),
            struct(
                truncate_to_date(ts).alias("day"), to_millionths(rain).alias("rain")
            ),
        )

    non_null_hours = F.filter(
        transform(_last_positions(), get_trading_hour_rain),
        lambda hour: hour["rain"].isNotNull(),
    )
    rainy_hours_on_date = F.filter(
        "_wet", lambda hour: hour["day"] == col("local_date")
    )
    total_millionths = aggregate(
        rainy_hours_on_date, lit(0.0), lambda acc, hour: acc + hour["rain"]
    )
    forecasts = with_columns_once(
        with_columns_once(validated.filter(is_ok()), _known=non_null_hours),
        _days=array_distinct("_known.day"),
        _wet=F.filter("_known", lambda hour: hour["rain"] != 0),
    )
    days = forecasts.select(
        *_passthrough_columns(validated),
        "_days",
        "_wet",
        explode(covered_dates()).alias("local_date"),
    )
    total_rain = when(
        array_contains("_days", col("local_date")), from_millionths(total_millionths)
    )
    return with_columns_once(days, total_rain=total_rain).drop("_days", "_wet")


def join_final_forecasts(
    validated: DataFrame, measures: tuple[str, ...] = schemas.MEASURES
) -> DataFrame:
    """Pair each hourly forecast made on an earlier day with the same-day forecast, as `final_<measure>` columns.

    Only a run's latest fetch of each hour is used, so window partitions are small: at most one row per lead day.
    """
    latest_per_run = (
        flatten_hours(validated, keep_repeats=False)
        .groupBy("site_id", "ts", "run_date")
        .agg(*[max_by(name, "fetch_id").alias(name) for name in measures])
    )
    lead_days = datediff(truncate_to_date("ts"), "run_date")
    window = Window.partitionBy("site_id", "ts")
    final_columns = [
        F.max(when(lead_days == 0, col(name))).over(window).alias(f"final_{name}")
        for name in measures
    ]
    paired = latest_per_run.select(
        "site_id",
        "run_date",
        "ts",
        lead_days.alias("lead_days"),
        *measures,
        *final_columns,
    )
    return paired.filter(col("lead_days") > 0)
