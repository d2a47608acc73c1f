"""Wall-clock arithmetic on `timestamp_ntz`.

Spark's `date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone, which shifts
timestamps around daylight saving transitions. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    hour,
    lit,
    replace,
    substring,
    trunc,
    unix_date,
    unix_seconds,
)

from tillcast.functions.columns import ColumnOrName, column

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600

# Fallback for shops with no time zone configured.
DEFAULT_TIME_ZONE = "Asia/Jakarta"

# The shops trade from 14:00 to 23:59, so only weather in these hours is compared with revenue.
TRADING_HOURS = range(14, 24)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr("INTERVAL 1 SECOND") * seconds


def truncate_to_date(moment: ColumnOrName) -> Column:
    return column(moment).cast("date")


def truncate_to_month(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(truncate_to_date(moment), "month")


def in_trading_hours(moment: ColumnOrName, hours: range = TRADING_HOURS) -> Column:
    return hour(moment).between(hours[0], hours[-1])


def to_epoch_hours(moment: ColumnOrName) -> Column:
    """Return whole hours since the epoch, so consecutive hours map to consecutive integers."""
    return unix_date(truncate_to_date(moment)).cast("long") * HOURS_PER_DAY + hour(
        moment
    )


def from_epoch_hours(epoch_hours: ColumnOrName) -> Column:
    return from_epoch_seconds(column(epoch_hours) * SECONDS_PER_HOUR)


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_hours(to_epoch_hours(moment))


def is_on_the_hour(moment: ColumnOrName) -> Column:
    return column(moment) == hour_start(moment)


def to_epoch_seconds(moment: ColumnOrName) -> Column:
    """Return whole seconds since the epoch."""
    return (column(moment) - _epoch()).cast("long")


def from_epoch_seconds(epoch_seconds: ColumnOrName) -> Column:
    return _epoch() + seconds_interval(column(epoch_seconds))


def to_local_timestamp(instant: ColumnOrName, time_zone: Column) -> Column:
    """Convert an instant to local time in `time_zone`, truncated to the second."""
    return convert_timezone(
        lit("UTC"), time_zone, from_epoch_seconds(unix_seconds(instant))
    )


def format_iso_minute(moment: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm`, dropping the seconds."""
    return replace(substring(column(moment).cast("string"), 1, 16), lit(" "), lit("T"))


def format_year_month(moment: ColumnOrName) -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return substring(truncate_to_date(moment).cast("string"), 1, 7)
