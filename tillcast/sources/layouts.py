"""Table storage layouts, including those of the tables shared by several jobs.

Weather is partitioned by week, because a forecast spans three weeks, and revenue by month, the unit that an export
overwrites. Both are also bucketed by site, so that loading a few sites does not rewrite the other buckets. Files
are sorted by site and time so that Parquet statistics allow data skipping on either.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trunc
from pyspark.sql.types import StructType

from tillcast import schemas

# CSV with a header and standard quoting, so that any text round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

Grain = Literal["week", "month"]
FileFormat = Literal["parquet", "csv"]


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order within files.

    The partition period is `period_by` truncated to `grain`, or its raw value if `grain` is unset. Without
    `period_by`, files are stored directly in the table's folder. With `by_site`, each period is also bucketed by
    the hash of `site_id`.
    """

    schema: StructType
    period_by: str | None = None
    grain: Grain | None = None
    order: tuple[str, ...] = ()
    file_format: FileFormat = "parquet"
    by_site: bool = False

    def period(self, col_name: str | None = None) -> Column:
        value = col(col_name or self.period_by) if self.period_by else lit(None)
        period = trunc(value.try_cast("date"), self.grain) if self.grain else value
        return coalesce(period.cast("string"), lit("none"))

    @property
    def options(self) -> dict[str, str]:
        return CSV_OPTIONS if self.file_format == "csv" else {}


def site_partitioned_layout(
    schema: StructType, date_col: str, grain: Grain, file_format: FileFormat = "parquet"
) -> Layout:
    """Build a layout partitioned by period and bucketed by site, for tables that grow along both dimensions."""
    return Layout(
        schema, date_col, grain, ("site_id", date_col), file_format, by_site=True
    )


WEATHER_HOURLY = site_partitioned_layout(schemas.WEATHER_HOURLY, "ts", "week")
REVENUE_DAILY = site_partitioned_layout(schemas.REVENUE_DAILY, "local_date", "month")
CALENDAR_DAYS = Layout(schemas.CALENDAR_DAYS, order=("local_date",))

WEATHER_ARCHIVE = site_partitioned_layout(
    schemas.WEATHER_ARCHIVE, "ts_text", "week", "csv"
)
REVENUE_STAGED = Layout(
    schemas.REVENUE_STAGED, order=("batch_id", "line_no"), file_format="csv"
)
CALENDAR_STAGED = Layout(schemas.CALENDAR_STAGED, order=("line_no",), file_format="csv")
