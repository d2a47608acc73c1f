"""Parse till exports with varying column layouts into typed orders.

Each export is a month-to-date snapshot, superseded by any later export of the same month. An export's month is
the latest month among its orders, regardless of its file name or the current date.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    hour,
    isnull,
    lit,
    lower,
    try_sum,
    when,
)

from tillcast.functions.clock import truncate_to_date, truncate_to_month
from tillcast.functions.columns import ColumnOrName
from tillcast.functions.text import (
    empty_to_null,
    extract_field,
    parse_header_names,
    parse_amount,
    parse_timestamp,
)
from tillcast.operators.evaluation import with_columns_once
from tillcast.operators.joins import fits_broadcast, join_lines_to_files
from tillcast.operators.ranking import keep_latest_version_rows, with_row_numbers

# Source column names in till exports. The first of `AMOUNT_COLUMNS` found in a header is used for the whole export.
DATE_COLUMN = "order date"
NUMBER_COLUMN = "order no"
TYPE_COLUMN = "order type"
AMOUNT_COLUMNS = ("net amount", "total amount")

SITE_MONTH = ["site_id", "month_start"]
SNAPSHOT_ORDER = ["exported_at", "export_id"]
SNAPSHOT = SITE_MONTH + SNAPSHOT_ORDER

_FIELD_POSITION_COLUMNS = ("_date", "_amount", "_number", "_type")
_LINE_CONTEXT_COLUMNS = [
    "export_id",
    "site_id",
    "exported_at",
    "usable",
    *_FIELD_POSITION_COLUMNS,
]


def export_headers(exports: DataFrame) -> DataFrame:
    """Add each export's normalised `column_names`, its `amount_column`, and a `usable` flag."""
    amount_column = coalesce(
        *[when(array_contains("column_names", name), name) for name in AMOUNT_COLUMNS]
    )
    is_usable = amount_column.isNotNull() & array_contains("column_names", DATE_COLUMN)
    headers = with_columns_once(exports, column_names=parse_header_names("header_line"))
    return headers.withColumns({"amount_column": amount_column, "usable": is_usable})


def with_field_positions(exports: DataFrame) -> DataFrame:
    """Add the header positions of the order date, amount, number and type fields to each export."""
    date_column = when(col("usable"), lit(DATE_COLUMN))
    names = (date_column, col("amount_column"), lit(NUMBER_COLUMN), lit(TYPE_COLUMN))
    return export_headers(exports).withColumns(
        dict(zip(_FIELD_POSITION_COLUMNS, map(_header_position, names), strict=True))
    )


def order_totals() -> list[Column]:
    """Return order count and revenue aggregations. On 64-bit overflow, the sum returns null instead of failing."""
    return [count("*").alias("order_count"), try_sum("amount").alias("revenue")]


def keep_latest_month(summaries: DataFrame) -> DataFrame:
    """Keep the rows of each export's latest month. A single order dated in a future month excludes all the others."""
    return keep_latest_version_rows(summaries, ["export_id"], ["month_start"])


def keep_latest_snapshots(summaries: DataFrame) -> DataFrame:
    """Filter the output of `keep_latest_month` to the latest export per site and month."""
    return keep_latest_version_rows(summaries, SITE_MONTH, SNAPSHOT_ORDER)


def number_snapshots(summaries: DataFrame) -> DataFrame:
    """Return one row per export in the output of `keep_latest_month`, with a `snapshot_no` per site and month."""
    return with_row_numbers(
        summaries.select(SNAPSHOT).distinct(), SITE_MONTH, SNAPSHOT_ORDER, "snapshot_no"
    )


@dataclass(frozen=True)
class TillExports:
    """Parses and aggregates orders from `exports` (one row per file) and `lines` (one row per line).

    Order timestamps are parsed as ISO 8601. `date_formats` lists additional Spark datetime patterns for tills that
    use other formats. Lines that already have the columns from `with_field_positions` are parsed without a join.
    """

    exports: DataFrame
    lines: DataFrame
    date_formats: Sequence[str] = ()

    @cached_property
    def export_count(self) -> int:
        return self.exports.count()

    def headers(self) -> DataFrame:
        return export_headers(self.exports)

    def unusable(self) -> DataFrame:
        """Return the exports whose header lacks an amount or date column, with the rejection `reason`."""
        reason = when(isnull("amount_column"), "no_amount_column").otherwise(
            "no_date_column"
        )
        return self.headers().filter(~col("usable")).withColumn("reason", reason)

    def read_lines(self, selected_exports: DataFrame | None = None) -> DataFrame:
        """Parse each line using its export's header. `ordered_at` is null for lines that are not orders.

        `selected_exports` (one row per `export_id`) limits parsing to those exports. Its columns are passed through.
        """
        if set(_LINE_CONTEXT_COLUMNS) <= set(self.lines.columns):
            lines = self.lines.select(*_LINE_CONTEXT_COLUMNS, "line_no", "line_text")
            files = selected_exports
        else:
            lines = self.lines.drop("site_id")
            files = with_field_positions(self.exports).select(_LINE_CONTEXT_COLUMNS)
            files = (
                files
                if selected_exports is None
                else files.join(selected_exports, "export_id")
            )
        if files is not None:
            lines = join_lines_to_files(
                lines, files, "export_id", fits_broadcast(self.export_count)
            )
        raw_fields = lines.withColumns(
            {name: extract_field("line_text", name) for name in _FIELD_POSITION_COLUMNS}
        )
        timestamped = with_columns_once(
            raw_fields, ordered_at=parse_timestamp("_date", self.date_formats)
        )
        return timestamped.withColumns(
            {
                "local_date": truncate_to_date("ordered_at"),
                "month_start": truncate_to_month("ordered_at"),
                "order_hour": hour("ordered_at"),
                "amount": parse_amount("_amount"),
                "order_no": empty_to_null("_number"),
                "order_type": lower(empty_to_null("_type")),
            }
        ).drop(*_FIELD_POSITION_COLUMNS)

    def orders(self, selected_exports: DataFrame | None = None) -> DataFrame:
        """Return the lines with a valid order timestamp, including duplicates. Unusable exports yield no rows."""
        return (
            self.read_lines(selected_exports)
            .filter(col("ordered_at").isNotNull())
            .drop("line_text")
        )

    def orders_in(self, export_months: DataFrame) -> DataFrame:
        """Return the orders that match the given (`export_id`, `month_start`) pairs."""
        orders = self.orders(export_months.withColumnRenamed("month_start", "_month"))
        return orders.filter(col("month_start") == col("_month")).drop("_month")

    def snapshot_summary(
        self, group_by: Sequence[ColumnOrName] = (), totals: Sequence[Column] = ()
    ) -> DataFrame:
        """Aggregate the orders in each export's latest month, using `order_totals` by default."""
        return keep_latest_month(
            self.orders().groupBy(*SNAPSHOT, *group_by).agg(*(totals or order_totals()))
        )

    def current_summary(
        self, group_by: Sequence[ColumnOrName] = (), totals: Sequence[Column] = ()
    ) -> DataFrame:
        """Aggregate the latest snapshot per site and month. Only aggregates are shuffled, never raw lines."""
        return keep_latest_snapshots(self.snapshot_summary(group_by, totals))

    def daily_revenue(self) -> DataFrame:
        """Return daily `revenue` for each export's latest month. Revenue is never summed across exports."""
        return self.snapshot_summary(["local_date"]).drop("order_count")


def _header_position(name: Column) -> Column:
    """Return the 1-based position of the first occurrence of `name` in the header, or 0 if it is absent."""
    return array_position("column_names", name).cast("int")
