"""Quarantine tables that store raw rejected records with a rejection reason, for correction and reprocessing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.operators.merges import insert_if_absent
from tillcast.schemas import LONG, TEXT, TIMESTAMP_NTZ, schema
from tillcast.sources.layouts import Layout
from tillcast.sources.stored import StoredTable
from tillcast.transforms.forecasts import is_ok

# Maps each kind of rejected record to its table layout and the deduplication key that makes reruns idempotent.
_QUARANTINE_TABLES = {
    "payloads": (
        Layout(schema(schemas.FORECAST_PAYLOADS, reason=TEXT), "run_date", "month"),
        ["fetch_id"],
    ),
    "archive_lines": (
        Layout(schema(schemas.WEATHER_ARCHIVE, reason=TEXT)),
        ["file_id", "line_no"],
    ),
    "named_archive_lines": (
        Layout(schema(schemas.NAMED_ARCHIVE, reason=TEXT)),
        ["file_id", "line_no"],
    ),
    "exports": (
        Layout(schema(schemas.ORDER_EXPORTS, reason=TEXT), "exported_at", "month"),
        ["export_id"],
    ),
    "export_lines": (
        Layout(
            schema(schemas.EXPORT_LINES, exported_at=TIMESTAMP_NTZ, reason=TEXT),
            "exported_at",
            "month",
        ),
        ["export_id", "line_no"],
    ),
    "revenue_batches": (
        Layout(
            schema(
                batch_id=LONG,
                line_count=LONG,
                invalid_dates=LONG,
                first_invalid_line=LONG,
                reason=TEXT,
            )
        ),
        ["batch_id"],
    ),
    "calendar_lines": (
        Layout(schema(schemas.CALENDAR_STAGED, reason=TEXT)),
        schemas.CALENDAR_STAGED.names,
    ),
}


@dataclass(frozen=True)
class Quarantine:
    """A directory with one table for each kind of rejected record."""

    spark: SparkSession
    folder: str

    def read(self, kind: str) -> DataFrame:
        return self._table(kind).read()

    def add(self, kind: str, rejected_df: DataFrame) -> None:
        """Append rejected rows, which must have a `reason` column. Rows already quarantined are skipped."""
        insert_if_absent(self._table(kind), rejected_df, _QUARANTINE_TABLES[kind][1])

    def add_failed_payloads(self, validated_df: DataFrame) -> None:
        self.add(
            "payloads",
            validated_df.filter(~is_ok()).withColumnRenamed("outcome", "reason"),
        )

    def _table(self, kind: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{kind}", _QUARANTINE_TABLES[kind][0]
        )
