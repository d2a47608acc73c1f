"""Helpers for building small test tables. All input data here and in the tests is synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.sources.literals import create_small_df
from tillcast.sources.tables import LAYOUTS
from tillcast.transforms.forecasts import VARIABLES

iso_date = date.fromisoformat
iso_datetime = datetime.fromisoformat


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, list(rows), StructType.fromDDL(schema))


def _to_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(LAYOUTS[table_name].schema)
    )


def table(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns missing from a record are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), LAYOUTS[table_name].schema
    )


def write_parquet_file(path: Path, table_name: str, records: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, records), path)
    return str(path)


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to `folder` as Parquet. Tables that are not provided are written empty."""
    for table_name in LAYOUTS:
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def write_text(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), newline="")
    return str(path)


def make_forecast_body(times: Sequence[str | None], **arrays: object) -> str:
    """Build a forecast JSON response body. Omitted variables default to 1 for every hour."""
    return json.dumps(
        {
            "hourly": {
                "time": times,
                **dict.fromkeys(VARIABLES, [1] * len(times)),
                **arrays,
            }
        }
    )


def response(
    fetch_id: int,
    run_date: str,
    payload: str | None,
    site_id: int = 1,
    status: int | None = 200,
) -> dict:
    return {
        "fetch_id": fetch_id,
        "site_id": site_id,
        "run_date": iso_date(run_date),
        "landed_at": iso_datetime(f"{run_date}T01:00"),
        "http_status": status,
        "payload": payload,
    }


def make_weather_reading(
    reading_id: int,
    ts: str | None,
    run_date: str = "2026-01-01",
    site_id: int = 1,
    **values: object,
) -> dict:
    return {
        "reading_id": reading_id,
        "site_id": site_id,
        "ts": ts and iso_datetime(ts),
        "run_date": iso_date(run_date),
        **values,
    }


def make_revenue_record(local_date: str, revenue: int | None, site_id: int = 1) -> dict:
    return {"site_id": site_id, "local_date": iso_date(local_date), "revenue": revenue}


def make_export_tables(
    *exports: tuple[int, int, str, Sequence[str | None]]
) -> dict[str, list[dict]]:
    """Build `order_exports` and `export_lines` records from (export_id, site_id, exported_at, lines) tuples."""
    return {
        "order_exports": [
            {
                "export_id": export_id,
                "site_id": site_id,
                "exported_at": iso_datetime(exported_at),
                "file_name": "",
                "header_line": lines[0],
            }
            for export_id, site_id, exported_at, lines in exports
        ],
        "export_lines": [
            {
                "export_id": export_id,
                "line_no": line_no,
                "site_id": site_id,
                "line_text": text,
            }
            for export_id, site_id, _, lines in exports
            for line_no, text in enumerate(lines[1:], 1)
        ],
    }
