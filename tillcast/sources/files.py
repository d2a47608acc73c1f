"""Read input files: forecast responses, till exports and CSV files with headers.

If a file has no column for an id, the id is extracted from its path, as in `site_id=7/export_id=120.csv`. Failing
that, a synthetic file id is generated. Site ids are never generated: a file with no site requires `default_site`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bool_or,
    coalesce,
    col,
    create_map,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    substring_index,
    transform,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillcast import schemas
from tillcast.functions.clock import DEFAULT_TIME_ZONE, to_local_timestamp
from tillcast.functions.text import parse_header_names
from tillcast.operators.evaluation import pinned
from tillcast.operators.ranking import with_exclusive_prefix_sum
from tillcast.sources import filesystem, text_files
from tillcast.sources.swap import complete_pending_swap
from tillcast.sources.tables import find_table, read_tables, repartition_small_scan
from tillcast.transforms.archive import with_named_sites
from tillcast.transforms.orders import TillExports, with_field_positions

# Maps the Indonesian headers that input CSV files may use to canonical column names.
HEADER_ALIASES = {
    "waktu": "ts_text",
    "kota": "site_name",
    "suhu": "temperature",
    "suhu_terasa": "feels_like",
    "kelembapan": "humidity",
    "kondisi": "weather_condition",
    "deskripsi": "weather_description",
    "kecepatan_angin": "wind",
    "curah_hujan": "rain",
    "cloudiness": "cloud",
    "tanggal": "date_text",
    "total_pendapatan": "revenue_text",
    "nama_hari": "day_name",
    "is_libur": "is_day_off",
    "is_libur_nasional": "is_public_holiday",
    "is_cuti_bersama": "is_collective_leave",
    "keterangan": "day_note",
}

_KEY_BITS = 30


def read_payloads(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed forecast responses from `parquet` or `json` lines, one record per response."""
    _require_path_exists(spark, path)
    return repartition_small_scan(
        spark.read.load(path, file_format, schemas.FORECAST_PAYLOADS, mode="FAILFAST"),
        "fetch_id",
    )


def read_exports(
    spark: SparkSession,
    path: str,
    date_formats: Sequence[str] = (),
    default_site: int | None = None,
) -> TillExports:
    """Read till exports from the `order_exports` and `export_lines` tables at `path`, falling back to raw files."""
    _require_path_exists(spark, path)
    if find_table(spark, path, "order_exports"):
        return TillExports(
            *read_tables(spark, path, "order_exports", "export_lines"), date_formats
        )
    return read_till_files(spark, [path], date_formats, default_site)


def read_till_files(
    spark: SparkSession,
    paths: Sequence[str],
    date_formats: Sequence[str] = (),
    default_site: int | None = None,
) -> TillExports:
    """Read raw till export files.

    `exported_at` is the file's modification time. `export_id` depends only on its path and content.
    """

    def with_export_metadata(df: DataFrame) -> DataFrame:
        columns = {
            "export_id": coalesce(extract_id_from_path("export_id"), _file_key()),
            "site_id": coalesce(extract_id_from_path("site_id"), lit(default_site)),
            "exported_at": to_local_timestamp("written_at", lit(DEFAULT_TIME_ZONE)),
            "file_name": substring_index("path", "/", -1),
        }
        return df.withColumns(columns).withColumnRenamed("header", "header_line")

    scans = text_files.scan_files(spark, paths)
    files = text_files.summarize_files(scans)
    export_metadata = with_export_metadata(files)
    _require_site_ids(export_metadata)
    _require_unique_file_ids(export_metadata, "export_id")
    lines = text_files.read_text_lines(
        scans, files, lambda df: with_field_positions(with_export_metadata(df))
    )
    exports = export_metadata.select(schemas.ORDER_EXPORTS.names)
    return TillExports(
        exports, lines.withColumnRenamed("record", "line_text"), date_formats
    )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    default_site: int | None = None,
    sites: DataFrame | None = None,
) -> DataFrame:
    """Read the columns of `schema` from CSV files by header name. Extra columns are ignored; missing ones are null.

    Site names are resolved through `sites`. If `schema` has a `file_key`, it identifies each file by its explicit id,
    or else by a hash of its path and content, whereas a synthetic id increases with the modification time. Raises
    FileNotFoundError if there is nothing to read, and ValueError if a row's site cannot be determined.
    """
    if isinstance(paths, str):
        complete_pending_swap(spark, paths)
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not any(filesystem.has_data(spark, path) for path in paths):
        raise FileNotFoundError(", ".join(paths))
    aliases = create_map(
        *[lit(name) for pair in HEADER_ALIASES.items() for name in pair]
    )
    canonical_names = transform(
        parse_header_names("header", ","), lambda name: coalesce(aliases[name], name)
    )
    files = text_files.summarize_files(text_files.scan_files(spark, paths)).withColumn(
        "header", canonical_names
    )
    min_header, max_header, max_columns, is_multiline = files.agg(
        F.min("header"),
        F.max("header"),
        F.max(size("header")),
        bool_or("has_open_quote"),
    ).first()

    id_col = "batch_id" if "batch_id" in schema.names else "file_id"
    use_fast_path = min_header == max_header and {
        id_col,
        "line_no",
        "site_id",
    }.intersection(schema.names) <= set(min_header or ())
    raw_schema = schemas.schema(
        **{f"field_{n}": schemas.TEXT for n in range(max_columns or 1)}
    )
    options = {
        "escape": '"',
        "multiLine": bool(is_multiline),
        "maxColumns": max(20_480, 2 * len(raw_schema)),
    }
    raw_df = spark.read.csv(
        paths, raw_schema, header=use_fast_path, recursiveFileLookup=True, **options
    )
    if not use_fast_path:
        return _parse_with_file_headers(
            raw_df, files, schema, id_col, default_site, sites
        )
    # Fast path: all files share a header and every row carries its own ids, so no per-file metadata is needed.
    column_map = {
        name: col(field)
        for name, field in reversed(
            list(zip(min_header, raw_schema.names, strict=True))
        )
    }
    column_map["file_key"] = column_map.get(id_col)
    return raw_df.select(
        *[
            column_map.get(f.name, lit(None)).try_cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def _parse_with_file_headers(
    raw_df: DataFrame,
    files: DataFrame,
    schema: StructType,
    id_col: str,
    default_site: int | None,
    sites: DataFrame | None,
) -> DataFrame:
    synthetic_id = shiftleft(unix_seconds("written_at"), _KEY_BITS) + _file_key() % (
        1 << _KEY_BITS
    )
    files = files.withColumns(
        {
            id_col: coalesce(extract_id_from_path(id_col), synthetic_id),
            "file_key": coalesce(extract_id_from_path(id_col), _file_key()),
            "site_id": extract_id_from_path("site_id"),
        }
    )
    _require_unique_file_ids(files.filter(~array_contains("header", id_col)), id_col)
    lines = text_files.with_line_numbers(raw_df, array(*raw_df.columns), files)

    def extract_field(name: str) -> Column:
        position = array_position(
            "header", id_col if name == "file_key" else name
        ).cast("int")
        value = get("record", position - 1)
        return (
            when(position > 0, value.try_cast("long")).otherwise(col(name))
            if name in lines.columns
            else value
        )

    selected_cols = dict.fromkeys([id_col, "site_name", *schema.names])
    lines = lines.select(
        "path", *[extract_field(name).alias(name) for name in selected_cols]
    )
    if "site_id" in schema.names:
        fallback_site_id = lit(default_site)
        if sites is not None:
            lines = with_named_sites(lines, sites)
            fallback_site_id = when(isnull("site_name"), fallback_site_id).otherwise(
                col("named_site")
            )
        lines = lines.withColumn("site_id", coalesce("site_id", fallback_site_id))
        _require_site_ids(lines)
    return (
        lines if id_col in schema.names else _renumber_lines_across_files(lines, id_col)
    ).select(schema.names)


def _renumber_lines_across_files(lines: DataFrame, id_col: str) -> DataFrame:
    """Offset each file's line numbers so that they continue from the previous file, in `id_col` order."""
    line_counts = pinned(lines.groupBy(id_col).agg(F.max("line_no").alias("length")))
    with_offsets = lines.join(
        with_exclusive_prefix_sum(line_counts, [], [id_col], col("length"), "shift"),
        id_col,
    )
    return with_offsets.withColumn("line_no", col("line_no") + col("shift"))


def extract_id_from_path(id_col: str) -> Column:
    return regexp_extract("path", rf"/{id_col}=(-?\d+)", 1).try_cast("long")


def _file_key() -> Column:
    return shiftrightunsigned(
        xxhash64(regexp_replace("path", ":/+", ":/"), "content_hash"), 1
    )


def _require_path_exists(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)


def _require_site_ids(df: DataFrame) -> None:
    if invalid_row := df.filter(isnull("site_id")).first():
        hint = (
            "put it under `site_id=<number>/`, or pass the site list or a default site"
        )
        raise ValueError(f"Cannot tell the site of all of {invalid_row.path}; {hint}.")


def _require_unique_file_ids(files: DataFrame, id_col: str) -> None:
    if duplicate := files.groupBy(id_col).count().filter(col("count") > 1).first():
        raise ValueError(
            f"Several files have {id_col} {duplicate[id_col]}; name each `{id_col}=<number>.csv`."
        )
