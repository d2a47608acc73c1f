"""Access the named tables in a data directory that queries and reports read."""

from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.sources import filesystem, layouts
from tillcast.sources.layouts import Layout
from tillcast.sources.stored import StoredTable

LAYOUTS = {
    "sites": Layout(schemas.SITES),
    "weather_codes": Layout(schemas.WEATHER_CODES),
    "holidays": Layout(schemas.HOLIDAYS),
    "forecast_payloads": Layout(schemas.FORECAST_PAYLOADS),
    "order_exports": Layout(schemas.ORDER_EXPORTS),
    "export_lines": Layout(schemas.EXPORT_LINES),
    "weather_archive": layouts.WEATHER_ARCHIVE,
    "revenue_staged": layouts.REVENUE_STAGED,
    "calendar_staged": layouts.CALENDAR_STAGED,
    "weather_hourly": layouts.WEATHER_HOURLY,
    "revenue_daily": layouts.REVENUE_DAILY,
    "calendar_days": layouts.CALENDAR_DAYS,
}

# Row keys of the tables whose text is highly compressible and expensive to parse.
_REPARTITION_KEYS = {
    "forecast_payloads": ("fetch_id",),
    "export_lines": ("export_id", "line_no"),
}


def repartition_small_scan(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan across all cores if it would leave most of them idle. Large scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_cols)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`: `<name>.parquet` if it exists, otherwise `<name>` as the jobs write it."""
    parquet_path = f"{data_dir}/{name}.parquet"
    return (
        parquet_path if filesystem.exists(spark, parquet_path) else f"{data_dir}/{name}"
    )


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Like `table_path`, but return None if the table does not exist."""
    path = table_path(spark, data_dir, name)
    return path if filesystem.exists(spark, path) else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema. Raises FileNotFoundError if it is missing."""
    path = find_table(spark, data_dir, name)
    layout = LAYOUTS[name]
    if path is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    if not path.endswith(".parquet"):
        return StoredTable(spark, path, layout).read()
    df = spark.read.schema(layout.schema).parquet(path)
    return (
        repartition_small_scan(df, *_REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def copy_table(spark: SparkSession, data_dir: str, name: str, target_dir: str) -> str:
    """Copy a table into `target_dir` for a job to modify, and return the path of the copy."""
    target_table = StoredTable(spark, f"{target_dir}/{name}", LAYOUTS[name])
    target_table.overwrite(read_table(spark, data_dir, name))
    return target_table.path
