"""Row-level merge operations on stored tables. Each reads and rewrites only the affected partitions.

Inputs are evaluated more than once, so checkpoint expensive ones with `pinned`.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillcast.functions.clock import truncate_to_date, truncate_to_month
from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.ranking import keep_latest_row
from tillcast.sources.stored import Marks, StoredTable


def insert_if_absent(table: StoredTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Append rows whose key is not in the table. Matching is null-safe, and keys must not change partition."""
    if table.exists:
        df = df.join(
            _distinct_keys(table.read(table.parts_of(df)), keys),
            _null_safe_join_condition(keys),
            "left_anti",
        )
    table.append(df)


def upsert(table: StoredTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert `df`, replacing existing rows with the same key. Keys must not change partition."""
    replace_keys(table, df, df, keys)


def replace_keys(
    table: StoredTable,
    df: DataFrame,
    delete_keys_df: DataFrame,
    keys: Sequence[str],
    metadata: Marks | None = None,
) -> None:
    """Delete existing rows whose key appears in `delete_keys_df`, and insert `df`."""
    _replace_groups(
        table,
        delete_keys_df,
        {key: col(key) for key in keys},
        table.layout.period_by,
        df,
        metadata,
    )


def upsert_latest(
    table: StoredTable, df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Upsert the latest version of each key regardless of arrival order. Return the updated partitions' rows."""
    partitions = table.parts_of(df)
    combined_df = table.read(partitions).union(df.select(table.layout.schema.names))
    table.replace_parts(partitions, keep_latest_row(combined_df, keys, version_cols))
    return table.read(partitions)


def replace_days(table: StoredTable, df: DataFrame, days_df: DataFrame) -> None:
    """Delete all rows for `days_df` (`site_id`, `local_date`), including days absent from `df`, and insert `df`."""
    key_exprs = {
        "site_id": col("site_id"),
        "local_date": truncate_to_date(table.layout.period_by),
    }
    _replace_groups(table, days_df, key_exprs, "local_date", df)


def replace_months(
    table: StoredTable, df: DataFrame, months_df: DataFrame | None = None
) -> None:
    """Overwrite each site-month present in `df`, in a table partitioned by month.

    If the site-months are known, pass them as `months_df` (`site_id`, `month_start`) to evaluate `df` only once.
    """
    key_exprs = {
        "site_id": col("site_id"),
        "month_start": truncate_to_month(table.layout.period_by),
    }
    _replace_groups(
        table,
        df.withColumns(key_exprs) if months_df is None else months_df,
        key_exprs,
        "month_start",
        df,
    )


def _replace_groups(
    table: StoredTable,
    groups_df: DataFrame,
    key_exprs: Mapping[str, Column],
    date_col: str | None,
    df: DataFrame,
    metadata: Marks | None = None,
) -> None:
    """Replace groups with `df`. `key_exprs` maps each key column of `groups_df` to its expression on stored rows."""
    if not table.exists:
        table.append(df, metadata)
        return
    partitions = table.parts_of(groups_df, date_col)
    columns = table.layout.schema.names
    delete_keys_df = broadcast_if_small(
        _distinct_keys(groups_df, key_exprs), sum(partitions.values())
    )
    retained_df = (
        table.read(partitions)
        .withColumns(dict(key_exprs))
        .join(delete_keys_df, _null_safe_join_condition(key_exprs), "left_anti")
    )
    table.replace_parts(
        partitions, retained_df.select(columns).union(df.select(columns)), metadata
    )


def _distinct_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    return df.select(*[col(key).alias(f"_other_{key}") for key in keys]).distinct()


def _null_safe_join_condition(keys: Iterable[str]) -> list[Column]:
    return [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
