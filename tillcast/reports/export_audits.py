"""Line count audits, snapshot diffs and revenue reconciliation for till exports and staged files."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from tillcast.functions.clock import truncate_to_date, truncate_to_month
from tillcast.functions.columns import all_not_null
from tillcast.operators.evaluation import pinned, run_concurrently, session_defaults
from tillcast.transforms import calendar, revenue
from tillcast.transforms.orders import (
    SITE_MONTH,
    SNAPSHOT,
    TillExports,
    keep_latest_month,
    keep_latest_snapshots,
    number_snapshots,
)
from tillcast.transforms.weather import SITE_DAY

# Approximate number of orders each task holds in memory when comparing snapshots.
ORDERS_PER_TASK = 1 << 18


def summarize_export_lines(exports: TillExports) -> DataFrame:
    """Count order lines by export and month and, in the same pass, keep each other line as its own `dropped` row."""
    reason = (
        when(col("usable"), "bad_date").otherwise("unusable_export").alias("reason")
    )
    dropped = when(
        isnull("ordered_at"),
        struct("line_no", "site_id", "line_text", "exported_at", reason),
    )
    return (
        exports.read_lines()
        .groupBy("export_id", "month_start", dropped.alias("dropped"))
        .agg(
            count("*").alias("lines"),
            count_if(col("amount") == 0).alias("zeros"),
            count_if(col("local_date") > truncate_to_date("exported_at")).alias(
                "future"
            ),
        )
    )


def dropped_lines(line_summary: DataFrame) -> DataFrame:
    """Return the lines from `summarize_export_lines` that produced no order, with the `reason`."""
    return line_summary.filter(isnotnull("dropped")).select("export_id", "dropped.*")


def export_audit(exports: TillExports, line_summary: DataFrame) -> DataFrame:
    """Report each export's status and how many of its lines were dropped, kept or dated before its latest month."""
    totals = [F.sum(name).alias(name) for name in ("lines", "zeros", "future")]
    monthly_counts = line_summary.groupBy("export_id", "month_start").agg(*totals)
    is_latest_month = col("month_start") == col("own_month")
    count_exprs = {
        "line_count": F.sum("lines"),
        "dropped_lines": F.sum(when(isnull("month_start"), col("lines"))),
        "kept_lines": F.sum(when(is_latest_month, col("lines"))),
        "earlier_lines": F.sum(when(~is_latest_month, col("lines"))),
        "zero_amounts": F.sum(when(is_latest_month, col("zeros"))),
        "future_lines": F.sum("future"),
    }
    export_counts = (
        monthly_counts.withColumn(
            "own_month", F.max("month_start").over(Window.partitionBy("export_id"))
        )
        .groupBy("export_id")
        .agg(
            F.max("month_start").alias("month_start"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
    )
    audited = pinned(
        exports.headers()
        .join(export_counts, "export_id", "left")
        .select(*SNAPSHOT, "usable", *count_exprs)
        .fillna(0)
    )
    latest_exports = keep_latest_snapshots(audited).select(
        "export_id", lit(True).alias("is_newest")
    )
    status = (
        when(~col("usable"), "unusable")
        .when(isnull("month_start"), "empty")
        .when(col("is_newest"), "current")
        .otherwise("superseded")
    )
    return audited.join(latest_exports, "export_id", "left").select(
        "export_id", "site_id", status.alias("status"), "month_start", *count_exprs
    )


def snapshot_changes(exports: TillExports) -> DataFrame:
    """Find orders that were `voided`, `corrected` or synced `late` between consecutive exports of a month.

    Each line is emitted twice: as the new side of its own export's comparison and as the old side of the next
    export's. This lets a single aggregation do all comparisons. It has roughly one group per line, so the number
    of partitions for both the scan and the repartition by order key scales with the line count.
    """
    spark = exports.lines.sparkSession
    summary = pinned(exports.snapshot_summary())
    order_count = summary.agg(zeroifnull(F.sum("order_count"))).first()[0]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(order_count / ORDERS_PER_TASK)
    )
    order_keys = [*SITE_MONTH, "order_no"]
    new_side = struct(
        "export_id",
        "previous_export_id",
        "previous_exported_at",
        lit(True).alias("is_new"),
    )
    old_side = struct(
        col("next_export_id").alias("export_id"),
        col("export_id").alias("previous_export_id"),
        col("exported_at").alias("previous_exported_at"),
        lit(False).alias("is_new"),
    )

    def get_last_value(col_name: str, condition: Column) -> Column:
        return max_by(col_name, when(condition, col("line_no")))

    compared = (
        exports.orders_in(_adjacent_snapshots(summary))
        .repartition(num_partitions, *order_keys)
        .select(
            *order_keys,
            "line_no",
            "ordered_at",
            "amount",
            inline(array(new_side, old_side)),
        )
        .filter(all_not_null("order_no", "export_id", "previous_export_id"))
        .groupBy(*order_keys, "export_id", "previous_export_id", "previous_exported_at")
        .agg(
            get_last_value("amount", ~col("is_new")).alias("old_amount"),
            get_last_value("amount", col("is_new")).alias("new_amount"),
            get_last_value("ordered_at", col("is_new")).alias("ordered_at"),
        )
    )
    change_type = (
        when(isnull("new_amount"), "voided")
        .when(col("old_amount") != col("new_amount"), "corrected")
        .when(
            isnull("old_amount") & (col("ordered_at") <= col("previous_exported_at")),
            "late",
        )
    )
    changes = (
        compared.withColumn("change_type", change_type)
        .filter(all_not_null("change_type"))
        .select(
            "export_id",
            "order_no",
            "site_id",
            "previous_export_id",
            "change_type",
            "old_amount",
            "new_amount",
        )
    )
    # Force more input partitions: lines compress so well that a default-sized split holds many millions.
    with session_defaults(
        spark, {"spark.sql.files.minPartitionNum": str(num_partitions)}
    ):
        return pinned(changes)


def _adjacent_snapshots(summary: DataFrame) -> DataFrame:
    """Link each export to the previous and next export for its site and month, dropping those with neither."""
    snapshots = number_snapshots(summary)
    previous_snapshots = snapshots.select(
        *SITE_MONTH,
        (col("snapshot_no") + 1).alias("snapshot_no"),
        col("export_id").alias("previous_export_id"),
        col("exported_at").alias("previous_exported_at"),
    )
    next_snapshots = snapshots.select(
        *SITE_MONTH,
        (col("snapshot_no") - 1).alias("snapshot_no"),
        col("export_id").alias("next_export_id"),
    )
    join_keys = [*SITE_MONTH, "snapshot_no"]
    return (
        snapshots.join(previous_snapshots, join_keys, "left")
        .join(next_snapshots, join_keys, "left")
        .dropna("all", subset=["previous_export_id", "next_export_id"])
        .select(
            "export_id",
            "month_start",
            "previous_export_id",
            "previous_exported_at",
            "next_export_id",
        )
    )


def revenue_reconciliation(exports: TillExports, stored: DataFrame) -> DataFrame:
    """Reconcile stored daily revenue with the latest exports, for the months those exports would overwrite."""
    exported = pinned(
        exports.current_summary(["local_date"]).withColumnRenamed(
            "revenue", "export_revenue"
        )
    )
    affected = (
        stored.withColumn("month_start", truncate_to_month("local_date"))
        .join(exported.select(SITE_MONTH).distinct(), SITE_MONTH, "left_semi")
        .select(
            *SITE_DAY,
            col("revenue").alias("stored_revenue"),
            lit(True).alias("is_stored"),
        )
    )
    status = (
        when(isnull("is_stored"), "only_export")
        .when(isnull("order_count"), "only_stored")
        .when(col("stored_revenue") == col("export_revenue"), "equal")
        .otherwise("differs")
    )
    difference = try_subtract(
        zeroifnull("export_revenue"), zeroifnull("stored_revenue")
    )
    return affected.join(exported, SITE_DAY, "full").select(
        *SITE_DAY,
        "stored_revenue",
        "export_revenue",
        difference.alias("difference"),
        status.alias("status"),
    )


def load_counts(
    calendar_lines: DataFrame,
    calendar_days: DataFrame,
    revenue_lines: DataFrame,
    exports: TillExports,
) -> DataFrame:
    """Count the lines that each of the three file loads would receive, insert, skip and reject."""
    validation_results, monthly_counts = run_concurrently(
        calendar_lines.sparkSession,
        lambda: pinned(revenue.validate_batches(revenue_lines)),
        lambda: pinned(exports.orders().groupBy(SNAPSHOT).count()),
    )
    revenue_insert_count = revenue.standing_days(revenue_lines, validation_results).agg(
        count("*")
    )

    def count_orders(summary: DataFrame) -> Column:
        return summary.agg(zeroifnull(F.sum("count"))).scalar()

    totals_by_source = {
        "calendar_staged": calendar.line_totals(
            calendar.classify_lines(calendar_lines, calendar_days)
        ),
        "revenue_staged": revenue.line_totals(validation_results).withColumn(
            "inserted", revenue_insert_count.scalar()
        ),
        "export_lines": exports.lines.agg(count("*").alias("offered")).withColumns(
            {
                "inserted": count_orders(
                    keep_latest_snapshots(keep_latest_month(monthly_counts))
                ),
                "rejected": col("offered") - count_orders(monthly_counts),
            }
        ),
    }
    skipped = (col("offered") - col("inserted") - col("rejected")).alias("skipped")
    calendar_counts, revenue_counts, export_counts = (
        totals.select(
            lit(name).alias("source_table"), "offered", "inserted", skipped, "rejected"
        )
        for name, totals in totals_by_source.items()
    )
    return calendar_counts.union(revenue_counts).union(export_counts)
