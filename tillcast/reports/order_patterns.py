"""Reports on order patterns and how rain affects them. Orders are aggregated before any join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    try_sum,
    weekday,
    when,
    zeroifnull,
)

from tillcast.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    TRADING_HOURS,
    truncate_to_date,
    from_epoch_hours,
    to_epoch_hours,
    in_trading_hours,
    format_year_month,
    is_on_the_hour,
    seconds_interval,
)
from tillcast.functions.exact import from_millionths, to_millionths, rounded_sum
from tillcast.functions.labels import fill_missing_label, rain_category
from tillcast.functions.sketches import distinct_sketch, approx_quantiles
from tillcast.operators.joins import as_of_join
from tillcast.operators.series import find_runs, with_spine
from tillcast.transforms.analysis import with_area
from tillcast.transforms.orders import (
    SITE_MONTH,
    SNAPSHOT,
    SNAPSHOT_ORDER,
    TillExports,
    keep_latest_month,
    keep_latest_snapshots,
    order_totals,
)
from tillcast.transforms.weather import get_latest_readings

_HOURS_PER_BLOCK = 1024


def hourly_orders_weather(exports: TillExports, hourly_weather: DataFrame) -> DataFrame:
    """Join order count and revenue to the latest weather reading for each trading hour of every day with orders."""
    totals_by_hour = map_from_entries(
        collect_list(struct("order_hour", struct("order_count", "revenue")))
    )
    hour_totals = try_element_at("by_hour", "hour")
    hourly_orders = (
        exports.current_summary(["local_date", "order_hour"])
        .groupBy(*SITE_MONTH, "local_date")
        .agg(totals_by_hour.alias("by_hour"))
        .withColumn("hour", explode(lit(list(TRADING_HOURS))))
        .select(
            "site_id",
            (
                col("local_date").cast("timestamp_ntz")
                + seconds_interval(col("hour") * SECONDS_PER_HOUR)
            ).alias("hour_start"),
            zeroifnull(hour_totals["order_count"]).alias("order_count"),
            when(hour_totals.isNull(), 0)
            .otherwise(hour_totals["revenue"])
            .alias("revenue"),
        )
    )
    weather = get_latest_readings(hourly_weather.filter(in_trading_hours("ts"))).select(
        "site_id",
        col("ts").alias("hour_start"),
        "temperature",
        "rain",
        "weather_condition",
    )
    return hourly_orders.join(weather, ["site_id", "hour_start"], "left")


def order_hour_profile(exports: TillExports) -> DataFrame:
    """Aggregate each site's order volume and revenue by weekday (Monday is 1) and hour."""
    first_hour_of_day = F.min("order_hour").over(
        Window.partitionBy(*SITE_MONTH, "local_date")
    )
    site_order_count = F.sum("order_count").over(Window.partitionBy("site_id"))
    open_days = F.sum("days_opened").over(Window.partitionBy("site_id", "weekday_no"))
    group_keys = ["site_id", "weekday_no", "order_hour"]
    return (
        exports.current_summary(["local_date", "order_hour"])
        .withColumns(
            {
                "weekday_no": weekday("local_date") + 1,
                "opens": col("order_hour") == first_hour_of_day,
            }
        )
        .groupBy(group_keys)
        .agg(*_sum_order_totals(), count_if("opens").alias("days_opened"))
        .withColumn("order_share", col("order_count") / site_order_count)
        .withColumn("orders_per_open_day", col("order_count") / open_days)
        .select(
            *group_keys, "order_count", "revenue", "orders_per_open_day", "order_share"
        )
    )


def own_hours_rain(exports: TillExports, hourly_weather: DataFrame) -> DataFrame:
    """Compare daily rainfall in each site's inferred trading hours with that in the standard trading hours.

    The inferred range is as long as the standard one. It starts at the `first_hour` that maximises the order
    count without crossing midnight, with ties broken by the latest start.
    """
    num_hours = len(TRADING_HOURS)

    def score_start_hour(start: int) -> Column:
        orders_in_range = when(
            col("order_hour").between(start, start + num_hours - 1), col("order_count")
        )
        return struct(
            zeroifnull(F.sum(orders_in_range)).alias("orders"),
            lit(start).alias("first_hour"),
        )

    busiest = greatest(*map(score_start_hour, range(HOURS_PER_DAY - num_hours + 1)))
    start_hours = (
        exports.current_summary(["order_hour"])
        .groupBy("site_id")
        .agg(busiest["first_hour"].alias("first_hour"))
    )
    hour_ranges = [
        range(start, start + num_hours)
        for start in range(HOURS_PER_DAY - num_hours + 1)
    ]
    rain_totals = array(
        *[
            rounded_sum(when(in_trading_hours("ts", hours), col("rain")))
            for hours in hour_ranges
        ]
    )
    return (
        get_latest_readings(hourly_weather)
        .groupBy("site_id", truncate_to_date("ts").alias("local_date"))
        .agg(rain_totals.alias("rain_from"))
        .join(start_hours, "site_id")
        .withColumn("own_rain", get("rain_from", "first_hour"))
        .withColumn("standard_rain", get("rain_from", TRADING_HOURS[0]))
        .drop("rain_from")
        .withColumn("own_category", rain_category("own_rain", keep_nulls=True))
        .withColumn(
            "standard_category", rain_category("standard_rain", keep_nulls=True)
        )
    )


def order_type_by_rain(
    exports: TillExports, hourly_weather: DataFrame, max_age_hours: int = 2
) -> DataFrame:
    """Compute each site's share of dine-in, take-away and delivery orders by rain state (`wet`, `dry` or `unknown`)."""
    order_type = fill_missing_label("order_type").alias("order_type")
    orders_by_timestamp = (
        exports.orders()
        .groupBy(*SNAPSHOT, "ordered_at", order_type)
        .agg(*order_totals())
    )
    readings = (
        get_latest_readings(hourly_weather)
        .filter(col("rain").isNotNull())
        .select("site_id", "ts", "rain")
    )
    rain_state = (
        when(col("rain") > 0, "wet").when(col("rain") <= 0, "dry").otherwise("unknown")
    )
    rain_state_total = F.sum("order_count").over(
        Window.partitionBy("site_id", "rain_state")
    )
    snapshots = (
        as_of_join(
            orders_by_timestamp,
            readings,
            ["site_id"],
            "ordered_at",
            "ts",
            max_age_hours * SECONDS_PER_HOUR,
        )
        .groupBy(*SNAPSHOT, rain_state.alias("rain_state"), "order_type")
        .agg(*_sum_order_totals())
    )
    return (
        keep_latest_snapshots(keep_latest_month(snapshots))
        .groupBy("site_id", "rain_state", "order_type")
        .agg(*_sum_order_totals())
        .withColumn("order_share", col("order_count") / rain_state_total)
    )


def rain_spell_orders(
    exports: TillExports, hourly_weather: DataFrame, margin_hours: int = 2
) -> DataFrame:
    """Count orders during each run of consecutive wet hours and in the `margin_hours` before and after it."""
    wet_hours = (
        get_latest_readings(hourly_weather.filter(is_on_the_hour("ts")))
        .filter(col("rain") > 0)
        .withColumns({"total": to_millionths("rain"), "peak_rain": col("rain")})
    )
    aggregations = {"total": F.sum, "peak_rain": F.max}
    spells = find_runs(
        wet_hours, ["site_id"], to_epoch_hours("ts"), 1, _HOURS_PER_BLOCK, aggregations
    )
    hourly_orders = exports.current_summary(
        [to_epoch_hours("ordered_at").alias("hour")]
    )
    hour = col("hour")
    run_start = col("run_start")
    run_end = col("run_end")

    def count_orders_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("order_count"))))

    return (
        with_spine(spells, run_start - margin_hours, run_end + margin_hours, "hour")
        .join(hourly_orders, ["site_id", "hour"], "left")
        .groupBy(
            "site_id",
            from_epoch_hours(run_start).alias("spell_start"),
            from_epoch_hours(run_end + 1).alias("spell_end"),
            from_millionths("total").alias("total_rain"),
            "peak_rain",
        )
        .agg(
            count_orders_if(hour < run_start).alias("orders_before"),
            count_orders_if(hour.between(run_start, run_end)).alias("orders_during"),
            count_orders_if(hour > run_end).alias("orders_after"),
        )
    )


def order_amount_quantiles(exports: TillExports) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of paid order amounts per site and month."""
    paid_amount = when(col("amount") > 0, col("amount"))
    monthly_stats = exports.current_summary(
        totals=[
            count(paid_amount).alias("order_count"),
            *approx_quantiles(paid_amount, 50, 90, 99),
        ]
    )
    return monthly_stats.filter(col("order_count") > 0).drop(*SNAPSHOT_ORDER)


def distinct_order_estimate(exports: TillExports, sites: DataFrame) -> DataFrame:
    """Estimate the distinct order count across all exports by area and month, with `(all)` marking subtotals.

    One HyperLogLog sketch is built per site and month; subtotals merge the sketches without rescanning the lines.
    """
    order_key = concat_ws(":", "site_id", "order_no")
    merge_exprs = [
        F.sum("line_count").alias("line_count"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    site_month_sketches = (
        exports.orders()
        .filter(col("order_no").isNotNull())
        .groupBy(SITE_MONTH)
        .agg(count("*").alias("line_count"), distinct_sketch(order_key).alias("sketch"))
    )
    return (
        with_area(site_month_sketches, sites)
        .groupBy("area", format_year_month("month_start").alias("order_month"))
        .agg(*merge_exprs)
        .cube("area", "order_month")
        .agg(*merge_exprs)
        .fillna("(all)")
        .select(
            "area",
            "order_month",
            "line_count",
            hll_sketch_estimate("sketch").alias("distinct_orders"),
        )
    )


def _sum_order_totals() -> list[Column]:
    """Return expressions that sum partial `order_totals`. Revenue is null if any partial revenue is null."""
    revenue = when(count("revenue") == count("*"), try_sum("revenue"))
    return [F.sum("order_count").alias("order_count"), revenue.alias("revenue")]
