"""Test model fits against brute-force NumPy implementations and trained models against held-out days."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofmonth,
    lit,
    sha1,
    to_date,
    when,
)

from tests.building import (
    iso_date,
    make_df,
    make_weather_reading,
    table,
    make_revenue_record,
)
from tests.comparing import assert_same_rows, reference_sql_to_pandas
from tillcast.models import clusters, queries, revenue_model, slow_days, weather_models
from tillcast.models.factor_fit import fit_revenue_factors
from tillcast.models.hourly_orders import forecast_hourly_orders
from tillcast.models.like_for_like import like_for_like_index
from tillcast.models.site_models import site_weather_regression
from tillcast.reports.queries import hourly_orders_weather
from tillcast.sources.tables import read_table
from tillcast.transforms.folder import load_model_inputs


@pytest.fixture(scope="module")
def analysis(medium_data):
    return reference_sql_to_pandas(medium_data, "revenue_analysis")


def test_factor_fit_with_extreme_and_confounded_labels(spark):
    schema = "site_id long, revenue long, day_type string, rain_category string, temp_category string"
    daily_df = make_df(
        spark,
        schema,
        [
            (1, 1, "Weekday", "Tidak Hujan", "Panas"),
            (1, 1, "Weekday", "Tidak Hujan", "Panas"),
            (1, 5000, "Weekend", "Hujan Lebat", "Panas"),
            (2, 70, "Weekday", "Tidak Hujan", "Dingin"),
        ],
    ).withColumns(
        {"is_weekend": lit(True), "total_rain": lit(0.0), "avg_temp": lit(0.0)}
    )
    fit = fit_revenue_factors(daily_df)
    multipliers = {row.label: row.multiplier for row in fit.rows.collect()}
    assert fit.report["converged"]
    assert multipliers["Weekend"] * multipliers["Hujan Lebat"] == pytest.approx(5000)


def test_like_for_like_indexes_only_days_linked_by_overlapping_sites(spark):
    revenue_by_site = {
        1: {1: 10, 2: 20},
        2: {2: 7000, 3: 3500, 4: 0},
        3: {3: 4, 4: 12},
        4: {8: 5, 9: 6},
    }
    rows = [
        make_revenue_record(f"2026-01-0{day}", revenue, site)
        for site, days in revenue_by_site.items()
        for day, revenue in days.items()
    ]
    fit = like_for_like_index(table(spark, "revenue_daily", rows))
    assert fit.report["converged"]
    assert [row.revenue_index for row in fit.rows.collect()] == pytest.approx(
        [50, 100, 50, 150, None, None]
    )


def test_site_regression_without_a_unique_solution(spark):
    no_days_off = [(1, n, n / 10, 20.0 + n % 7, False) for n in range(25)]
    collinear = [(2, n, n / 10, 20 + 0.3 * n, n % 2 == 0) for n in range(25)]
    too_few_samples = [(3, n, n / 10, 20.0 + n % 7, n % 2 == 0) for n in range(19)]
    constant_revenue = [(4, 9, n / 10, 20.0 + n % 7, n % 2 == 0) for n in range(20)]
    schema = "site_id long, revenue long, total_rain double, avg_temp double, is_day_off boolean"
    fits_df = site_weather_regression(
        make_df(
            spark, schema, no_days_off + collinear + too_few_samples + constant_revenue
        )
    )
    null_fits = [
        (site, count, *[None] * 5) for site, count in ((1, 25), (2, 25), (3, 19))
    ]
    assert_same_rows(fits_df, [*null_fits, (4, 20, 9.0, 0.0, 0.0, 0.0, None)])


def with_scaled_test_revenue(revenue_df, *other_inputs):
    is_held_out = (
        datediff(revenue_df.agg(F.max("local_date")).scalar(), "local_date")
        < revenue_model.HORIZON_DAYS
    )
    return (
        revenue_df.withColumn(
            "revenue", col("revenue") * when(is_held_out, 9).otherwise(1)
        ),
        *other_inputs,
    )


def test_revenue_model_beats_mean_baseline_without_target_leakage(
    spark, medium_data, tmp_path
):
    inputs = load_model_inputs(spark, medium_data)
    fit = revenue_model.backtest(*inputs, str(tmp_path / "model"))
    predictions_pdf = fit.rows.toPandas()
    errors = [
        (predictions_pdf[name] - predictions_pdf.revenue).abs().mean()
        for name in ("predicted_revenue", "baseline_revenue")
    ]
    assert errors[0] < 0.85 * errors[1]
    assert list(fit.report.values()) == pytest.approx(errors)
    perturbed_fit = revenue_model.backtest(
        *with_scaled_test_revenue(*inputs), str(tmp_path / "other")
    )
    assert_same_rows(perturbed_fit.rows.drop("revenue"), fit.rows.drop("revenue"))


def test_slow_days_are_classified_without_target_leakage(spark, medium_data, tmp_path):
    inputs = load_model_inputs(spark, medium_data)
    fit = slow_days.slow_day_risk(*inputs, str(tmp_path / "model"))
    predictions_pdf = fit.rows.toPandas()
    margins = np.subtract.outer(
        *[
            predictions_pdf[
                predictions_pdf.is_slow == label
            ].slow_probability.to_numpy()
            for label in (True, False)
        ]
    )
    assert fit.report["area_under_roc"] == pytest.approx(
        (np.sign(margins).mean() + 1) / 2
    )
    assert fit.report["area_under_roc"] > 0.7
    perturbed_fit = slow_days.slow_day_risk(
        *with_scaled_test_revenue(*inputs), str(tmp_path / "other")
    )
    assert_same_rows(perturbed_fit.rows.drop("is_slow"), fit.rows.drop("is_slow"))


def test_revenue_at_80_percent_of_median_is_not_slow(spark, small_data, tmp_path):
    rows = [
        make_revenue_record("2025-12-01", 14),
        make_revenue_record("2025-12-02", 16),
        make_revenue_record("2026-01-07", 12),
        make_revenue_record("2026-01-08", 11),
    ]
    _, *other_inputs = load_model_inputs(spark, small_data)
    revenue_df = table(
        spark, "revenue_daily", [*rows, make_revenue_record("2026-01-08", 5, site_id=2)]
    )
    fit = slow_days.slow_day_risk(revenue_df, *other_inputs, str(tmp_path))
    assert_same_rows(
        fit.rows,
        [
            (1, iso_date("2026-01-07"), False, 0.0),
            (1, iso_date("2026-01-08"), True, 0.0),
        ],
    )


def test_every_condition_label_is_reported(spark):
    readings = [
        make_weather_reading(
            n,
            f"2026-01-0{4 + n % 2}T14:00",
            site_id=n,
            weather_condition=f"kind {n // 2}",
        )
        for n in range(140)
    ]
    assert (
        weather_models.infer_conditions(table(spark, "weather_hourly", readings))
        .report["test_accuracy"]
        .count()
        == 70
    )


def test_held_out_labels_do_not_influence_the_inferred_conditions(spark, medium_data):
    hourly_df = read_table(spark, medium_data, "weather_hourly")
    scrambled_label = when(dayofmonth("ts") % 5 == 0, sha1(col("ts").cast("string")))
    perturbed_df = hourly_df.withColumn(
        "weather_condition", coalesce(scrambled_label, "weather_condition")
    ).repartition(3)
    compared_columns = ("site_id", "ts", "predicted_condition")
    assert_same_rows(
        *[
            weather_models.infer_conditions(df).rows.select(*compared_columns)
            for df in (hourly_df, perturbed_df)
        ]
    )


def test_bias_correction_reduces_temperature_forecast_error(spark, medium_data):
    corrected_pdf = queries.forecast_bias_correction(spark, medium_data).toPandas()
    runs_pdf = reference_sql_to_pandas(medium_data, "forecast_runs").dropna(
        subset="temperature"
    )
    pairs_pdf = runs_pdf[runs_pdf.lead_days > 0].merge(
        runs_pdf[runs_pdf.lead_days == 0], on=["site_id", "ts"]
    )
    assert (
        len(corrected_pdf)
        == (pairs_pdf.ts.dt.date > runs_pdf.run_date.max() - timedelta(3)).sum()
    )
    errors = [
        (corrected_pdf[name] - corrected_pdf.final_temp).abs().mean()
        for name in ("corrected_temp", "forecast_temp")
    ]
    assert errors[0] < 0.85 * errors[1]


def assert_compact_clusters(points, labels, max_inertia_ratio):
    centroids = points.groupby(labels.to_numpy()).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (
        assigned_sq_distances.sum()
        <= max_inertia_ratio * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize("values", [[], [1.0], [1.0, 1.0, 1.0, 1.0, 9.0]])
def test_clustering_with_fewer_distinct_points_than_clusters(spark, values):
    points_df = make_df(
        spark, "point array<double>", [([value, 0.0],) for value in values]
    )
    clustered_rows = clusters.with_clusters(points_df, "point", "group", 4).collect()
    assert (len(clustered_rows), len({row.group for row in clustered_rows})) == (
        len(values),
        len(set(values)),
    )


def test_hourly_order_forecast_beats_mean_baseline_without_target_leakage(
    spark, medium_data
):
    hourly_df = hourly_orders_weather(spark, medium_data)
    test_start = iso_date("2026-01-11")
    lookups = [
        read_table(spark, medium_data, name) for name in ("calendar_days", "holidays")
    ]
    fit = forecast_hourly_orders(hourly_df, *lookups, test_start)
    assert fit.report["predicted_error"] < 0.97 * fit.report["baseline_error"]

    hourly_pdf = hourly_df.toPandas()
    predictions_pdf = fit.rows.toPandas()
    train_pdf = hourly_pdf[hourly_pdf.hour_start < str(test_start)]
    means = train_pdf.groupby(
        [train_pdf.site_id, train_pdf.hour_start.dt.hour]
    ).order_count.mean()
    assert list(predictions_pdf.baseline_orders) == pytest.approx(
        [
            means[row.site_id, row.hour_start.hour]
            for row in predictions_pdf.itertuples()
        ]
    )
    perturbed_df = hourly_df.withColumn(
        "order_count",
        when(to_date("hour_start") < test_start, col("order_count")).otherwise(99),
    )
    assert_same_rows(
        forecast_hourly_orders(perturbed_df, *lookups, test_start).rows.drop(
            "order_count"
        ),
        fit.rows.drop("order_count"),
    )
