"""Tests that approximate reports match exact results within their error bounds."""

import pandas as pd
import pytest

from tests.comparing import reference_sql_to_pandas
from tillcast.reports import queries


def with_area(df, data_dir):
    return df.merge(pd.read_parquet(f"{data_dir}/sites.parquet"), how="left").fillna(
        {"area": "(none)"}
    )


def assert_quantiles(rows, groups, probabilities, rank_error):
    assert {tuple(row[:2]) for row in rows} == set(groups.groups)
    for first_key, second_key, count, *quantiles in rows:
        values = groups.get_group((first_key, second_key))
        assert count == len(values)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            assert (values == quantile).any()
            assert (
                (values < quantile).mean() - rank_error
                <= probability
                <= (values <= quantile).mean() + rank_error
            )


def test_distinct_order_estimate_is_within_tolerance(spark, medium_data):
    order_lines = with_area(
        reference_sql_to_pandas(medium_data, "parsed_orders").dropna(subset="order_no"),
        medium_data,
    )
    order_lines["month"] = order_lines.ordered_at.dt.strftime("%Y-%m")
    for dimension in ("area", "month"):
        order_lines = pd.concat(
            [order_lines, order_lines.assign(**{dimension: "(all)"})]
        )
    exact_counts = (
        order_lines.drop_duplicates(["area", "month", "site_id", "order_no"])
        .groupby(["area", "month"])
        .size()
    )
    rows = queries.distinct_order_estimate(spark, medium_data).collect()
    assert {row[:2]: row.line_count for row in rows} == order_lines.groupby(
        ["area", "month"]
    ).size().to_dict()
    assert {row[:2]: row.distinct_orders for row in rows} == pytest.approx(
        exact_counts.to_dict(), rel=0.05, abs=2
    )
