"""Predict the probability of a slow (low-revenue) day, for staffing and inventory planning."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, exp, lit, ln, try_divide

from tillcast.models.fit import FitResult, log_fit_result
from tillcast.models.revenue_model import (
    SITE_TERMS_LAYOUT,
    RevenueModel,
    split_train_test,
)
from tillcast.operators.evaluation import pinned
from tillcast.operators.ranking import with_exclusive_prefix_sum
from tillcast.sources.stored import StoredTable
from tillcast.transforms.weather import SITE_DAY

_RIDGE = 1e-4


def _is_slow() -> Column:
    """Check whether revenue is below 80% of the site median. Whole-number factors keep the boundary exact."""
    return col("revenue") * 5.0 < col("median_revenue") * 4


def _log_ratio_to_median() -> Column:
    return ln(col("predicted_revenue") / col("median_revenue"))


def train_slow_day_model(train_df: DataFrame, model_path: str) -> None:
    """Train and save a revenue model with a logistic regression that maps its predictions to probabilities."""
    revenue_model = RevenueModel.train(train_df)
    label = _is_slow().cast("double").alias("label")
    examples_df = pinned(
        revenue_model.score(train_df).select(
            _log_ratio_to_median().alias("headroom"), label
        )
    )
    slow_share = examples_df.agg(avg("label")).first()[0] or 0.0
    coefficients = None
    if 0 < slow_share < 1:
        features_df = examples_df.withColumn(
            "features", array_to_vector(array("headroom"))
        )
        logistic_model = LogisticRegression(regParam=_RIDGE).fit(features_df)
        coefficients = [logistic_model.intercept, float(logistic_model.coefficients[0])]
    revenue_model.save(
        model_path, {"slow_share": slow_share, "slow_curve": coefficients}
    )


def score_slow_days(df: DataFrame, model_path: str) -> DataFrame:
    """Add `slow_probability` using the saved model. It is constant if the training data had only one class."""
    metadata = StoredTable(df.sparkSession, model_path, SITE_TERMS_LAYOUT).marks
    scored_df = RevenueModel.load(df.sparkSession, model_path).score(df)
    if metadata["slow_curve"] is None:
        return scored_df.withColumn("slow_probability", lit(metadata["slow_share"]))
    intercept, slope = metadata["slow_curve"]
    return scored_df.withColumn(
        "slow_probability", 1 / (1 + exp(-(intercept + slope * _log_ratio_to_median())))
    )


def slow_day_risk(
    revenue_df: DataFrame,
    weather_df: DataFrame,
    calendar_df: DataFrame,
    holidays_df: DataFrame,
    model_path: str,
) -> FitResult:
    """Train and save the slow-day model, holding out the last two weeks for evaluation."""
    train_df, test_df = split_train_test(
        revenue_df, weather_df, calendar_df, holidays_df
    )
    train_slow_day_model(train_df, model_path)
    scored_df = score_slow_days(test_df, model_path).select(
        *SITE_DAY, _is_slow().alias("is_slow"), "slow_probability"
    )
    return log_fit_result(
        "slow-day risk",
        scored_df,
        area_under_roc=area_under_roc(scored_df, "is_slow", "slow_probability"),
    )


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return None unless both classes are present."""
    counts_df = df.groupBy(score_col).agg(
        count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("others")
    )
    ranked_df = with_exclusive_prefix_sum(
        counts_df, [], [score_col], col("others"), "others_below"
    )
    u_statistic = F.sum(col("hits") * (col("others_below") + col("others") / 2))
    return ranked_df.agg(
        try_divide(try_divide(u_statistic, F.sum("hits")), F.sum("others"))
    ).first()[0]
