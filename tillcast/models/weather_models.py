"""Models that impute missing weather condition labels and correct temperature forecast bias."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    desc,
    get,
    lit,
    zeroifnull,
)

from tillcast import schemas
from tillcast.functions.clock import truncate_to_date
from tillcast.functions.columns import all_not_null
from tillcast.models.fit import FitResult, log_fit_result
from tillcast.operators.evaluation import pinned
from tillcast.transforms.forecasts import (
    UNKNOWN_CONDITION,
    validate_payloads,
    join_final_forecasts,
)
from tillcast.transforms.weather import get_latest_readings

# Lower than any real measurement, so a single tree split isolates missing values.
_MISSING_SENTINEL = -1000.0
_HOURS_PER_TASK, _LEAST_TASKS = 1_000_000, 8
# Shrinkage prior: a site's own drift gets 50% weight at this many pairs (about three forecast days).
_PRIOR_PAIRS = 72


def infer_conditions(hourly_df: DataFrame, max_classes: int = 1000) -> FitResult:
    """Predict the weather condition of unlabelled hours from the six measures using a decision tree.

    Labelled hours on every fifth day of the month are held out (`is_test`) and also scored. The `test_accuracy`
    metric is a DataFrame with one row per label in that test set. Labels are free text, so training is limited
    to the `max_classes` most frequent ones.
    """
    is_labelled = coalesce(col("weather_condition") != UNKNOWN_CONDITION, lit(False))
    is_holdout = dayofmonth("ts") % 5 == 0
    readings_df = pinned(
        get_latest_readings(hourly_df).select(
            "site_id",
            "ts",
            (is_labelled & is_holdout).alias("is_test"),
            (is_labelled & ~is_holdout).alias("is_training"),
            "weather_condition",
            array(
                *[coalesce(name, lit(_MISSING_SENTINEL)) for name in schemas.MEASURES]
            ).alias("measures"),
        )
    )
    scored_df = _with_predicted_condition(
        readings_df.filter(~col("is_training")),
        readings_df.filter("is_training"),
        max_classes,
    )
    predictions_df = scored_df.select(
        "site_id", "ts", "is_test", "weather_condition", "predicted_condition"
    )

    is_correct = (col("predicted_condition") == col("weather_condition")).cast("int")
    by_label = predictions_df.filter("is_test").groupBy("weather_condition")
    accuracy_df = pinned(
        by_label.agg(avg(is_correct).alias("accuracy"), count("*").alias("hours"))
    )
    return log_fit_result("condition labels", predictions_df, test_accuracy=accuracy_df)


def _with_predicted_condition(
    df: DataFrame, train_df: DataFrame, max_classes: int
) -> DataFrame:
    label_counts_df = (
        train_df.groupBy("weather_condition")
        .count()
        .orderBy(desc("count"), "weather_condition")
    )
    label_counts = dict(label_counts_df.take(max_classes))
    if len(label_counts) < 2:
        return df.withColumn(
            "predicted_condition", lit(next(iter(label_counts), UNKNOWN_CONDITION))
        )

    conditions = lit(list(label_counts))
    features = array_to_vector("measures").alias("features")
    label = (array_position(conditions, col("weather_condition")) - 1).cast("double")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(label_counts)}}
    # Candidate splits are sampled by row position, so fix the partitioning and sort order for reproducible training.
    num_partitions = max(_LEAST_TASKS, sum(label_counts.values()) // _HOURS_PER_TASK)
    examples_df = (
        train_df.filter(label >= 0)
        .repartition(num_partitions, "site_id", "ts")
        .sortWithinPartitions("site_id", "ts")
    )
    classifier = DecisionTreeClassifier(
        maxDepth=7, maxBins=128, seed=0, rawPredictionCol="", probabilityCol=""
    )
    model = classifier.fit(
        pinned(
            examples_df.select(features, label.alias("label", metadata=label_metadata))
        )
    )
    predicted_condition = get(conditions, col("prediction").cast("int"))
    return model.transform(df.select("*", features)).withColumn(
        "predicted_condition", predicted_condition
    )


def correct_temperature_bias(payloads_df: DataFrame, test_days: int = 3) -> FitResult:
    """Estimate each site's temperature drift per day of lead time and correct the last `test_days` of forecasts.

    Estimates for sites with little history are shrunk towards the global drift. Error variance grows with lead
    time, so the slope is the weighted least-squares estimate: sum of errors divided by sum of lead days.
    """
    age_days = datediff(
        payloads_df.agg(F.max("run_date")).scalar(), truncate_to_date("ts")
    )
    pairs_df = pinned(
        join_final_forecasts(validate_payloads(payloads_df), ("temperature",))
        .withColumnsRenamed(
            {"temperature": "forecast_temp", "final_temperature": "final_temp"}
        )
        .filter(all_not_null("forecast_temp", "final_temp"))
        .withColumn("is_test", age_days < test_days)
    )
    error = col("forecast_temp") - col("final_temp")
    train_df = pairs_df.filter(~col("is_test"))
    drift = (F.sum(error) / F.sum("lead_days")).alias("drift")
    site_drift_df = train_df.groupBy("site_id").agg(
        drift, (count("*") / (count("*") + _PRIOR_PAIRS)).alias("trust")
    )
    global_drift = train_df.agg(drift).first().drift or 0.0
    site_drift = global_drift + zeroifnull(col("trust") * (col("drift") - global_drift))
    corrected_temp = (col("forecast_temp") - site_drift * col("lead_days")).alias(
        "corrected_temp"
    )
    corrected_df = (
        pairs_df.filter("is_test")
        .join(site_drift_df, "site_id", "left")
        .select(
            "site_id", "run_date", "ts", "forecast_temp", "final_temp", corrected_temp
        )
    )
    metrics_df = corrected_df.agg(
        avg(F.abs(error)).alias("mean_absolute_error_before"),
        avg(F.abs(col("corrected_temp") - col("final_temp"))).alias(
            "mean_absolute_error_after"
        ),
    )
    return log_fit_result(
        "temperature bias",
        corrected_df,
        drift_per_day=global_drift,
        **metrics_df.first().asDict(),
    )
