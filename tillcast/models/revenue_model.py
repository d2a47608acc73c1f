"""The daily revenue model and its backtest, forecast and attribution jobs.

Log revenue is a per-site level plus chain-wide effects of rain, heat, weekday, holiday and payday. Only the weekend
effect varies by site, since an office district loses traffic at weekends while a park gains it. The chain-wide effects
are a dozen coefficients and the per-site terms stay in a DataFrame, so the model scales to any number of sites.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    exp,
    explode,
    expm1,
    least,
    lit,
    ln,
    log1p,
    median,
    sequence,
    signum,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillcast import schemas
from tillcast.functions.labels import falls_on_weekend
from tillcast.models.fit import FitResult, log_fit_result
from tillcast.operators.evaluation import pinned
from tillcast.operators.merges import upsert
from tillcast.schemas import BOOLEAN, DOUBLE, LONG, schema
from tillcast.sources.layouts import Layout
from tillcast.sources.stored import Marks, StoredTable
from tillcast.transforms.analysis import last_revenue_date, filter_trading_days
from tillcast.transforms.calendar import COLLECTIVE_LEAVE
from tillcast.transforms.weather import SITE_DAY

HORIZON_DAYS = 14
FIRST_PAYDAY = 25

SITE_TERMS_LAYOUT = Layout(
    schema(
        site_id=LONG,
        baseline_revenue=DOUBLE,
        median_revenue=DOUBLE,
        usual_wetness=DOUBLE,
        usual_temp=DOUBLE,
        level=DOUBLE,
        weekend_lift=DOUBLE,
    ),
    order=("site_id",),
)
PREDICTIONS_LAYOUT = Layout(
    schema(
        schemas.SITE_DAY,
        has_weather=BOOLEAN,
        baseline_revenue=DOUBLE,
        predicted_revenue=DOUBLE,
    ),
    "local_date",
    "month",
    ("site_id", "local_date"),
)

# Outliers are clipped to these distances from the site's median log revenue and median temperature.
_FREAK_LOG, _FREAK_DEGREES = 1.2, 6.0
# Half-life of the exponential decay that weights a site's level towards its recent days.
_HALF_LIFE_DAYS = 45
# Shrinkage prior: a site's weekend lift is halved when it is estimated from this many days.
_PRIOR_DAYS = 3
_RIDGE = 1e-4
_WEEKEND_SHARE = 3 / 7


def _clamp(value: Column, limit: float) -> Column:
    return when(F.abs(value) > limit, signum(value) * limit).otherwise(value)


def _scaled_rain() -> Column:
    """Log-transform rainfall so that each additional millimetre has a smaller effect."""
    return log1p(when(col("total_rain") < 0, 0.0).otherwise(col("total_rain")))


def _centered_weekend_flag() -> Column:
    return falls_on_weekend("local_date").cast("double") - _WEEKEND_SHARE


def features() -> dict[str, dict[str, Column]]:
    """Return feature columns by factor. Each averages 0 over a site's typical week; missing weather is imputed as 0."""
    weekday = F.weekday("local_date")
    return {
        "rain": {"wetness": zeroifnull(_scaled_rain() - col("usual_wetness"))},
        "heat": {
            "degrees": zeroifnull(
                _clamp(col("avg_temp") - col("usual_temp"), _FREAK_DEGREES)
            )
        },
        "weekday": {
            f"weekday_{day}": (weekday == day).cast("double") - 1 / 7
            for day in range(7)
        },
        "holiday": {
            name: col(name).cast("double")
            for name in ("is_public_holiday", "is_collective_leave")
        },
        "payday": {"payday": (dayofmonth("local_date") >= FIRST_PAYDAY).cast("double")},
    }


def with_weather_and_holidays(
    days: DataFrame, weather: DataFrame, calendar: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add each site-day's weather and holiday flags, using both the stored calendar and the holiday list."""
    listed_holidays = holidays.select(
        "local_date", col("holiday_name").contains(COLLECTIVE_LEAVE)
    )
    holiday_flags = (
        calendar.filter("is_public_holiday")
        .select("local_date", "is_collective_leave")
        .union(listed_holidays)
        .groupBy("local_date")
        .agg(
            lit(True).alias("is_public_holiday"),
            F.max("is_collective_leave").alias("is_collective_leave"),
        )
    )
    daily_weather = weather.select(
        *SITE_DAY, "avg_temp", "total_rain", lit(True).alias("has_weather")
    )
    return (
        days.join(daily_weather, SITE_DAY, "left")
        .join(holiday_flags, "local_date", "left")
        .fillna(False, ["has_weather", "is_public_holiday", "is_collective_leave"])
    )


def split_train_test(
    revenue: DataFrame, weather: DataFrame, calendar: DataFrame, holidays: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets of trading days with weather and holiday flags, holding out the last two weeks."""
    is_test = datediff(last_revenue_date(revenue), "local_date") < HORIZON_DAYS
    days = pinned(
        with_weather_and_holidays(
            filter_trading_days(revenue), weather, calendar, holidays
        ).withColumn("is_test", is_test)
    )
    return days.filter(~col("is_test")), days.filter("is_test")


@dataclass(frozen=True)
class RevenueModel:
    weights: Mapping[str, float]
    sites: DataFrame

    @classmethod
    def train(cls, days: DataFrame) -> "RevenueModel":
        """Fit the model to trading days enriched by `with_weather_and_holidays`."""
        site_window = Window.partitionBy("site_id")
        site_stats = {
            "baseline_revenue": avg("revenue").over(site_window),
            "median_revenue": median("revenue").over(site_window),
            "usual_wetness": avg(_scaled_rain()).over(site_window),
            "usual_temp": median("avg_temp").over(site_window),
        }
        log_ratio = _clamp(ln(col("revenue") / col("median_revenue")), _FREAK_LOG)
        age = datediff(F.max("local_date").over(site_window), "local_date")
        days = pinned(
            days.withColumns({**site_stats, "age": age}).withColumn("label", log_ratio)
        )

        feature_cols = {
            name: value
            for factor_cols in features().values()
            for name, value in factor_cols.items()
        }
        weights = dict.fromkeys(feature_cols, 0.0)
        if days.agg(var_pop("label")).first()[0]:
            training_data = days.select(
                array_to_vector(array(*feature_cols.values())).alias("features"),
                "label",
            )
            coefficients = (
                LinearRegression(regParam=_RIDGE, solver="normal")
                .fit(training_data)
                .coefficients
            )
            weights = dict(
                zip(feature_cols, coefficients.toArray().tolist(), strict=True)
            )

        residual = col("label") - sum(
            weights[name] * value for name, value in feature_cols.items()
        )
        return cls(
            weights,
            _fit_site_terms(days.withColumn("unexplained", residual), list(site_stats)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RevenueModel":
        saved = StoredTable(spark, path, SITE_TERMS_LAYOUT).existing()
        return cls(saved.marks["weights"], saved.read())

    def save(self, path: str, marks: Marks | None = None) -> "RevenueModel":
        """Atomically overwrite the model at `path` and return the reloaded model."""
        spark = self.sites.sparkSession
        StoredTable(spark, path, SITE_TERMS_LAYOUT).overwrite(
            self.sites, {"weights": self.weights, **(marks or {})}
        )
        return self.load(spark, path)

    def score(self, days: DataFrame) -> DataFrame:
        """Add the site terms, each factor's log-scale `effects`, and `predicted_revenue`. Unknown sites are dropped."""
        effects = {
            factor: sum(
                self.weights[name] * value for name, value in factor_cols.items()
            )
            for factor, factor_cols in features().items()
        }
        effects["weekday"] += col("weekend_lift") * _centered_weekend_flag()
        return (
            days.join(self.sites, "site_id")
            .withColumn(
                "effects",
                struct(*[effect.alias(factor) for factor, effect in effects.items()]),
            )
            .withColumn(
                "predicted_revenue",
                exp(col("level") + sum(col("effects")[factor] for factor in effects)),
            )
        )


def _fit_site_terms(days: DataFrame, site_stat_cols: list[str]) -> DataFrame:
    """Estimate each site's level and weekend lift from the residuals of the chain-wide fit (`unexplained`)."""
    is_weekend = falls_on_weekend("local_date")
    residual = col("unexplained")
    recency_weight = F.pow(0.5, col("age") / _HALF_LIFE_DAYS)
    sample_size = least(count_if(is_weekend), count_if(~is_weekend))
    raw_lift = avg(when(is_weekend, residual)) - avg(when(~is_weekend, residual))
    lift = zeroifnull(raw_lift) * sample_size / (sample_size + _PRIOR_DAYS)
    level_offset = (
        F.sum(recency_weight * residual)
        - lift * F.sum(recency_weight * _centered_weekend_flag())
    ) / F.sum(recency_weight)
    return days.groupBy("site_id", *site_stat_cols).agg(
        (ln("median_revenue") + level_offset).alias("level"), lift.alias("weekend_lift")
    )


def backtest(
    revenue: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    holidays: DataFrame,
    model_path: str,
) -> FitResult:
    """Train on all but the last two weeks, save the model, and evaluate it on the held-out weeks."""
    train_days, test_days = split_train_test(revenue, weather, calendar, holidays)
    scored = RevenueModel.train(train_days).save(model_path).score(test_days)
    predictions = scored.select(
        *SITE_DAY, "revenue", "baseline_revenue", "predicted_revenue"
    )
    errors = predictions.agg(
        avg(F.abs(col("predicted_revenue") - col("revenue"))).alias(
            "model_mean_absolute_error"
        ),
        avg(F.abs(col("baseline_revenue") - col("revenue"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    return log_fit_result("revenue backtest", predictions, **errors.first().asDict())


def forecast_revenue(
    revenue: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    holidays: DataFrame,
    model_path: str,
    predictions_path: str,
) -> DataFrame:
    """Train on all days, save the model, and upsert its predictions for the two weeks after the last revenue date.

    Existing rows at `predictions_path` for those dates are replaced; earlier predictions are kept for later review.
    """
    model = RevenueModel.train(
        with_weather_and_holidays(
            filter_trading_days(revenue), weather, calendar, holidays
        )
    ).save(model_path)
    last_date = last_revenue_date(revenue)
    future_days = model.sites.select(
        "site_id", explode(sequence(lit(1), lit(HORIZON_DAYS))).alias("ahead")
    )
    future_days = future_days.select(
        "site_id", date_add(last_date, "ahead").alias("local_date")
    )
    predictions_table = StoredTable(
        revenue.sparkSession, predictions_path, PREDICTIONS_LAYOUT
    )
    upsert(
        predictions_table,
        pinned(
            model.score(
                with_weather_and_holidays(future_days, weather, calendar, holidays)
            )
        ),
        ["local_date"],
    )
    return predictions_table.read().filter(col("local_date") > last_date)


def explain_revenue(
    revenue: DataFrame, weather: DataFrame, calendar: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Decompose each trading day's `departure` from its site's usual revenue into `due_to_<factor>` rupiah amounts.

    Effects are multiplicative, so their combined impact is allocated in proportion to their logarithms. This is
    independent of factor order, and the contributions plus the `unexplained` residual sum exactly to `departure`.
    """
    days = pinned(
        with_weather_and_holidays(
            filter_trading_days(revenue), weather, calendar, holidays
        )
    )
    effects = {factor: col("effects")[factor] for factor in features()}
    usual_revenue = exp("level")
    total_effect = sum(effects.values())
    rupiah_per_log_unit = usual_revenue * coalesce(
        try_divide(expm1(total_effect), total_effect), lit(1.0)
    )
    return (
        RevenueModel.train(days)
        .score(days)
        .select(
            *SITE_DAY,
            "revenue",
            usual_revenue.alias("usual_revenue"),
            (col("revenue") - usual_revenue).alias("departure"),
            *[
                (effect * rupiah_per_log_unit).alias(f"due_to_{factor}")
                for factor, effect in effects.items()
            ],
            (col("revenue") - col("predicted_revenue")).alias("unexplained"),
        )
    )
