"""K-means clustering of days into weather regimes and of sites into segments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, lit, stddev_pop, when

from tillcast.functions.clock import HOURS_PER_DAY, TRADING_HOURS
from tillcast.functions.columns import all_not_null
from tillcast.models.fit import FitResult, log_fit_result
from tillcast.operators.evaluation import pinned, run_concurrently
from tillcast.transforms.orders import TillExports
from tillcast.transforms.weather import SITE_DAY

REGIME_MEASURES = ("avg_temp", "avg_humidity", "avg_wind", "total_rain", "avg_cloud")


def with_clusters(
    df: DataFrame,
    features_col: str,
    output_col: str,
    num_clusters: int,
    num_starts: int = 4,
) -> DataFrame:
    """Cluster rows on `features_col` and add the cluster id as `output_col`, numbered in sorted centroid order.

    K-means can converge to a local optimum, so the lowest-cost model of several initialisations is kept.
    """
    if df.isEmpty():
        return df.withColumn(output_col, lit(0))
    vectors = df.withColumn("features", array_to_vector(features_col))
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = partial(
        KMeans, k=num_clusters, maxIter=40, solver="row", predictionCol=output_col
    )
    fit_jobs = [partial(k_means(seed=seed).fit, vectors) for seed in range(num_starts)]
    best_model = min(
        run_concurrently(df.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        best_model.transform(vectors)
        .withColumn(output_col, get(cluster_ids, col(output_col)))
        .drop("features")
    )


def cluster_weather_regimes(
    weather: DataFrame, revenue: DataFrame, num_regimes: int = 4
) -> FitResult:
    """Cluster all site-days into regimes by their standardised weather measures, and join their revenue."""
    days = pinned(
        weather.select(*SITE_DAY, *REGIME_MEASURES).filter(
            all_not_null(*REGIME_MEASURES)
        )
    )
    measure_stats = days.agg(
        *[array(avg(name), stddev_pop(name)) for name in REGIME_MEASURES]
    ).first()
    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(REGIME_MEASURES, measure_stats, strict=True)
    ]
    clustered_days = with_clusters(
        days.withColumn("point", array(*standardised)), "point", "regime", num_regimes
    )
    clustered_days = clustered_days.join(revenue, SITE_DAY, "left")
    profiles = clustered_days.groupBy("regime").agg(
        count("*").alias("days"),
        *[avg(name).alias(name) for name in (*REGIME_MEASURES, "revenue")]
    )
    result = clustered_days.select(*SITE_DAY, "regime", "revenue")
    return log_fit_result(
        "weather regimes",
        result,
        regimes=[row.asDict() for row in sorted(profiles.collect())],
    )


def cluster_sites_by_sales_hours(
    tills: TillExports, num_segments: int = 4, min_orders: int = 100
) -> FitResult:
    """Cluster sites by their hourly order distribution, to find those the trading-hours window fits poorly."""
    hour = col("order_hour")
    order_count = col("order_count")
    hourly_shares = [
        F.sum(when(hour == h, order_count).otherwise(0)) / F.sum(order_count)
        for h in range(HOURS_PER_DAY)
    ]
    evening_share = F.sum(
        when(hour.isin(*TRADING_HOURS), order_count).otherwise(0)
    ) / F.sum(order_count)
    sites = pinned(
        tills.current_summary(["order_hour"])
        .groupBy("site_id")
        .agg(
            F.sum(order_count).alias("order_count"),
            evening_share.alias("evening_share"),
            array(*hourly_shares).alias("shares"),
        )
        .filter(order_count >= min_orders)
    )
    clustered_sites = with_clusters(sites, "shares", "segment", num_segments)
    mean_shares = array(*[avg(col("shares")[h]) for h in range(HOURS_PER_DAY)])
    profiles = clustered_sites.groupBy("segment").agg(
        count("*").alias("sites"), mean_shares.alias("hourly_shares")
    )
    report = [row.asDict() for row in sorted(profiles.collect())]
    return log_fit_result(
        "site segments", clustered_sites.drop("shares"), segments=report
    )
