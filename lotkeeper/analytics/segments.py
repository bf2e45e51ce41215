"""Groups of products that sell on the same weekdays, for planning refill days."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    dayofweek,
    lit,
    sqrt,
)

from lotkeeper.analytics.demand import filter_demand_sales
from lotkeeper.functions.calendar import to_calendar_date
from lotkeeper.sources.scratch import materialize

_WEEKDAYS = range(7)


def cluster_by_weekday(
    sales: DataFrame, segments: int = 3, min_sales: int = 30, restarts: int = 4
) -> DataFrame:
    """Cluster products by the share of their sales on each weekday, using k-means.

    The best of several starts is kept, as one alone can settle badly. ``peak_day`` counts from
    Sunday as 1, and ``distance`` is measured to the plain mean of the segment's profiles.
    """
    weekday = dayofweek(to_calendar_date("sold_at")) - 1
    profiles = materialize(
        filter_demand_sales(sales)
        .groupBy("product_id")
        .agg(
            count("*").alias("sale_count"),
            array(*(count_if(weekday == day) for day in _WEEKDAYS)).alias("counts"),
        )
        .filter(col("sale_count") >= min_sales)
        .selectExpr(
            "product_id",
            "sale_count",
            "CAST(array_position(counts, array_max(counts)) AS int) AS peak_day",
            "transform(counts, sales -> sales / sale_count) AS profile",
        )
    ).withColumn("features", array_to_vector(col("profile")))

    if profiles.isEmpty():
        assigned = profiles.withColumn("segment", lit(0))
    else:
        assigned = _fit_best_kmeans(profiles, segments, restarts).transform(profiles)

    profile = col("profile")
    centre = col("centre")
    centres = assigned.groupBy("segment").agg(
        array(*(avg(profile[day]) for day in _WEEKDAYS)).alias("centre")
    )
    distance = sqrt(sum((profile[day] - centre[day]) ** 2 for day in _WEEKDAYS))
    # One row per segment.
    return assigned.join(broadcast(centres), "segment").select(
        "product_id", "sale_count", "peak_day", "segment", distance.alias("distance")
    )


def _fit_best_kmeans(profiles: DataFrame, segments: int, restarts: int) -> KMeansModel:
    """Fit from several starts side by side, as each is a chain of short jobs."""

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails if there are fewer distinct profiles than segments.
        return KMeans(k=segments, seed=seed, solver="row", predictionCol="segment").fit(
            profiles
        )

    with ThreadPoolExecutor(restarts) as pool:
        in_job_group = inheritable_thread_target(profiles.sparkSession)
        fits = [pool.submit(in_job_group(fit), seed) for seed in range(restarts)]
    return min(
        (done.result() for done in fits), key=lambda model: model.summary.trainingCost
    )
