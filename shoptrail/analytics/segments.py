"""User segmentation by page view distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import or_zero
from shoptrail.functions.rules import PAGE_NUMBERS, page_number
from shoptrail.sources.scratch import Scratch, stage

_SHARE_COLUMNS = [f"share_{number}" for number in PAGE_NUMBERS]


def user_segments(
    views: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Return each user's ``views`` and ``segment``, using k-means on their shares of the ten pages."""
    shares = (
        or_zero(F.sum(F.when(F.col("number") == number, F.col("count"))))
        / F.sum("count")
        for number in PAGE_NUMBERS
    )
    counts = (
        views.groupBy("user_id", "page")
        .count()
        .withColumn("number", page_number("page"))
    )
    profiles = counts.groupBy("user_id").agg(F.sum("count"), *shares)
    profiles = stage(profiles.toDF("user_id", "views", *_SHARE_COLUMNS), "profiles")
    return profiles.select(
        "user_id",
        "views",
        _nearest_centroid(_fit_centroids(profiles, num_segments, num_runs)),
    )


def _fit_centroids(
    profiles: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    """Return the centroids of the best k-means run on distinct profiles, weighted by user count."""
    with Scratch(profiles.sparkSession) as scratch:
        distinct_profiles = scratch.stage(
            profiles.groupBy(*_SHARE_COLUMNS).count(), "distinct_profiles"
        )
        if distinct_profiles.count() <= num_segments:
            return sorted(
                map(list, distinct_profiles.select(*_SHARE_COLUMNS).collect())
            )
        training = VectorAssembler(
            inputCols=_SHARE_COLUMNS, outputCol="features"
        ).transform(distinct_profiles)
        k_means = KMeans(
            k=num_segments,
            weightCol="count",
            initSteps=num_segments,
            maxIter=100,
            tol=1e-3,
        )
        best_model = min(
            (k_means.setSeed(seed).fit(training) for seed in range(num_runs)),
            key=lambda model: model.summary.trainingCost,
        )
        return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(_SHARE_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (
        (F.array_position(distances, F.array_min(distances)) - 1)
        .cast("int")
        .alias("segment")
    )
