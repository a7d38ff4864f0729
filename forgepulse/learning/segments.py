"""K-means segmentation of repositories by popularity and activity."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.clock import MINUTE, floor_time
from forgepulse.workspace import materialize

logger = logging.getLogger(__name__)

FEATURE_COLUMNS = ("max_stars", "active_minutes", "push_count")


def aggregate_repo_activity(observations: DataFrame) -> DataFrame:
    """Compute maximum stars, distinct observed minutes and distinct pushes per repository."""
    return observations.groupBy("full_name").agg(
        F.greatest(F.max("stars"), F.lit(0)).alias("max_stars"),
        F.count_distinct(floor_time("observed_at", MINUTE)).alias("active_minutes"),
        F.count_distinct("pushed_at").alias("push_count"),
    )


def repo_activity_clusters(
    observations: DataFrame, k: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each repository a ``cluster_id``, numbering clusters in ascending order of stars.

    The features are long-tailed, so distances are computed on a log scale. Most repositories
    have the same feature values as others, so the model is fitted on the distinct points,
    weighted by repository count.
    """
    repos = materialize(aggregate_repo_activity(observations))
    points = materialize(
        repos.groupBy(*FEATURE_COLUMNS)
        .count()
        .withColumn("features", _feature_vector())
    )
    k = min(k, points.count())
    if k < 2:
        logger.warning("fewer than two different repositories; all are in one cluster")
        return repos.withColumn("cluster_id", F.lit(0).cast("bigint"))
    model = _fit_without_empty_cluster(points, k, seed)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    cluster_ids = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    ).cast("array<bigint>")
    predictions = model.transform(repos.withColumn("features", _feature_vector()))
    return predictions.select(
        *repos.columns, F.get(cluster_ids, "prediction").alias("cluster_id")
    )


def _feature_vector() -> Column:
    return array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS)))


def _fit_without_empty_cluster(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with ``k`` random points as centroids if a cluster ends up empty."""
    kmeans = KMeans(k=k, weightCol="count", maxIter=60, tol=1e-3, seed=seed)
    for attempt in range(1, 6):
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
        kmeans.setParams(initMode="random", seed=seed + attempt)
    logger.warning(
        "k-means keeps losing a cluster; taking %d of the points as centres", k
    )
    return kmeans.setMaxIter(0).fit(points)
