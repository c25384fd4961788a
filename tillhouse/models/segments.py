"""Customer segmentation by k-means clustering on RFM metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.classifier import log_scale
from tillhouse.storage.scratch import materialize

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_buyers(rfm_metrics: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Add a `segment` to the output of `compute_rfm_metrics` using k-means on log-scaled, standardised metrics."""
    buyers = materialize(rfm_metrics, "buyers")
    log_cols = [log_scale(F.col(name)) for name in _RFM_COLUMNS]
    stats = buyers.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev, varies) in zip(log_cols, stats, strict=True)
        if varies
    ]
    if not scaled_cols:
        return buyers.withColumn("segment", F.lit(0))
    points = buyers.withColumn("features", F.array(*scaled_cols))
    vectors = points.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=40, tol=0.01).fit(vectors)
    centroids = _fill_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return points.select(
        *buyers.columns, _nearest_centroid(centroids)["segment"].alias("segment")
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col("features")[axis] - coordinate) ** 2
            for axis, coordinate in enumerate(centroid)
        )

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"), F.lit(index).alias("segment")
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _fill_empty_clusters(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Reseed each missing cluster at the point farthest from its centroid, as k-means may return fewer than `k`."""
    while True:
        segments = points.select(
            _nearest_centroid(centroids).alias("nearest"), "features"
        ).groupBy("nearest.segment")
        farthest = dict(
            segments.agg(F.max(F.struct("nearest.distance", "features"))).collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest)]
        distance, point = max(farthest.values())
        if len(centroids) == k or distance == 0:
            return sorted(centroids)
        centroids.append(point)
