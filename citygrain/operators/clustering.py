"""k-means clustering on standardised features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.runtime import checkpoint_and_measure

_MAX_ATTEMPTS = 10


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Drop rows with missing ``features`` and add a ``cluster`` column.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.
    Clusters are numbered from 1, ordered by the mean of the first feature.
    """
    moments = {
        name: F.expr(
            f"array(avg({name}), IF(min({name}) = max({name}), 0D, stddev_pop({name})))"
        )
        for name in features
    }
    valid_df, metrics = checkpoint_and_measure(
        df.dropna(subset=list(features)), **moments
    )
    standardised = []
    for name in features:
        mean, stddev = metrics[name]
        standardised.append((F.col(name) - mean) / stddev if stddev else F.lit(0.0))
    points = valid_df.withColumn("_point", F.array(*standardised))

    distinct = [row[0] for row in points.select("_point").distinct().take(k + 1)]
    if not distinct:
        return valid_df.withColumn("cluster", F.lit(None).cast("int"))
    # An initialisation can leave a cluster empty; if so, retry with a different seed.
    for attempt in range(_MAX_ATTEMPTS):
        centroids = (
            distinct
            if len(distinct) <= k
            else _fit_centroids(points, k, seed + attempt)
        )
        assigned = points.withColumn("_centre", _nearest_centroid(centroids))
        means = assigned.groupBy("_centre").agg(F.avg(features[0])).collect()
        if len(means) == min(k, len(distinct)):
            centroid_order = F.lit(
                [index for index, _ in sorted(means, key=lambda row: row[::-1])]
            )
            cluster = F.array_position(centroid_order, F.col("_centre")).cast("int")
            return assigned.select(*valid_df.columns, cluster.alias("cluster"))
    raise RuntimeError(
        f"k-means found no {k} non-empty clusters in {_MAX_ATTEMPTS} attempts"
    )


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    # Sort so that the seeded initialisation does not depend on the input row order.
    vectors = points.sortWithinPartitions("_point").select(
        array_to_vector("_point").alias("features")
    )
    model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-3).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow(_point[{axis}] - ({value}D), 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array_position(array({distances}), array_min(array({distances})))")
