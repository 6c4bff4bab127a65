"""Customer segmentation with k-means, as an alternative to fixed RFM score thresholds."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ("days_since_last_order", "total_orders", "lifetime_revenue")


def with_clusters(
    customers: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add each customer's ``cluster``, numbered from 1 by descending centroid revenue.

    ``customers`` must have no nulls in :data:`FEATURE_COLUMNS`. It is read several times and should
    be materialized.
    """
    features = _standardize(
        customers, [F.log1p(F.greatest(name, F.lit(0))) for name in FEATURE_COLUMNS]
    )
    if features is None:
        return customers.withColumn("cluster", F.lit(1))

    training_df = customers.select(
        array_to_vector(F.array(*features)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-3).fit(training_df)
    centroids = sorted(model.clusterCenters(), key=lambda centroid: -centroid[-1])
    distances = F.array(
        *[
            sum((x - float(c)) * (x - float(c)) for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    nearest = F.array_position("distances", F.array_min("distances")).cast("int")
    clustered = customers.withColumn("distances", distances).withColumn(
        "cluster", nearest
    )
    return clustered.drop("distances")


def _standardize(df: DataFrame, features: Sequence[Column]) -> list[Column] | None:
    """Scale ``features`` to zero mean and unit variance.

    Constant features become 0. Returns ``None`` if all features are constant.
    """
    stats = df.agg(
        *[
            F.struct(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
            for x in features
        ]
    ).first()
    if not any(stddev for _, stddev in stats):
        return None
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
