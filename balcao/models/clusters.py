"""Customer segmentation based on purchase behaviour instead of fixed revenue thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    lit,
    log,
    log1p,
    stddev_pop,
    try_divide,
)

from balcao.analytics.customers import aggregate_customer_activity

# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def cluster_customers(
    sales: DataFrame, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each buyer a k-means `cluster_id` based on recency, frequency and revenue.

    Features are log-transformed and standardised so that a few very large accounts do not form
    their own clusters.
    """
    buyers = aggregate_customer_activity(sales).select(
        "customer_id", "recency_days", "purchase_days", "revenue"
    )
    features = [log1p("recency_days"), log("purchase_days"), log("revenue")]
    means, stddevs = buyers.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    scaled_features = array(
        *(
            coalesce(try_divide(feature - lit(mean), lit(stddev)), lit(0.0))
            for feature, mean, stddev in zip(features, means, stddevs, strict=True)
        )
    )
    # Cap k at the number of distinct feature vectors.
    k = buyers.select(scaled_features).distinct().limit(n_clusters).count()
    if k < 2:
        return buyers.withColumn("cluster_id", lit(0))
    training = buyers.withColumn("features", array_to_vector(scaled_features))
    kmeans = KMeans(
        k=k, seed=seed, maxIter=100, tol=_TOLERANCE, predictionCol="cluster_id"
    )
    return kmeans.fit(training).transform(training).drop("features")
