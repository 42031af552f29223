"""Customer segmentation with k-means, as an alternative to fixed quintile rules."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit, stddev_pop

from tillbook.operators.rfm import rfm_measures
from tillbook.session import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
# A standard deviation below this is treated as floating-point noise in a constant feature.
CONSTANT_FEATURE_TOLERANCE = 1e-12


def cluster_customers(
    order_revenue: DataFrame, as_of: date, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's recency, frequency, monetary value and ``cluster_id``.

    Features are log-transformed and standardized, so that outliers such as resellers do not form
    their own cluster and no feature dominates. Clusters are numbered in ascending order of spend.
    """
    rfm = materialize(rfm_measures(order_revenue, as_of))
    log_features = [expr(f"log1p(greatest({column}, 0))") for column in RFM_COLUMNS]
    means, stddevs = rfm.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    scaled_features = [
        (
            (feature - mean) / stddev
            if (stddev or 0) > CONSTANT_FEATURE_TOLERANCE
            else None
        )
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    if all(col is None for col in scaled_features):
        return rfm.withColumn("cluster_id", lit(0))

    features_df = rfm.withColumn(
        "features",
        array_to_vector(array(*(col for col in scaled_features if col is not None))),
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.005).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    cluster_ids = lit(
        [clusters_by_spend.index(cluster) for cluster in range(len(centroids))]
    )
    return model.transform(features_df).select(
        *rfm.columns, cluster_ids[F.col("prediction")].alias("cluster_id")
    )
