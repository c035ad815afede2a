"""K-means customer clustering, as an alternative to rule-based segmentation."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop

from tillbook.operators.rfm import METRICS
from tillbook.sources.scratch import materialize

CUSTOMERS_PER_TASK = 250_000


def customer_clusters(
    metrics: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` by clustering customers on their log-transformed, standardised metrics."""
    log_metrics = [log1p(col(name).cast("double")) for name in METRICS]
    num_customers, means, stddevs = metrics.agg(
        count("*"), array(*map(avg, log_metrics)), array(*map(stddev_pop, log_metrics))
    ).first()
    if not any(stddevs):
        return metrics.withColumn("cluster_no", lit(0))
    features = array(
        *[
            (log_metric - mean) / (stddev or math.inf)
            for log_metric, mean, stddev in zip(log_metrics, means, stddevs)
        ]
    )
    # K-means initialization samples by partition and row order, so make both depend only on the data.
    features_df = materialize(
        metrics.withColumn("point", array_to_vector(features))
        .repartition(math.ceil(num_customers / CUSTOMERS_PER_TASK), "customer_id")
        .sortWithinPartitions("customer_id")
    )
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        featuresCol="point",
        predictionCol="cluster_no",
    )
    return k_means.fit(features_df).transform(features_df).drop("point")
