"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.runtime import checkpoint_dataframe

_RFM_COLUMNS = ("recency_days", "order_count", "lifetime_value")


def segment(
    lifetime_values: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer a ``segment``, numbered from 1 in ascending order of mean spend.

    The RFM metrics are long-tailed, so they are log-transformed and standardised before running k-means.
    """
    customers = checkpoint_dataframe(
        lifetime_values.select("customer_unique_id", *_RFM_COLUMNS)
    )
    log_exprs = [f"log1p(greatest(double({column}), 0D))" for column in _RFM_COLUMNS]
    stats = customers.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in log_exprs)
    ).first()
    scaled_exprs = [
        f"({x} - {mean}D) / {stddev}D"
        for x, (mean, stddev, varies) in zip(log_exprs, stats)
        if varies
    ]
    if not scaled_exprs:
        return customers.withColumn("segment", F.lit(1))

    features = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    model = KMeans(
        k=num_segments, seed=seed, tol=0.005, maxIter=50, predictionCol="cluster"
    ).fit(features)
    clustered = model.transform(features)
    mean_spend = (
        clustered.groupBy("cluster")
        .agg(F.avg("lifetime_value").alias("spend"))
        .select("spend", "cluster")
    )
    clusters_by_spend = F.lit([row.cluster for row in sorted(mean_spend.collect())])
    return clustered.select(
        *customers.columns,
        F.array_position(clusters_by_spend, F.col("cluster"))
        .cast("int")
        .alias("segment"),
    )
