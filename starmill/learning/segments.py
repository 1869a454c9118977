"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import has_conflicting_values
from starmill.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_segments(
    rfm_values: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers by their RFM values and add a `segment` from 0 to `num_segments` - 1.

    Features are log-transformed so that a few very large accounts do not form their own clusters, then
    standardized so that each has equal weight.
    """
    customers = materialize(rfm_values)
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    stats = customers.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), has_conflicting_values(col))
            for col in log_cols
        )
    ).first()
    if not any(has_variance for _, _, has_variance in stats):
        return customers.withColumn("segment", F.lit(0))

    def standardize(
        col: Column, mean: float, stddev: float, has_variance: bool
    ) -> Column:
        return (col - mean) / stddev if has_variance else F.lit(0.0)

    feature_vector = array_to_vector(
        F.array(
            *(standardize(col, *col_stats) for col, col_stats in zip(log_cols, stats))
        )
    )
    with_features = customers.withColumn("features", feature_vector)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(with_features)
    return model.transform(with_features).drop("features")
