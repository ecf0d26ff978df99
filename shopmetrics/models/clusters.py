"""Customer segmentation with k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators.customers import rfm_metrics
from shopmetrics.workspace import checkpoint

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_clusters(
    cleaned_events: DataFrame, as_of: date, k: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) metrics, with a ``cluster`` from 0 to ``k - 1``.

    The metrics are skewed and on different scales, so they are log-transformed and standardised before clustering.
    """
    rfm = checkpoint(rfm_metrics(cleaned_events, as_of))
    log_metrics = [F.log1p(name) for name in _RFM_COLUMNS]
    means, stddevs = rfm.agg(
        F.array(*map(F.avg, log_metrics)), F.array(*map(F.stddev_pop, log_metrics))
    ).first()
    if not any(stddevs):
        return rfm.withColumn("cluster", F.lit(0))
    z_scores = [
        (col - mean) / stddev
        for col, mean, stddev in zip(log_metrics, means, stddevs, strict=True)
        if stddev
    ]
    features = rfm.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster").fit(
        features
    )
    return model.transform(features).drop("features")
