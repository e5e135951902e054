"""Client segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.analytics.clients import compute_rfm_metrics
from fleetlake.models.result import ModelResult
from fleetlake.session import checkpoint

RFM_FEATURES = ("recency_days", "order_count", "spend")

# Grid cell width in standard deviations. Clients are binned into weighted cells before fitting. The grid does not
# grow with the number of clients, so k-means iterations cost the same at any scale.
CELL_WIDTH = 0.05

# K-means converges when no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.01


def segment_clients(
    orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> ModelResult:
    """Assign each client to one of ``num_segments`` clusters and report each cluster's size and centroid.

    The features are long-tailed, so they are log-transformed and standardized, with negative spend clipped to 0.
    Centroids are reported in the original units: days, orders and currency.
    """
    clients = compute_rfm_metrics(orders)
    log_features = {name: F.log1p(F.greatest(name, F.lit(0))) for name in RFM_FEATURES}
    stats = clients.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features.values())
    ).first()
    scaled_features = [
        (col - mean) / (std or 1)
        for col, (mean, std) in zip(log_features.values(), stats, strict=True)
    ]

    def aggregate_cells(*keys: Column) -> DataFrame:
        means = clients.groupBy(*keys).agg(
            F.array(*map(F.avg, scaled_features)).alias("mean"),
            F.count("*").alias("weight"),
        )
        return checkpoint(
            means.select(array_to_vector("mean").alias("features"), "weight")
        )

    cells = aggregate_cells(
        *(F.floor(feature / CELL_WIDTH) for feature in scaled_features)
    )
    if cells.count() < num_segments:
        cells = aggregate_cells(*scaled_features)
    # Use fewer clusters than requested only if there are too few distinct feature vectors.
    num_clusters = min(num_segments, cells.count())
    if num_clusters < 2:
        predictions = clients.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            tol=CENTRE_TOLERANCE,
            weightCol="weight",
        )
        model = kmeans.fit(cells).setPredictionCol("segment")
        predictions = model.transform(
            clients.withColumn("features", array_to_vector(F.array(*scaled_features)))
        ).drop("features")

    report = predictions.groupBy("segment").agg(
        F.count("*").alias("clients"),
        *(F.expm1(F.avg(col)).alias(name) for name, col in log_features.items())
    )
    return ModelResult(predictions, report)
