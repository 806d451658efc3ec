"""Cluster customers by recency, frequency and amount using k-means."""

import json
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from churnlake.session import materialize
from churnlake.sources.files import HadoopFileSystem

CLUSTER_FEATURES = ("log_idle", "log_count", "log_amount")
POINTS_PER_PARTITION = 200_000
MIN_PARTITIONS = 8


@dataclass(frozen=True)
class Grouping:
    """Feature standardisation parameters and the cluster centres in standardised space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return a customer's standardised features. Zero-variance features map to 0."""
        return [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(CLUSTER_FEATURES, self.means, self.deviations)
        ]

    def nearest_group(self) -> Column:
        """Return the index of the cluster centre nearest to a customer."""
        point = self.point()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            )
        ).cast("array<double>")
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopFileSystem(spark).create_text(path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Grouping":
        return cls(**json.loads(HadoopFileSystem(spark).read_text(path)))


def build_cluster_features(customer_view: DataFrame) -> DataFrame:
    """Return log-scaled idle days, transaction count and amount for customers who transacted."""
    return customer_view.where(col("total_transacciones") > 0).select(
        "id_cliente",
        log1p("dias_sin_transaccion").alias("log_idle"),
        log1p("total_transacciones").alias("log_count"),
        log1p(greatest("monto_total", lit(0))).alias("log_amount"),
    )


def fit_clusters(features: DataFrame, n_clusters: int = 5, seed: int = 0) -> Grouping:
    """Fit k-means to ``build_cluster_features`` output, numbering clusters by ascending amount."""
    count, means, stddevs = features.agg(
        F.count("*"),
        array(*map(avg, CLUSTER_FEATURES)),
        array(*map(stddev_pop, CLUSTER_FEATURES)),
    ).first()
    scaler = Grouping(means, stddevs, centres=[])
    if count == 0:
        return scaler
    # Initial centres are sampled by row position, so partitioning and order must be deterministic.
    n_partitions = max(MIN_PARTITIONS, ceil(count / POINTS_PER_PARTITION))
    points = (
        features.repartition(n_partitions, "id_cliente")
        .sortWithinPartitions("id_cliente")
        .select(array_to_vector(array(*scaler.point())).alias("features"))
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.01).fit(points)
    centres = sorted(
        (centre.tolist() for centre in model.clusterCenters()), key=lambda c: c[::-1]
    )
    return Grouping(means, stddevs, centres)


def cluster_customers(
    customer_view: DataFrame, path: str, n_clusters: int = 5
) -> DataFrame:
    """Fit a clustering model, save it as JSON, and assign each customer a ``cluster_id``."""
    features = materialize(build_cluster_features(customer_view))
    model = fit_clusters(features, n_clusters)
    model.save(customer_view.sparkSession, path)
    return features.withColumn("cluster_id", model.nearest_group())
