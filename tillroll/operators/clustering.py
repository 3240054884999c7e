"""K-means clustering for materialized DataFrames whose ``features`` column is an array of doubles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.vectors import matrix_literal, squared_distance
from tillroll.workspace import map_concurrently, repartition_across_cores

MAX_ITERATIONS = 40


@dataclass(frozen=True)
class Scaling:
    """Per-column means and sample standard deviations used to standardize features."""

    names: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the mean and sample standard deviation of each of ``columns``."""
        stats = df.agg(
            F.array(*map(F.avg, columns)), F.array(*map(F.stddev_samp, columns))
        ).first()
        return cls(columns, *([value or 0.0 for value in values] for values in stats))

    def features(self) -> Column:
        """Return the columns as one array, standardized to zero mean and unit variance. Constant columns become 0."""
        stats = zip(self.names, self.means, self.deviations)
        return F.array(
            *(
                (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
                for name, mean, stddev in stats
            )
        )


def fit_centroids(
    points: DataFrame,
    k: int,
    tolerance: float = 1e-3,
    restarts: int = 1,
    seed: int = 42,
) -> list[list[float]]:
    """Run k-means ``restarts`` times and return up to ``k`` sorted centroids from the run with the lowest cost.

    A run converges when no centroid moves further than ``tolerance``.
    """
    if points.isEmpty():
        return []
    features = _with_ml_vectors(repartition_across_cores(points.select("features")))

    def fit(attempt: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=k, maxIter=MAX_ITERATIONS, tol=tolerance, seed=seed + attempt
        ).fit(features)
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    return min(map_concurrently(points.sparkSession, fit, range(restarts)))[1]


def assign_segments(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add ``segment``, the zero-based index of the nearest centroid, and the ``squared_distance`` to it."""
    distances = F.transform(
        matrix_literal(centroids),
        lambda centroid, index: F.struct(
            squared_distance("features", centroid).alias("squared_distance"),
            index.alias("segment"),
        ),
    )
    return points.select("*", F.inline(F.array(F.array_min(distances))))


def silhouette(assignments: DataFrame) -> float:
    """Compute the mean silhouette score (squared Euclidean) in linear time. Requires at least two segments."""
    return ClusteringEvaluator(predictionCol="segment").evaluate(
        _with_ml_vectors(assignments)
    )


def _with_ml_vectors(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(F.col("features")))
