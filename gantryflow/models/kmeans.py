"""K-means clustering, fitted with MLlib, stored as a table and applied as a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    var_pop,
    zip_with,
)

from gantryflow.sources.literals import create_literal_table

MAX_STARTS = 8

CLUSTERING_SCHEMA = (
    "cluster_id int, size double, features array<string>, centre array<double>, "
    "means array<double>, deviations array<double>"
)


@dataclass(frozen=True)
class Clustering:
    """Cluster centres in the original feature units, with the scaling parameters used to fit them.

    ``centres`` has one row per cluster, and ``sizes`` holds each cluster's total point weight.
    """

    features: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def unfitted(
        cls, features: Sequence[str], points: DataFrame | None = None
    ) -> "Clustering":
        """Create a model with no clusters, fitting the feature scaling to ``points`` if given."""
        num_features = len(features)
        means = np.zeros(num_features)
        stddevs = np.ones(num_features)
        if points is not None:
            row = points.agg(*map(avg, features), *map(stddev_pop, features)).first()
            means, stddevs = np.nan_to_num(np.array(row, dtype=float)).reshape(
                2, num_features
            )
        return cls(features, means, stddevs, np.empty((0, num_features)), np.empty(0))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Clustering | None":
        """Load a model from the output of ``to_table``, or return ``None`` if it is empty."""
        rows = sorted(table.collect())
        if not rows:
            return None
        return cls(
            rows[0]["features"],
            np.array(rows[0]["means"]),
            np.array(rows[0]["deviations"]),
            np.array([row["centre"] for row in rows]),
            np.array([row["size"] for row in rows]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per cluster, with everything needed to assign points."""
        scaling = (self.means.tolist(), self.deviations.tolist())
        rows = [
            (
                index,
                float(self.sizes[index]),
                list(self.features),
                centre.tolist(),
                *scaling,
            )
            for index, centre in enumerate(self.centres)
        ]
        return create_literal_table(spark, rows, CLUSTERING_SCHEMA)

    def scaled(self) -> list[Column]:
        """Return the standardised feature columns. Constant features map to 0."""
        return [
            (col(name) - float(mean)) * float(factor)
            for name, mean, factor in zip(
                self.features, self.means, self._factors, strict=True
            )
        ]

    def nearest(self) -> Column:
        """Return the ID of the cluster whose centre is nearest to each row."""
        if not len(self.centres):
            return lit(None).cast("int")
        point = array(*self.scaled())
        centres = (self.centres - self.means) * self._factors
        distances = array(*[squared_distance(point, lit(centre)) for centre in centres])
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def ordered(self) -> "Clustering":
        """Return a copy with cluster IDs assigned in ascending order of the first feature."""
        order = np.argsort(self.centres[:, 0], kind="stable")
        return replace(self, centres=self.centres[order], sizes=self.sizes[order])

    def fit(
        self, points: DataFrame, k: int, baseline: Column | None = None
    ) -> "Clustering":
        """Fit ``k`` non-empty clusters, or fewer if there are fewer distinct points.

        K-means can converge to a poor local optimum. Try up to ``MAX_STARTS`` seeds, restarting
        if a cluster is empty or the cost exceeds that of the ``baseline`` grouping, and return
        the best fit.
        """
        distinct_points = points.groupBy(*self.features).count().take(k + 1)
        if len(distinct_points) <= k:
            # MLlib fails on so few points, and each point forms its own cluster anyway.
            table = np.array(distinct_points, dtype=float).reshape(
                -1, len(self.features) + 1
            )
            return replace(self, centres=table[:, :-1], sizes=table[:, -1]).ordered()

        baseline_cost = (
            np.inf if baseline is None else self._squared_error(points, baseline)
        )
        vectors = points.select(
            array_to_vector(array(*self.scaled())).alias("features")
        )
        attempts = []
        for seed in range(MAX_STARTS):
            model = KMeans(k=k, initSteps=5, maxIter=100, tol=1e-3, seed=seed).fit(
                vectors
            )
            centres = np.array(model.clusterCenters()) * self.deviations + self.means
            fitted = replace(self, centres=centres)._ordered_over(points)
            num_empty = k - len(fitted.centres)
            cost = model.summary.trainingCost
            attempts.append((num_empty, cost, fitted))
            if not num_empty and cost <= baseline_cost:
                break
        return min(attempts, key=lambda attempt: attempt[:2])[-1]

    def update(self, points: DataFrame, weight: Column, decay: float) -> "Clustering":
        """Incrementally update the centres and feature scaling from weighted points.

        Existing cluster weights are first multiplied by ``decay``. Cluster IDs are preserved.
        """
        sums, squares = (
            array(*[F.sum(weight * col(name) ** power) for name in self.features])
            for power in (1, 2)
        )
        by_cluster = points.filter(weight > 0).groupBy(self.nearest())
        cluster_stats = by_cluster.agg(F.sum(weight), sums, squares).collect()
        if not cluster_stats:
            return self
        sizes = self.sizes * decay
        centres = self.centres.copy()
        total = sizes.sum() * self.means
        total_squares = sizes.sum() * (self.deviations**2 + self.means**2)
        for index, count, new_sums, new_squares in cluster_stats:
            centres[index] = (centres[index] * sizes[index] + new_sums) / (
                sizes[index] + count
            )
            sizes[index] += count
            total += new_sums
            total_squares += new_squares
        means = total / sizes.sum()
        stddevs = np.sqrt(np.maximum(total_squares / sizes.sum() - means**2, 0))
        return Clustering(self.features, means, stddevs, centres, sizes)

    @property
    def _factors(self) -> np.ndarray:
        return 1 / np.where(self.deviations > 0, self.deviations, np.inf)

    def _ordered_over(self, points: DataFrame) -> "Clustering":
        """Drop empty clusters and order the rest by the mean first feature of their points."""
        stats = points.groupBy(self.nearest().alias("number")).agg(
            avg(self.features[0]).alias("mean"), F.count("*").alias("size")
        )
        _, cluster_ids, sizes = zip(
            *sorted(stats.select("mean", "number", "size").collect())
        )
        return replace(
            self, centres=self.centres[list(cluster_ids)], sizes=np.array(sizes, float)
        )

    def _squared_error(self, points: DataFrame, group_key: Column) -> float:
        squared_error = sum(map(var_pop, self.scaled())) * F.count("*")
        group_errors = points.groupBy(group_key.alias("group")).agg(
            squared_error.alias("error")
        )
        return group_errors.agg(F.sum("error")).first()[0]


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    squares = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squares, lit(0.0), lambda acc, x: acc + x)
