"""Deterministic k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.operators.frames import materialize

_POINTS_PER_TASK = 250_000
_MIN_TASKS = 8
_SEED = 1


def assign_clusters(
    df: DataFrame, row_count: int, key: str, features_expr: str, n_clusters: int
) -> DataFrame:
    """Add a zero-based ``cluster`` column by running k-means on ``features_expr``, a SQL array of doubles.

    Spark samples the initial centroids per partition. Rows are therefore repartitioned and sorted first, so
    the layout depends only on ``row_count`` and the unique ``key``, not on the input files or the Spark cluster.
    """
    if min(row_count, n_clusters) < 2:
        return df.selectExpr("*", "0 AS cluster")
    partitioned = df.repartition(
        max(row_count // _POINTS_PER_TASK, _MIN_TASKS), key
    ).sortWithinPartitions(key)
    points = materialize(
        partitioned.withColumn("features", array_to_vector(expr(features_expr)))
    )
    model = KMeans(
        k=n_clusters, seed=_SEED, maxIter=20, tol=0.01, predictionCol="cluster"
    ).fit(points)
    return model.transform(points).drop("features")
