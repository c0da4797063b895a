"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallymill.functions.literals import literal
from tallymill.models.clustering import assign_clusters
from tallymill.operators.frames import materialize, observed
from tallymill.reports.customers import rfm_measures

# Log-transform the features so that a few wholesalers do not dominate the clusters.
_RFM_FEATURES = {
    "recency": "log1p(recency_days)",
    "frequency": "log1p(frequency)",
    "monetary": "log1p(greatest(monetary, 0))",
}


def segments(staging: DataFrame, scoring_day: date, num_segments: int = 5) -> DataFrame:
    """Return each customer's RFM measures and ``segment``, using k-means on standardized log features."""
    stat_exprs = (
        f"array(avg({expr}), stddev_pop({expr})) AS {name}"
        for name, expr in _RFM_FEATURES.items()
    )
    customers, observation = observed(
        rfm_measures(staging, scoring_day), "count(*) AS customers"
    )
    customers = materialize(customers)
    feature_stats = customers.selectExpr(*stat_exprs).first()
    scaled = (
        f"({expr} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for expr, (mean, stddev) in zip(_RFM_FEATURES.values(), feature_stats)
    )
    clustered = assign_clusters(
        customers,
        observation.get["customers"],
        "customer_id",
        f"array({', '.join(scaled)})",
        num_segments,
    )
    return clustered.withColumnRenamed("cluster", "segment")
