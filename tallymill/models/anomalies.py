"""Anomaly detection for invoices that pass all rule-based checks but are statistical outliers.

Each invoice is described by a few log-scale features, most of them relative to a product or customer
baseline. Its score is the Mahalanobis distance from the inlier distribution, so an unusual combination
of features is detected even if each value is common on its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tallymill.functions.dates import utc_date
from tallymill.functions.literals import literal, literals
from tallymill.functions.money import GROSS_REVENUE
from tallymill.lines import fact_lines
from tallymill.operators.frames import aggregate, materialize
from tallymill.operators.joins import attach

TRAITS = (
    "size",
    "value",
    "quantity",
    "price",
    "customer_habit",
    "time_of_week",
    "load_delay",
)

# The fraction of invoices treated as inliers when fitting the model, and the fraction left unflagged.
ORDINARY_SHARE = 0.975
UNFLAGGED_SHARE = 0.99

# Added to every variance so that a near-constant feature does not amplify tiny differences.
_VARIANCE_FLOOR = 0.05
_HOURS_IN_WEEK = 168


@dataclass(frozen=True)
class GaussianModel:
    """The feature mean and covariance of inlier invoices."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, invoices: DataFrame) -> GaussianModel:
        moment_exprs = (
            f"avg({left} * {right})"
            for left, right in combinations_with_replacement(TRAITS, 2)
        )
        stats = invoices.selectExpr(
            *(f"avg({feature})" for feature in TRAITS), *moment_exprs
        ).first()
        mean, upper_triangle = np.split(
            np.array([value or 0.0 for value in stats]), [len(TRAITS)]
        )
        second_moments = np.zeros((len(TRAITS), len(TRAITS)))
        second_moments[np.triu_indices(len(TRAITS))] = upper_triangle
        second_moments += np.triu(second_moments, 1).T
        return cls(
            mean,
            second_moments
            - np.outer(mean, mean)
            + _VARIANCE_FLOOR * np.eye(len(TRAITS)),
        )

    def distance(self) -> str:
        """Return a SQL expression for the Mahalanobis distance of a row's features."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        components = (
            " + ".join(
                f"{literal(weight)} * {offset}"
                for weight, offset in zip(row[: index + 1], self._offsets())
            )
            for index, row in enumerate(whitening)
        )
        return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"

    def oddest_trait(self) -> str:
        """Return a SQL expression for the name of the feature with the largest absolute z-score."""
        deviations = zip(TRAITS, self._offsets(), np.sqrt(np.diag(self.covariance)))
        z_scores = (
            f"struct(abs({offset}) / {literal(std)} AS by, '{name}' AS name)"
            for name, offset, std in deviations
        )
        return f"greatest({', '.join(z_scores)}).name"

    def _offsets(self) -> list[str]:
        return [
            f"({feature} - {literal(mean)})" for feature, mean in zip(TRAITS, self.mean)
        ]


def score_anomalies(staging: DataFrame) -> DataFrame:
    """Return every invoice with its ``anomaly_score``, its ``oddest_trait`` and a flag for the top 1% of scores.

    The model is fitted twice. The second fit excludes the outliers found by the first, which would
    otherwise distort the estimated distribution.
    """
    invoices = materialize(_build_features(fact_lines(staging)))
    initial_distance = GaussianModel.fit(invoices).distance()
    model = GaussianModel.fit(
        invoices.filter(
            f"{initial_distance} <= {_histogram_quantile(invoices, initial_distance, ORDINARY_SHARE)}"
        )
    )
    return invoices.selectExpr(
        "invoice_no",
        "invoice_date",
        "customer_id",
        "line_count",
        "invoice_total",
        f"bround({model.distance()}, 4) AS anomaly_score",
        f"{model.oddest_trait()} AS oddest_trait",
        f"anomaly_score > {_histogram_quantile(invoices, model.distance(), UNFLAGGED_SHARE)} AS is_anomaly",
    )


def _build_features(lines: DataFrame) -> DataFrame:
    invoices = aggregate(
        lines,
        ["invoice_no"],
        "min(invoice_date) AS invoice_date",
        "min_by(customer_id, stg_id) AS customer_id",
        "count(*) AS line_count",
        f"{GROSS_REVENUE} AS invoice_total",
        "ln(count(*)) AS size",
        "log1p(sum(abs(line_total))) AS value",
        f"log1p(abs(datediff({utc_date('min(loaded_at_utc)')}, date(min(invoice_date))))) AS load_delay",
        "weekday(min(invoice_date)) * 24 + hour(min(invoice_date)) AS hour_of_week",
    )
    invoices = materialize(
        invoices.join(_compute_product_deviations(lines).hint("merge"), "invoice_no")
    )

    counts_by_hour = dict(invoices.groupBy("hour_of_week").count().collect())
    smoothed_counts = np.array(
        [counts_by_hour.get(hour, 0) + 1 for hour in range(_HOURS_IN_WEEK)]
    )
    customer_means = aggregate(invoices, ["customer_id"], "avg(value) AS usual_value")
    return attach(
        invoices, customer_means, ["customer_id"], "invoice_no", "left"
    ).selectExpr(
        "*",
        "coalesce(value - usual_value, 0) AS customer_habit",
        f"array({literals(-np.log(smoothed_counts / smoothed_counts.sum()))})[hour_of_week] AS time_of_week",
    )


def _compute_product_deviations(lines: DataFrame) -> DataFrame:
    """Compute each invoice's largest ``quantity`` and ``price`` deviations from the per-product means.

    Only these two features require joining lines to products, so only their columns go through that join.
    """
    # Unpriced lines are routine stock corrections. Their log price is null, so they add no price deviation.
    log_qty = "log1p(abs(double(quantity)))"
    log_price = "ln(abs(unit_price))"
    means = aggregate(
        lines,
        ["stock_code"],
        f"avg({log_qty}) AS usual_amount",
        f"avg({log_price}) AS usual_cost",
    )
    return aggregate(
        attach(lines, means, ["stock_code"], "stg_id", "left"),
        ["invoice_no"],
        f"coalesce(max({log_qty} - usual_amount), 0) AS quantity",
        f"coalesce(max(abs({log_price} - usual_cost)), 0) AS price",
    )


def _histogram_quantile(df: DataFrame, distance: str, share: float) -> str:
    """Return the ``share`` quantile of ``distance``, rounded up to one decimal place, as a SQL literal.

    Unlike a quantile sketch, a histogram does not depend on partitioning. Distances are computed from
    log-scale features, so there are at most a few thousand bins.
    """
    histogram = sorted(
        aggregate(df, [f"ceil(10 * {distance})"], "count(*)").collect()
    ) or [(0, 0)]
    bins, counts = zip(*histogram)
    return literal(bins[np.searchsorted(np.cumsum(counts), share * sum(counts))] / 10)
