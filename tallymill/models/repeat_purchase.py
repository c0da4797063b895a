"""Predict which customers will buy again in the next quarter."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.functions.dates import calendar_months_between
from tallymill.functions.literals import literal
from tallymill.lines import filter_purchases
from tallymill.operators.frames import aggregate, materialize, observed

FEATURES = (
    "sqrt(recency_days)",
    "ln(order_days)",
    "ln(tenure_days + 30)",
    "log1p(recent_order_days)",
    # Sales are seasonal, so the same quarter of the previous year sets the baseline.
    "double(quarters_back % 4 = 0)",
)


def predict_repeat_purchases(staging: DataFrame, quarter_start: date) -> DataFrame:
    """Predict each existing customer's ``probability`` of buying in the quarter starting at ``quarter_start``.

    A logistic regression is trained on customer snapshots taken at the start of every earlier quarter
    since their first purchase, labelled by whether they bought in that quarter. The returned
    ``bought_again`` is the actual outcome, included for evaluation and never used in training.
    """
    snapshots, observation = observed(
        build_customer_snapshots(staging, quarter_start),
        "count_if(quarters_back > 0) AS examples",
        "count_if(quarters_back > 0 AND bought_again) AS repeats",
    )
    snapshots = materialize(snapshots)
    num_examples = observation.get["examples"]
    num_positives = observation.get["repeats"]
    if 0 < num_positives < num_examples:
        probability = _fit(snapshots.filter("quarters_back > 0"), num_examples)
    else:
        probability = literal((num_positives + 1) / (num_examples + 2))
    return snapshots.filter("quarters_back = 0").selectExpr(
        "customer_id", "recency_days", "bought_again", f"{probability} AS probability"
    )


def build_customer_snapshots(staging: DataFrame, quarter_start: date) -> DataFrame:
    """Build labelled customer features as of the start of the target quarter and of each earlier quarter."""
    purchases = filter_purchases(staging).filter("customer_id IS NOT NULL")
    order_days = purchases.selectExpr(
        "customer_id", "date(invoice_date) AS day"
    ).distinct()
    # With one row per customer and day, each window partition is bounded by the number of calendar days.
    order_days = order_days.selectExpr(
        "*", "min(day) OVER (PARTITION BY customer_id) AS first_day"
    )
    max_quarters_back = f"greatest({calendar_months_between('first_day', literal(quarter_start))} - 1, 0) div 3"
    exploded = order_days.selectExpr(
        "*", f"explode(sequence(0, int({max_quarters_back}))) AS quarters_back"
    )
    exploded = exploded.selectExpr(
        "*", f"add_months({literal(quarter_start)}, -3 * quarters_back) AS start"
    ).selectExpr("*", "if(day < start, datediff(start, day), NULL) AS age")
    return aggregate(
        exploded,
        ["customer_id", "quarters_back"],
        "min(age) AS recency_days",
        "max(age) AS tenure_days",
        "count(age) AS order_days",
        "count_if(age <= 182) AS recent_order_days",
        "bool_or(day >= start AND day < add_months(start, 3)) AS bought_again",
    ).filter("order_days > 0")


def _fit(examples: DataFrame, num_examples: int) -> str:
    """Fit the model and return it as a SQL expression. Regularization only matters for small training sets."""
    features = array_to_vector(expr(f"array({', '.join(FEATURES)})"))
    training = examples.select(
        features.alias("features"), expr("double(bought_again) AS label")
    )
    model = LogisticRegression(regParam=1 / num_examples, maxIter=30, tol=1e-4).fit(
        training
    )
    # Round the coefficients, because their last digits depend on task completion order.
    terms = (
        f"{weight:.6f}D * {feature}"
        for weight, feature in zip(model.coefficients.toArray(), FEATURES)
    )
    return f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))"
