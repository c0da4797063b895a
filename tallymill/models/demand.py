"""Product demand forecasting and price elasticity estimation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame

from tallymill.functions.literals import literal, literals
from tallymill.lines import filter_purchases
from tallymill.operators.frames import aggregate, materialize

# Candidate lookback windows, in weeks. The best one is selected by backtesting.
WINDOWS = (8, 13, 26)
_WEEKS_PER_YEAR = 52


def forecast_weekly_demand(
    staging: DataFrame, first_week: date, horizon: int = 4
) -> DataFrame:
    """Return forecast and actual demand per product for ``horizon`` weeks starting at ``first_week``.

    Demand is intermittent, with rare large orders, so the forecast is the median of the product's recent
    weeks, which minimizes absolute error. It is scaled by a seasonal factor based on total purchase lines
    in the same week a year earlier. The lookback window is selected by backtesting on the latest history.
    """
    history_weeks = _WEEKS_PER_YEAR + max(WINDOWS) + horizon
    week_expr = f"int(floor(datediff(date(invoice_date), {literal(first_week)}) / 7))"
    purchases = filter_purchases(staging).filter(
        f"invoice_date < {literal(first_week + timedelta(weeks=horizon))}"
    )
    # Older weeks are only needed to establish that a product exists, so collapse them into one bucket.
    weekly = aggregate(
        purchases,
        ["stock_code", f"greatest({week_expr}, {-history_weeks - 1}) AS week"],
        "sum(quantity) AS quantity",
        "count(*) AS lines",
    )
    weekly = materialize(weekly)
    lines_by_week = dict(
        aggregate(weekly.filter("week < 0"), ["week"], "sum(lines)").collect()
    )
    products = aggregate(
        weekly,
        ["stock_code"],
        "map_from_entries(collect_list(struct(week, quantity))) AS sold",
        "min(week) AS since",
    ).filter("since < 0")

    def build_error_expr(window: int) -> str:
        actual = f"transform(sequence({-horizon}, -1), week -> coalesce(sold[week], 0))"
        abs_errors = f"zip_with({actual}, forecast_{window}, (sale, forecast) -> abs(sale - forecast))"
        return f"sum(aggregate({abs_errors}, 0D, (error, miss) -> error + miss))"

    backtests = products.selectExpr(
        "sold",
        *(
            f"{_forecast_sql(lines_by_week, -horizon, horizon, w)} AS forecast_{w}"
            for w in WINDOWS
        ),
    )
    errors = backtests.selectExpr(*map(build_error_expr, WINDOWS)).first()
    _, best_window = min(zip((error or 0 for error in errors), WINDOWS))

    forecasts = products.selectExpr(
        "*", f"{_forecast_sql(lines_by_week, 0, horizon, best_window)} AS forecast"
    )
    return forecasts.selectExpr(
        "*", f"explode(sequence(0, {horizon - 1})) AS week"
    ).selectExpr(
        "stock_code",
        f"date_add({literal(first_week)}, 7 * week) AS week_start",
        "coalesce(sold[week], 0) AS actual_quantity",
        "forecast[week] AS forecast_quantity",
    )


def estimate_elasticities(staging: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) for each product where both vary."""
    regression_args = "ln(quantity), ln(unit_price)"
    fits = aggregate(
        filter_purchases(staging).filter("unit_price > 0"),
        ["stock_code"],
        "count(*) AS line_count",
        "count(DISTINCT unit_price) AS price_count",
        f"regr_slope({regression_args}) AS elasticity",
        f"regr_intercept({regression_args}) AS intercept",
        f"regr_r2({regression_args}) AS r_squared",
        "min(quantity) < max(quantity) AS quantity_varies",
    )
    return fits.filter(
        f"line_count >= {min_lines} AND price_count > 1 AND quantity_varies"
    ).drop("quantity_varies")


def _forecast_sql(
    lines_by_week: Mapping[int, int], origin: int, horizon: int, window: int
) -> str:
    """Build SQL for the array of weekly forecasts made at week ``origin`` from the preceding ``window`` weeks."""
    year_ago = origin - _WEEKS_PER_YEAR
    baseline_counts = [
        lines_by_week.get(week, 0) for week in range(year_ago - window, year_ago)
    ]
    horizon_counts = [
        lines_by_week.get(week, 0) for week in range(year_ago, year_ago + horizon)
    ]
    seasonal_factors = [
        count / fmean(baseline_counts) if all(baseline_counts) else 1.0
        for count in horizon_counts
    ]

    sorted_sales = f"sort_array(transform(sequence({origin - window}, {origin - 1}), week -> coalesce(sold[week], 0)))"
    median = (
        f"{sorted_sales}[{(window - 1) // 2}] / 2 + {sorted_sales}[{window // 2}] / 2"
    )
    return f"zip_with(array_repeat({median}, {horizon}), array({literals(seasonal_factors)}), (level, season) -> level * season)"
