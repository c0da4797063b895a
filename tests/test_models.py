"""Evaluate the models on held-out data against simple baselines that they must outperform."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallymill import session
from tallymill.clock import SCORING_DAY
from tallymill.models import (
    anomalies,
    categories,
    demand,
    queries,
    recommendations,
    repeat_purchase,
    segments,
)
from tallymill.models.queries import HELD_OUT_QUARTER, HELD_OUT_WEEK
from tallymill.models.sql import DATED_PURCHASES
from tallymill.reports.sql import (
    CUSTOMER_RFM_SCORES,
    INVOICE_TOTALS,
    UNIT_PRICE_OUTLIERS,
)
from tallymill.sources.tables import read_staging
from tallymill.sql import FACT_LINES, NET
from tests.support import (
    get_data_dir,
    get_executed_plan,
    rows_of,
    run_sql,
    get_shuffle_columns,
    staging_lines,
)


@pytest.fixture(scope="module")
def bought(data):
    return rows_of(run_sql(data, DATED_PURCHASES))


def read_staging_before(spark, data, cutoff: date):
    return (
        read_staging(spark, data)
        .filter(f"invoice_date < '{cutoff}'")
        .repartition(3, "quantity")
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_segments_are_compact_and_deterministic(spark, data):
    actual = rows_of(queries.customer_segments(spark, data))
    rfm_rows = rows_of(run_sql(data, CUSTOMER_RFM_SCORES))
    assert [row[:4] for row in actual] == [row[:4] for row in rfm_rows]
    points = np.log1p(np.array([row[1:4] for row in actual], float).clip(0))
    points = (points - points.mean(0)) / points.std(0)
    labels = np.array([row[4] for row in actual])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.9
    assert within_cluster_sum_of_squares(
        points, labels
    ) < within_cluster_sum_of_squares(points, np.array([row[-1] for row in rfm_rows]))
    assert (
        rows_of(
            segments.segments(
                read_staging_before(spark, data, SCORING_DAY), SCORING_DAY
            )
        )
        == actual
    )


def test_identical_customers_share_a_segment(spark):
    staging_df = staging_lines(
        spark, *({"customer_id": customer} for customer in range(3))
    )
    assert {
        row.segment for row in segments.segments(staging_df, SCORING_DAY).collect()
    } == {0}


def test_recommendations_beat_popularity_baseline_without_data_leakage(
    spark, data, bought
):
    history, holdout = defaultdict(set), set()
    for customer, code, day, _ in bought:
        if customer is not None:
            (
                history[customer].add(code)
                if day < HELD_OUT_QUARTER
                else holdout.add((customer, code))
            )
    buyer_counts = Counter(code for codes in history.values() for code in codes)
    popular = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline = {
        (c, code)
        for c, codes in history.items()
        for code in [p for p in popular if p not in codes][:10]
    }

    actual = rows_of(queries.product_recommendations(spark, data))
    assert [row[:2] for row in actual] == [
        (customer, rank) for customer in sorted(history) for rank in range(1, 11)
    ]
    recommended = {(customer, code) for customer, _, code, _ in actual}
    assert len(recommended) == len(actual) and all(
        code in buyer_counts and code not in history[c] for c, code in recommended
    )
    assert all(
        prev[3] >= curr[3]
        for prev, curr in zip(actual, actual[1:])
        if prev[0] == curr[0]
    )
    assert len(recommended & holdout) > len(baseline & holdout)
    assert (
        rows_of(
            recommendations.recommend_products(
                read_staging_before(spark, data, HELD_OUT_QUARTER), HELD_OUT_QUARTER
            )
        )
        == actual
    )


def test_recommends_remaining_products_when_customer_bought_nearly_all(spark):
    history = {1: range(14), 2: range(12), 3: [13]}
    lines = [
        {"customer_id": c, "stock_code": f"P{n}", "description": None}
        for c in history
        for n in history[c]
    ]
    actual = rows_of(
        recommendations.recommend_products(
            staging_lines(spark, *lines), HELD_OUT_QUARTER
        )
    )
    assert Counter(row[0] for row in actual) == {2: 2, 3: 10} and [
        row[2] for row in actual[:2]
    ] == ["P13", "P12"]


def test_repeat_purchase_model_meets_auc_and_brier_baselines_without_data_leakage(
    spark, data, bought
):
    actual = rows_of(queries.repeat_purchase_model(spark, data))
    last_purchase = {}
    for customer, _, day, _ in bought:
        if customer is not None and day < HELD_OUT_QUARTER:
            last_purchase[customer] = max(day, last_purchase.get(customer, day))
    holdout_buyers = {
        customer
        for customer, _, day, _ in bought
        if HELD_OUT_QUARTER <= day <= date(2024, 12, 31)
    }
    assert [row[:3] for row in actual] == [
        (c, (HELD_OUT_QUARTER - day).days, c in holdout_buyers)
        for c, day in last_purchase.items()
    ]

    _, recency, labels, probabilities = map(np.array, zip(*actual))
    assert area_under_curve(probabilities, labels) >= area_under_curve(-recency, labels)
    assert ((probabilities - labels) ** 2).mean() < labels.var()
    no_holdout_df = repeat_purchase.predict_repeat_purchases(
        read_staging_before(spark, data, HELD_OUT_QUARTER), HELD_OUT_QUARTER
    )
    assert [row[3] for row in rows_of(no_holdout_df)] == list(probabilities)


def test_customer_snapshots_cover_every_quarter_since_first_purchase(spark):
    staging_df = staging_lines(
        spark,
        {"invoice_date": datetime(2021, 12, 31)},
        {"invoice_date": datetime(2022, 5, 1)},
    )
    snapshots_df = repeat_purchase.build_customer_snapshots(
        staging_df, HELD_OUT_QUARTER
    ).select("quarters_back", "bought_again")
    assert rows_of(snapshots_df) == [
        (quarters_back, quarters_back == 10) for quarters_back in range(12)
    ]


def test_forecasts_beat_naive_and_zero_baselines_without_data_leakage(
    spark, data, bought
):
    weekly_demand = Counter()
    for _, code, day, quantity in bought:
        weekly_demand[code, day - timedelta(day.weekday())] += quantity
    known_codes = sorted({code for code, week in weekly_demand if week < HELD_OUT_WEEK})
    weeks = [HELD_OUT_WEEK + timedelta(weeks=offset) for offset in range(4)]
    forecasts = rows_of(queries.product_demand_forecast(spark, data))
    assert [row[:3] for row in forecasts] == [
        (code, week, weekly_demand[code, week])
        for code in known_codes
        for week in weeks
    ]

    abs_error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
    assert abs_error < sum(
        abs(row[2] - weekly_demand[row[0], HELD_OUT_WEEK - timedelta(weeks=1)])
        for row in forecasts
    )
    assert (
        abs_error < sum(row[2] for row in forecasts)
        and min(row[3] for row in forecasts) >= 0
    )
    no_holdout_df = demand.forecast_weekly_demand(
        read_staging_before(spark, data, HELD_OUT_WEEK), HELD_OUT_WEEK
    )
    assert [row[3] for row in rows_of(no_holdout_df)] == [row[3] for row in forecasts]


def test_injected_anomalies_score_highest_with_correct_feature_attribution(spark):
    rng = random.Random(1)

    def make_line(invoice_no: str, **overrides) -> dict:
        invoice_date = datetime(
            2024, 1, rng.choice([1, 2, 8, 9, 15, 16]), rng.randrange(9, 12)
        )
        product = rng.randrange(1, 9)
        line = {
            "invoice_no": invoice_no,
            "stock_code": f"P{product}",
            "customer_id": rng.choice([None, *range(20)]),
            "quantity": rng.randrange(1, 7),
            "unit_price": product * rng.uniform(0.9, 1.1),
            "invoice_date": invoice_date,
            **overrides,
        }
        return {"loaded_at_utc": line["invoice_date"] + timedelta(1), **line}

    injected = {
        "price": {"stock_code": "P1", "unit_price": 100.0},
        "quantity": {"stock_code": "P1", "unit_price": 1.0, "quantity": 400},
        "time_of_week": {"invoice_date": datetime(2024, 1, 7, 3)},
        "load_delay": {"loaded_at_utc": datetime(2025, 1, 1)},
    }
    lines = [make_line(str(rng.randrange(450))) for _ in range(1200)]
    lines += [
        make_line(feature, **overrides) for feature, overrides in injected.items()
    ]
    top_rows = (
        anomalies.score_anomalies(staging_lines(spark, *lines))
        .orderBy("anomaly_score")
        .tail(len(injected))
    )
    assert {(row.invoice_no, row.oddest_trait, row.is_anomaly) for row in top_rows} == {
        (f, f, True) for f in injected
    }


def test_flags_extreme_price_outliers_and_most_out_of_range_dates(spark):
    data = get_data_dir("sf0.1")
    scored = queries.invoice_anomaly_scores(spark, data).collect()
    outliers = run_sql(data, UNIT_PRICE_OUTLIERS).to_pylist()
    mispriced_invoices = {
        line["invoice_no"]
        for line in outliers
        if line["unit_price"] > 50 * line["median_price"]
    }
    assert mispriced_invoices and mispriced_invoices <= {
        row.invoice_no for row in scored if row.is_anomaly
    }
    assert (
        np.mean(
            [
                row.is_anomaly
                for row in scored
                if not 2020 < row.invoice_date.year < 2030
            ]
        )
        > 0.5
    )


def test_every_invoice_gets_a_finite_score_independent_of_partitioning(
    spark, lopsided_data
):
    actual = (
        queries.invoice_anomaly_scores(spark, lopsided_data)
        .orderBy("invoice_no")
        .collect()
    )
    assert [row.invoice_no for row in actual] == [
        row[0] for row in rows_of(run_sql(lopsided_data, INVOICE_TOTALS))
    ]
    assert np.isfinite([row.anomaly_score for row in actual]).all()
    rescored_df = anomalies.score_anomalies(
        read_staging(spark, lopsided_data).repartition(5)
    )
    assert rescored_df.orderBy("invoice_no").collect() == actual


def test_descriptions_without_shared_words_yield_no_categories(spark):
    staging_df = staging_lines(
        spark,
        *(
            {"stock_code": word, "description": word}
            for word in ("mug", "pen", "toy", "7")
        ),
    )
    assert {
        row.category for row in categories.learn_categories(staging_df).collect()
    } == {None}


def test_recovers_synthetic_categories_despite_shared_colour_words(spark):
    rng = random.Random(2)
    labels = {
        f"{label}{n}": label
        for label in ("pot", "toy", "чай", "pen")
        for n in range(100)
    }
    lines = [
        {
            "stock_code": code,
            "description": f"{label}range{rng.choice('abcdefghij')} {rng.choice(['RED', 'BLUE', 'GREEN'])},"
            f" {label}item{rng.choice('abcdefghij')} 12",
        }
        for code, label in labels.items()
    ]
    staging_df = staging_lines(
        spark,
        *lines,
        {"stock_code": "none", "description": None},
        {"stock_code": "odd"},
    )
    actual = categories.categorized_products(
        staging_df, categories.learn_categories(staging_df)
    ).collect()
    assert {(labels.get(row.stock_code), row.category[:3]) for row in actual} == {
        *((label, label) for label in labels.values()),
        (None, categories.UNCATEGORIZED[:3]),
    }
    assert {row.category_id for row in actual} == set(range(5))


def test_categories_cover_catalogue_with_large_vocabulary(spark):
    rng = random.Random(3)

    def make_word(prefix: str) -> str:
        return prefix + "".join(
            "abcdefghij"[int(digit)] for digit in str(rng.randrange(2000))
        )

    labels = {
        f"{label}{n}": label
        for label in ("pot", "toy", "tea", "pen")
        for n in range(10_000)
    }
    lines = (
        {
            "stock_code": code,
            "description": f"{make_word(label)} RED {make_word(label)}",
        }
        for code, label in labels.items()
    )
    actual = categories.learn_categories(staging_lines(spark, *lines)).collect()
    assert {row.category_id for row in actual} - {None} == {1, 2, 3, 4}
    assert sum(
        (row.category or "")[:3] == labels[row.stock_code] for row in actual
    ) > 0.99 * len(labels)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_no_category_dominates_and_few_products_are_uncategorized(spark, scale):
    sizes = Counter(
        row.category
        for row in queries.description_categories(spark, get_data_dir(scale)).collect()
    )
    assert (
        max(sizes.values()) < sizes.total() / 3
        and sizes[categories.UNCATEGORIZED] < sizes.total() / 20
    )


def test_category_revenue_reconciles_with_total_revenue(spark, data):
    actual = queries.category_monthly_revenue(spark, data).collect()
    totals = (
        sum(row.line_count for row in actual),
        sum(row.net_revenue for row in actual),
    )
    assert [totals] == rows_of(
        run_sql(data, f"WITH {FACT_LINES} SELECT count(*), {NET} FROM fact_lines")
    )
    assert len({row.category for row in actual}) > 3


def test_recommendation_partitions_scale_with_input_without_changing_results(
    spark, as_if_large, monkeypatch
):
    staging_df = staging_lines(
        spark, *({"customer_id": n % 20, "stock_code": str(n % 31)} for n in range(100))
    )
    expected = rows_of(recommendations.recommend_products(staging_df, HELD_OUT_QUARTER))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(recommendations, "_PIECE_PRODUCTS", 2)
    actual_df = recommendations.recommend_products(staging_df, HELD_OUT_QUARTER)
    partition_counts = re.findall(
        r"hashpartitioning\(.*(?:place|piece)#.*, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(actual_df),
    )
    assert len(partition_counts) == 3 and min(
        map(int, partition_counts)
    ) > session.get_shuffle_partitions(spark)
    assert rows_of(actual_df) == expected and len(expected) == 200


def test_anomaly_product_join_does_not_shuffle_invoice_level_columns(
    spark, as_if_large, monkeypatch
):
    shuffles, materialize = [], anomalies.materialize
    monkeypatch.setattr(
        anomalies,
        "materialize",
        lambda df: shuffles.extend(get_shuffle_columns(df)) or materialize(df),
    )
    staging_df = staging_lines(
        spark, {}, {"stock_code": "B"}, {"invoice_no": "2", "stock_code": None}
    )
    assert rows_of(
        anomalies.score_anomalies(staging_df).select("invoice_no", "line_count")
    ) == [("1", 2), ("2", 1)]
    product_shuffles = [
        columns for columns in shuffles if {"stock_code", "invoice_no"} <= columns
    ]
    assert product_shuffles == [{"invoice_no", "stock_code", "quantity", "unit_price"}]
