from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallymill.analytics import incremental, queries, star
from tallymill.analytics import layer as layers
from tallymill.analytics.fact import FACT_TABLE, lookup, write_fact
from tallymill.analytics.layer import SCHEMAS, AnalyticsLayer, publish_valid_tables
from tallymill.analytics.summaries import (
    CUSTOMER_SUMMARY_TABLE,
    PRODUCT_SUMMARY_TABLE,
    customer_summary,
    customer_totals,
    build_product_summary,
)
from tallymill.operators.constraints import ConstraintViolation
from tallymill.plans.warehouse import Run, Warehouse
from tallymill.sources.store import Draft
from tests.support import (
    RUN_TIME,
    get_executed_plan,
    rows_of,
    get_shuffle_columns,
    staging_lines,
    table,
    trusted_lines,
)

LATER = RUN_TIME + timedelta(days=1)
JANUARY, FEBRUARY, MARCH = (
    {"invoice_date": datetime(2024, month, 5)} for month in (1, 2, 3)
)


def sizes(layer: AnalyticsLayer) -> dict[str, int]:
    return dict(rows_of(layer.sizes().select("table_name", "row_count")))


def write_fact_table(spark, store, *lines: dict) -> None:
    draft = store.draft()
    write_fact(draft, staging_lines(spark, *lines))
    draft.commit()


def test_refresh_replaces_all_tables_atomically(spark, store, monkeypatch):
    layer = AnalyticsLayer(store)
    layer.refresh(staging_lines(spark, {}), RUN_TIME)
    new_lines = [
        {},
        {"stock_code": "B", "customer_id": 8},
        {"stock_code": None, "customer_id": None},
    ]

    with pytest.raises(ConstraintViolation, match="is_cancellation"):
        layer.refresh(
            staging_lines(spark, *new_lines, {"is_cancellation": None}), LATER
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(layers, "customer_summary", lambda *_: 1 / 0)
        layer.refresh(staging_lines(spark, *new_lines), LATER)
    assert sizes(layer) == {
        FACT_TABLE: 1,
        PRODUCT_SUMMARY_TABLE: 1,
        CUSTOMER_SUMMARY_TABLE: 1,
    }
    assert spark.table(f"{layer.database}.{FACT_TABLE}").count() == 1

    published = layer.refresh(staging_lines(spark, *new_lines), LATER)
    assert sizes(layer) == {
        FACT_TABLE: 3,
        PRODUCT_SUMMARY_TABLE: 2,
        CUSTOMER_SUMMARY_TABLE: 2,
    }
    for name, schema in SCHEMAS.items():
        expected_dtypes = table(spark, schema, []).dtypes
        assert (
            spark.table(f"{layer.database}.{name}").dtypes
            == published.read(name).dtypes
            == expected_dtypes
        )
    assert {
        rows_of(published.read(name).select("updated_at_utc"))[0]
        for name in (PRODUCT_SUMMARY_TABLE, CUSTOMER_SUMMARY_TABLE)
    } == {(LATER,)}
    catalog_stats = dict(
        spark.sql(
            f"DESCRIBE EXTENDED {published.facts['catalog_tables'][FACT_TABLE]} stock_code"
        ).collect()
    )
    assert (catalog_stats["num_nulls"], catalog_stats["distinct_count"]) == ("1", "2")
    expected_stats = {
        "column_name": "stock_code",
        "row_count": 3,
        "null_count": 1,
        "distinct_estimate": 2,
    }
    assert expected_stats in store.current().facts["statistics"][FACT_TABLE]


def count_catalog_table_rows(spark, layer: AnalyticsLayer) -> list[int]:
    return [spark.table(f"{layer.database}.{name}").count() for name in SCHEMAS]


def test_catalog_names_switch_to_new_tables_atomically(spark, store, monkeypatch):
    layer = AnalyticsLayer(store)
    layer.refresh(staging_lines(spark, {}), RUN_TIME)
    with monkeypatch.context() as patch:
        patch.setattr(layers, "publish_names", lambda snapshot: None)
        layer.refresh(
            staging_lines(spark, {}, {"stock_code": "B", "customer_id": 8}), LATER
        )

    observed_counts, original_sql = [], spark.sql
    with monkeypatch.context() as sql_patch:
        sql_patch.setattr(
            spark,
            "sql",
            lambda query: observed_counts.append(count_catalog_table_rows(spark, layer))
            or original_sql(query),
        )
        layer.publish_names()
    assert {tuple(counts) for counts in observed_counts} == {
        (1, 1, 1),
        (2, 2, 2),
    } and count_catalog_table_rows(spark, layer) == [2, 2, 2]


def test_restart_publishes_catalog_names_when_build_is_skipped(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.staging.load(trusted_lines(spark, {}, {}), RUN_TIME)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(layers, "publish_names", lambda snapshot: 1 / 0)
        Run(warehouse, RUN_TIME).analytics()
    assert Run(warehouse, RUN_TIME).analytics().startswith("skipped")
    assert count_catalog_table_rows(spark, warehouse.analytics) == [2, 1, 1]


def test_incremental_loads_update_catalog_and_preserve_predicate_pushdown(spark, store):
    layer = AnalyticsLayer(store)
    layer.refresh(staging_lines(spark, JANUARY), RUN_TIME)
    incremental.add_batch_to_fact(store, trusted_lines(spark, FEBRUARY, MARCH), LATER)
    for batch_id in "234":
        incremental.merge_product_summary(
            store,
            staging_lines(spark, {"stock_code": batch_id, "batch_id": batch_id}),
            LATER,
        )
    assert count_catalog_table_rows(spark, layer) == [3, 4, 1]
    assert (
        sum(
            f"{PRODUCT_SUMMARY_TABLE}_at_" in entry.name
            for entry in spark.catalog.listTables(layer.database)
        )
        == 2
    )

    plan = get_executed_plan(
        spark.table(f"{layer.database}.{FACT_TABLE}").filter("customer_id = 7")
    )
    assert "EqualTo(customer_id,7)" in plan and "summary" not in plan


def test_null_cancellation_flag_fails_before_fact_is_written(spark, store, tmp_path):
    with pytest.raises(ConstraintViolation, match="is_cancellation"):
        AnalyticsLayer(store).refresh(
            staging_lines(spark, {"is_cancellation": None}), RUN_TIME
        )
    assert not list(tmp_path.rglob("*.parquet"))


def test_fact_with_null_cancellation_flag_is_built_but_not_published(spark, tmp_path):
    staging_lines(spark, {}, {"is_cancellation": None}).write.parquet(
        str(tmp_path / "staging_lines.parquet")
    )
    assert rows_of(
        queries.fact_sales_build(spark, str(tmp_path)).select("is_cancellation")
    ) == [(None,), (False,)]
    assert {
        row[1:] for row in rows_of(queries.build_analytics_layer(spark, str(tmp_path)))
    } == {(0, 0, 0, False)}


def test_lookups_push_down_predicates_and_prune_partitions(spark, store, tmp_path):
    write_fact_table(
        spark,
        store,
        JANUARY,
        {**FEBRUARY, "country": "Côte d'Ivoire"},
        {"invoice_date": datetime(2024, 2, 6)},
    )
    assert lookup(store.read(FACT_TABLE), "country", "Côte d'Ivoire").count() == 1
    assert "EqualTo(customer_id,7)" in get_executed_plan(
        lookup(store.read(FACT_TABLE), "customer_id", "7")
    )

    for path in tmp_path.rglob("invoice_month=1/*.parquet"):
        path.write_text("spoiled for the test")
    assert len(lookup(store.read(FACT_TABLE), "month", "2024-02").collect()) == 2
    assert len(lookup(store.read(FACT_TABLE), "day", "2024-02-06").collect()) == 1
    with pytest.raises(ValueError):
        lookup(store.read(FACT_TABLE), "quantity", 1)


def test_batch_append_is_idempotent_and_does_not_rewrite_existing_files(
    spark, store, tmp_path
):
    write_fact_table(spark, store, JANUARY, FEBRUARY)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    write_fact(store.draft(), staging_lines(spark, FEBRUARY, MARCH), append=True)

    batch = trusted_lines(spark, FEBRUARY, MARCH)
    assert [incremental.add_batch_to_fact(store, batch, LATER) for _ in range(2)] == [
        True,
        False,
    ]
    assert rows_of(store.read(FACT_TABLE).select("fact_sales_id", "invoice_month")) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 3),
    ]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    assert len(list(tmp_path.rglob("invoice_month=1/*.parquet"))) == 1


def test_incremental_customer_totals_match_full_rebuild(spark, store):
    first = [{}, {"customer_id": 1}]
    second = [
        JANUARY,
        {"invoice_no": "2"},
        {"customer_id": 2, "is_cancellation": True},
        {"customer_id": None},
    ]
    third = [{"invoice_no": "2", **MARCH}]
    totals = incremental.CustomerTotals(store)
    totals.rebuild(staging_lines(spark, *first))
    for lines, loaded_at in ((second, RUN_TIME), (third, LATER), (second, RUN_TIME)):
        merged = totals.merge(trusted_lines(spark, *lines), loaded_at)

    rebuilt = rows_of(customer_totals(staging_lines(spark, *first, *second, *third)))
    assert rows_of(store.read(incremental.CUSTOMER_TOTALS_TABLE)) == rebuilt
    assert rows_of(merged) == [(*row, "kept") for row in rebuilt]
    assert rows_of(
        store.draft()
        .last_written(incremental.CUSTOMER_TOTALS_TABLE)
        .select("customer_id")
    ) == [(7,)]


def test_product_merge_is_idempotent_and_preserves_surrogate_keys(spark, store):
    first = [{"stock_code": "M"}]
    second = [{"stock_code": "M", "batch_id": "2"}, {"batch_id": "2"}]
    for lines in (first, first + second, first + second):
        merged = incremental.merge_product_summary(
            store, staging_lines(spark, *lines), RUN_TIME
        )
    stored = store.read(PRODUCT_SUMMARY_TABLE).select(
        "product_summary_id", "stock_code", "total_order_lines"
    )
    assert rows_of(stored) == [(1, "M", 2), (2, "A", 1)]
    assert {row.action for row in merged.collect()} == {
        "kept"
    } and store.current().version == 2


def test_publishes_only_tables_that_satisfy_constraints(spark, store):
    lines = staging_lines(spark, {})
    products = build_product_summary(lines, lines, RUN_TIME)
    customers = customer_summary(lines, RUN_TIME)
    store.publish(PRODUCT_SUMMARY_TABLE, products)
    publish_valid_tables(
        store,
        {
            PRODUCT_SUMMARY_TABLE: products.union(products),
            CUSTOMER_SUMMARY_TABLE: customers,
        },
    )
    assert (
        store.read(PRODUCT_SUMMARY_TABLE).count(),
        store.read(CUSTOMER_SUMMARY_TABLE).count(),
    ) == (1, 1)


def test_star_schema_allows_null_foreign_keys_and_rejects_orphaned_keys(
    spark, store, monkeypatch
):
    lines = staging_lines(
        spark,
        JANUARY,
        {**MARCH, "stock_code": None, "customer_id": None, "country": None},
    )
    star.build_star_schema(lines, store)
    keys = store.read(star.STAR_FACT).select(
        "product_key", "customer_key", "country_key", "date_key"
    )
    assert rows_of(keys) == [(None, None, None, 20240305), (1, 1, 1, 20240105)]

    original_members = star._members
    monkeypatch.setattr(
        star, "_members", lambda *args: original_members(*args).limit(1)
    )
    with pytest.raises(ConstraintViolation, match="date key"):
        star.build_star_schema(lines, store)
    assert store.current().version == 1


def test_star_schema_shuffles_fact_rows_once_with_large_dimensions(
    spark, store, as_if_large, monkeypatch
):
    written, original_replace = {}, Draft.replace
    monkeypatch.setattr(
        Draft,
        "replace",
        lambda self, name, df: original_replace(
            self, name, written.setdefault(name, df)
        ),
    )
    star.build_star_schema(
        staging_lines(
            spark, JANUARY, {**MARCH, "stock_code": "B", "customer_id": None}
        ),
        store,
    )
    keys = store.read(star.STAR_FACT).select(
        "product_key", "customer_key", "country_key", "date_key"
    )
    assert rows_of(keys) == [(1, 1, 1, 20240105), (2, None, 1, 20240305)]
    assert (
        sum(
            "line_total" in columns
            for columns in get_shuffle_columns(written[star.STAR_FACT])
        )
        == 1
    )


def test_statistics_have_exact_counts_and_distinct_estimates_within_tolerance(
    spark, data
):
    column_stats = rows_of(queries.analytics_table_statistics(spark, data))
    assert len(column_stats) == 37
    for table_name, column, row_count, null_count, estimate in column_stats:
        values = pq.read_table(f"{data}/{table_name}.parquet")[column]
        distinct_count = len(values.drop_null().unique())
        assert (row_count, null_count) == (len(values), values.null_count)
        assert abs(estimate - distinct_count) <= max(2, 0.2 * distinct_count)
