"""Test the physical plan properties that determine whether jobs scale to large datasets."""

import re
from pathlib import Path

import pytest

from tallymill import session
from tallymill.analytics.summaries import customer_totals
from tallymill.lines import fact_lines
from tallymill.operators import itemsets, ordering
from tallymill.quality.faults import find_failing_rows
from tallymill.sources.deliveries import Deliveries
from tallymill.sources.tables import read_staging, read_table
from tallymill.trusted.cleaning import clean_lines, add_invalid_reasons
from tests.support import RUN_TIME, get_executed_plan, rows_of, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_summary_uses_column_pruning_and_predicate_pushdown(spark, data):
    plan = get_executed_plan(customer_totals(fact_lines(read_staging(spark, data))))
    assert "IsNotNull(customer_id)" in plan and "partial_sum" in plan
    assert not re.search("ReadSchema.*(description|country|stock_code)", plan)


def test_cleaning_and_row_checks_do_not_shuffle(spark, data):
    assert "Exchange" not in get_executed_plan(
        add_invalid_reasons(clean_lines(read_table(spark, data, "raw_lines")))
    )
    assert "Exchange" not in get_executed_plan(
        find_failing_rows(read_staging(spark, data), RUN_TIME)
    )


def test_running_totals_shuffle_only_for_block_partitioning(spark, monkeypatch):
    plans, materialize = [], ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    ordering.with_running_aggregates(df, ["id"], ["key"], so_far=ordering.total("id"))
    assert plans[0].count("Exchange") == 2 and "hashpartitioning" not in plans[0]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, data):
    top_n_df = ordering.top_n_per_group(
        read_staging(spark, data), 3, ["stg_id DESC"], ["country"], "place"
    )
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(top_n_df))


def test_file_id_lower_bound_is_pushed_down_to_deliveries_scan(spark, data):
    files_df = read_table(spark, data, "csv_files")
    parts_df = Deliveries.from_contents(files_df).parts_of(
        files_df.select("file_id", "source_path"), from_id=12345
    )
    assert "GreaterThanOrEqual(file_id,12345)" in get_executed_plan(parts_df)


def test_product_pairs_are_shuffled_as_integer_ids(spark, monkeypatch):
    schemas, materialize = [], itemsets.materialize
    monkeypatch.setattr(
        itemsets, "materialize", lambda df: schemas.append(df.dtypes) or materialize(df)
    )
    basket_items_df = spark.range(3).selectExpr(
        "id AS basket", "explode(slice(array('z', 'é', 'A'), 1, id + 1)) AS item"
    )
    assert rows_of(itemsets.pairs_with_item_supports(basket_items_df, 1)) == [
        ("A", "z", 1, 1, 3),
        ("A", "é", 1, 1, 2),
        ("z", "é", 2, 3, 2),
    ]
    assert schemas == [
        [("item_a", "bigint"), ("item_b", "bigint"), ("support", "bigint")]
    ]


def test_unordered_row_numbering_does_not_shuffle(spark):
    numbered_df = ordering.number_rows_unordered(
        spark.range(0, 100, 1, 7).filter("id NOT BETWEEN 10 AND 49"), "number"
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 61))
    assert "Exchange" not in get_executed_plan(numbered_df)


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {session.CHECKPOINT_SETTING: str(tmp_path)}):
            assert Path(
                session.new_scratch_path(spark, "job").removeprefix("file:")
            ).is_relative_to(tmp_path)
    assert str(tmp_path) not in session.get_shared_dir(spark)
