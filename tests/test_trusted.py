import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tallymill.functions.dates import MONTH_FIRST
from tallymill.schemas import RAW_FIELDS, MissingColumns
from tallymill.trusted import audits, lineage, queries, repair
from tallymill.trusted.cleaning import clean_lines
from tallymill.trusted.layer import REJECTED, RawLines, TrustedLayer
from tests.support import RUN_TIME, raw_lines, rows_of, run_sql


@pytest.fixture
def layer(spark, tmp_path):
    return TrustedLayer(spark, str(tmp_path))


def source(spark, *lines: dict) -> RawLines:
    return RawLines(raw_lines(spark, *lines), "landing")


def test_manifest_row_counts_reconcile(spark, layer):
    layer.build(
        source(spark, {}, {}, {"country": None}, {"country": " ", "quantity": "x"}),
        RUN_TIME,
    )
    manifest = layer.manifest()
    assert [
        manifest[f"row_count_{kind}"] for kind in ("read", "valid", "rejected")
    ] == [4, 2, 2]
    assert manifest["invalid_reason_counts"] == {
        "missing_or_invalid_quantity": 1,
        "missing_or_invalid_country": 2,
    }
    assert (
        manifest["valid_columns"] == layer.lines().columns[1:]
        and manifest["transformations"]
    )
    assert (
        spark.read.parquet(manifest["output_parquet"]).count()
        == layer.rejected().count()
        == 2
    )


def test_empty_input_overwrites_both_outputs(spark, layer):
    layer.build(source(spark, {}, {"country": None}), RUN_TIME)
    layer.build(source(spark), RUN_TIME)
    assert (
        layer.lines().count(),
        layer.rejected().count(),
        layer.manifest()["invalid_reason_counts"],
    ) == (0, 0, {})


def test_build_is_skipped_only_for_unchanged_input_with_intact_outputs(
    spark, layer, tmp_path
):
    line_1 = {"invoiceno": "1"}
    line_2 = {"invoiceno": "2"}
    assert layer.build(source(spark, line_1, line_2), RUN_TIME)
    assert not layer.build(
        RawLines(raw_lines(spark, line_1, line_2).repartition(2), "elsewhere"), RUN_TIME
    )
    assert layer.build(source(spark, line_1, line_2), RUN_TIME, force=True)
    assert layer.build(source(spark, line_2, line_1), RUN_TIME)

    for path in tmp_path.glob("*/*/output=rejected/*.parquet"):
        path.unlink()
    assert layer.build(source(spark, line_2, line_1), RUN_TIME)
    assert layer.build(
        source(spark, line_2, line_1), RUN_TIME, date_forms=[MONTH_FIRST]
    )


def test_missing_columns_fail_before_anything_is_written(spark, layer, tmp_path):
    with pytest.raises(MissingColumns, match="unitprice"):
        layer.build(
            RawLines(raw_lines(spark, {}).drop("unitprice"), "landing"), RUN_TIME
        )
    assert not list(tmp_path.iterdir())


def test_file_without_rejects_has_empty_reason_counts(spark):
    counts_df = lineage.count_lines_by_file(
        clean_lines(raw_lines(spark, {}, {"source_file": "b.csv", "stockcode": ""}))
    )
    manifests = map(
        json.loads, lineage.build_file_manifests(counts_df, RUN_TIME).toJSON().collect()
    )
    assert {
        manifest["raw_path"]: manifest["invalid_reason_counts"]
        for manifest in manifests
    } == {
        "a.csv": {},
        "b.csv": {"missing_or_invalid_stock_code": 1},
    }


def test_fingerprints_ignore_row_order_but_not_duplicates_nulls_or_field_boundaries(
    spark,
):
    x, y = {"description": "x"}, {"description": "y"}
    files = {
        "a": [x, y],
        "b": [y, x],
        "c": [x, x, y],
        "d": [x, y, y],
        "e": [{"description": None}],
        "f": [{"description": ""}],
        "g": [{"description": "-"}],
        "h": [{"invoiceno": "1A", "stockcode": ""}],
        "i": [{"invoiceno": "", "stockcode": "1A"}],
    }
    raw_df = raw_lines(
        spark,
        *(
            {**line, "source_file": name}
            for name, lines in files.items()
            for line in lines
        ),
    )
    actual = rows_of(
        audits.compute_content_fingerprints(raw_df).select("source_file", "same_as")
    )
    assert actual == [(name, "a" if name == "b" else name) for name in files]


def test_fingerprints_match_direct_content_comparison(spark, data):
    contents = defaultdict(Counter)
    for name, *fields in rows_of(
        run_sql(data, f"SELECT source_file, {', '.join(RAW_FIELDS)} FROM raw_lines")
    ):
        contents[name][tuple(fields)] += 1
    expected = [
        (
            name,
            content.total(),
            min(other for other in contents if contents[other] == content),
        )
        for name, content in contents.items()
    ]
    assert (
        rows_of(queries.raw_content_fingerprint(spark, data).drop("fingerprint"))
        == expected
    )


def test_repair_imputes_only_from_consistent_values_in_same_file(spark, store):
    raw_df = raw_lines(
        spark,
        {},
        {"country": "Spain"},
        {"invoicedate": None, "country": "Peru"},
        {"invoicedate": None, "country": None},
        {"invoicedate": None, "source_file": "b.csv"},
        {"invoicedate": None, "quantity": None},
    )
    snapshot = repair.store_repairs(repair.fill_from_invoice(raw_df), store)
    recovered_df = snapshot.read(repair.RECOVERED).select(
        "line_seq", "invoice_date", "country"
    )
    assert rows_of(recovered_df) == [(3, datetime(2024, 2, 1, 9), "Peru")]
    assert rows_of(snapshot.read(REJECTED).select("line_seq", "invoice_date")) == [
        (4, None),
        (5, None),
        (6, None),
    ]
