import math
import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from tallymill.sources.database import Database
from tallymill.staging import reloads
from tests.support import RUN_TIME, rows_of, settings, staging_lines, trusted_lines

LATER = RUN_TIME + timedelta(microseconds=1)


def make_invoice_lines(spark, *invoice_numbers: str):
    return trusted_lines(
        spark, *({"invoice_no": invoice_no} for invoice_no in invoice_numbers)
    )


def test_connection_settings_are_read_from_session_config(spark):
    assert Database.configured(spark) is None
    # The URL and password are dummy test values.
    jdbc_config = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "password": "not-a-secret",
        "connections": "3",
    }
    with settings(
        spark,
        {f"spark.tallymill.jdbc.{key}": value for key, value in jdbc_config.items()},
    ):
        database = Database.configured(spark)
    assert (database.url, database.options, database.connections) == (
        jdbc_config["url"],
        {"password": "not-a-secret"},
        3,
    )
    assert "not-a-secret" not in repr(database)


def test_reload_detection_joins_only_invoices_in_multiple_batches(
    spark, as_if_large, monkeypatch
):
    join_sizes, attach = [], reloads.attach
    monkeypatch.setattr(
        reloads,
        "attach",
        lambda df, *args: join_sizes.append(df.count()) or attach(df, *args),
    )
    null_keys = {"invoice_no": None, "invoice_date": None}
    batch_2 = {"batch_id": "2"}
    loaded_once = ({"invoice_no": str(i // 2)} for i in range(100, 1100))
    lines_df = staging_lines(
        spark,
        {},
        {},
        null_keys,
        batch_2,
        null_keys | batch_2,
        batch_2 | {"stock_code": "B"},
        *loaded_once,
    )
    actual = rows_of(reloads.mark_reloaded(lines_df))
    assert actual == [(*row, row[0] in (4, 5)) for row in rows_of(lines_df)]
    assert max(join_sizes) < 50
