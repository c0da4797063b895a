"""DuckDB reference SQL for the data quality queries."""

from tallymill.sql import GROSS, NET, NET_UNITS, RUN_TIME

_MISSING_AMOUNT = "quantity IS NULL OR unit_price IS NULL OR line_total IS NULL"
_INCOMPLETE = f"invoice_no IS NULL OR invoice_date IS NULL OR is_cancellation IS NULL OR {_MISSING_AMOUNT}"
_LINE_TOTAL_MISMATCH = f"{_MISSING_AMOUNT} OR abs(line_total - quantity * unit_price::DECIMAL(38,2)) > 0.01"
_DATE_OUT_OF_RANGE = "invoice_date < '2005-01-01' OR invoice_date > '2025-03-02'"

# Each entry is (check name, severity, count column, failure condition).
_ROW_CHECKS = (
    (
        "staging_critical_fields_not_null",
        "critical",
        "null_rows",
        f"{_INCOMPLETE} OR country IS NULL",
    ),
    (
        "staging_line_total_consistency",
        "critical",
        "wrong_total_rows",
        _LINE_TOTAL_MISMATCH,
    ),
    (
        "staging_invoice_date_out_of_reasonable_range",
        "warning",
        "odd_date_rows",
        _DATE_OUT_OF_RANGE,
    ),
    ("staging_negative_unit_price", "warning", "negative_price_rows", "unit_price < 0"),
    (
        "staging_negative_quantity_not_cancellation",
        "warning",
        "negative_quantity_rows",
        "quantity < 0 AND NOT is_cancellation",
    ),
)
_SUMMARIES = (
    ("product", "stock_code", "stored_products"),
    ("customer", "customer_id", "stored_customers"),
)

FAULT_COUNTS = f"""
    count(*) AS row_count,
    {", ".join(f"count(*) FILTER ({condition}) AS {count_col}" for _, _, count_col, condition in _ROW_CHECKS)},
    CASE WHEN null_rows + wrong_total_rows > 0 THEN 'FAIL'
        WHEN odd_date_rows + negative_price_rows + negative_quantity_rows > 0 THEN 'WARN'
        ELSE 'PASS' END AS status"""

_ROW_COUNTS = " ".join(
    f"UNION ALL SELECT '{name}', '{severity}', count(*) FROM staging_lines WHERE {condition}"
    for name, severity, _, condition in _ROW_CHECKS
)

RUN_QUALITY_SUITE = f"""
WITH observed(name, severity, observed_value) AS (
    SELECT 'staging_has_rows', 'critical', count(*) FROM staging_lines
    UNION ALL SELECT 'analytics_fact_sales_has_rows', 'critical', count(*) FROM stored_fact
    UNION ALL SELECT 'product_summary_has_rows', 'critical', count(*) FROM stored_products
    UNION ALL SELECT 'customer_summary_has_rows', 'warning', count(*) FROM stored_customers
    UNION ALL SELECT 'analytics_fact_sales_critical_fields_not_null', 'critical', count(*)
        FROM stored_fact WHERE {_INCOMPLETE} OR invoice_date_date IS NULL
    UNION ALL SELECT 'analytics_fact_sales_line_total_consistency', 'critical', count(*)
        FROM stored_fact WHERE {_LINE_TOTAL_MISMATCH}
    UNION ALL SELECT 'staging_fact_sales_row_count_difference', 'critical',
        count(*) - (SELECT count(*) FROM stored_fact) FROM staging_lines
    UNION ALL SELECT 'product_summary_unique_stock_code', 'critical', count(*)
        FROM (SELECT 1 FROM stored_products GROUP BY stock_code HAVING count(*) > 1)
    UNION ALL SELECT 'customer_summary_unique_customer_id', 'critical', count(*)
        FROM (SELECT 1 FROM stored_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'product_summary_covers_fact_sales_stock_codes', 'critical', count(DISTINCT stock_code)
        FROM stored_fact ANTI JOIN stored_products USING (stock_code)
    UNION ALL SELECT 'customer_summary_covers_fact_sales_customers', 'critical', count(DISTINCT customer_id)
        FROM stored_fact ANTI JOIN stored_customers USING (customer_id)
    {_ROW_COUNTS})
SELECT *, if(if(name LIKE '%has_rows', observed_value > 0, observed_value = 0), 'pass', 'fail') AS status,
    NULL::VARCHAR AS error
FROM observed
"""

QUALITY_REPORT_VERDICT = f"""
WITH tally AS (
    SELECT count(*) AS total_checks, count(*) FILTER (status = 'pass') AS passed_checks,
        count(*) FILTER (status = 'fail') AS failed_checks,
        count(*) FILTER (status = 'fail' AND severity = 'critical') AS critical_failed,
        count(*) FILTER (status = 'fail' AND severity = 'warning') AS warning_failed
    FROM ({RUN_QUALITY_SUITE}))
SELECT {RUN_TIME} AS generated_at_utc,
    CASE WHEN critical_failed > 0 THEN 'FAIL' WHEN warning_failed > 0 THEN 'WARN' ELSE 'PASS' END AS status,
    *, (critical_failed > 0)::INT AS exit_code
FROM tally
"""

QUALITY_FAILING_ROWS = " UNION ALL ".join(
    f"""SELECT stg_id, '{name}' AS check_name, '{severity}' AS severity, batch_id, invoice_no
    FROM staging_lines WHERE {condition}"""
    for name, severity, _, condition in _ROW_CHECKS
)

QUALITY_GATE_BY_BATCH = f"SELECT batch_id, {FAULT_COUNTS} FROM staging_lines GROUP BY 1"

SUMMARY_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{label}' AS summary, {key}::VARCHAR AS key_value, count(*) AS row_count,
        min({label}_summary_id) AS first_row_id, max({label}_summary_id) AS last_row_id
    FROM {table} GROUP BY {key} HAVING count(*) > 1"""
    for label, key, table in _SUMMARIES
)

SUMMARY_MISSING_KEYS = " UNION ALL ".join(
    f"""SELECT '{label}' AS summary, {key}::VARCHAR AS key_value, count(*) AS fact_lines,
        {GROSS} AS gross_revenue
    FROM stored_fact ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for label, key, table in _SUMMARIES
)

SUMMARY_DRIFT_AUDIT = " UNION ALL ".join(
    f"""SELECT '{label}' AS summary, {label}_summary_id AS row_id, '{measure}' AS measure,
        {key}::VARCHAR AS key_value, {measure}::DECIMAL(18,2) AS stored_value,
        coalesce(computed, 0)::DECIMAL(18,2) AS fact_value
    FROM {table} LEFT JOIN (SELECT {key}, {agg_expr} AS computed FROM stored_fact GROUP BY 1) USING ({key})
    WHERE {key} IS NOT NULL AND stored_value IS DISTINCT FROM fact_value"""
    for label, key, table in _SUMMARIES
    for measure, agg_expr in (
        ("total_order_lines", "count(*)"),
        ("net_quantity", NET_UNITS),
        ("net_revenue", NET),
    )
)
