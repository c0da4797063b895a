"""DuckDB reference SQL for the expected results of the analytics queries."""

from tallymill.sql import (
    CUSTOMER_FIGURES,
    DELIVERY,
    FACT_LINES,
    GROSS,
    LINE,
    NET,
    PRODUCT_TOTALS,
    RUN_TIME,
)

_OLD_AND_NEW_CTES = f"""{FACT_LINES}, {DELIVERY},
together AS (
    SELECT false AS is_new, {LINE} FROM fact_lines
    UNION ALL SELECT true, {LINE} FROM delivery WHERE unit_price IS NOT NULL AND line_total IS NOT NULL)"""

BUILD_ANALYTICS_LAYER = f"""
WITH {FACT_LINES},
outcome AS (SELECT count(*) = count(is_cancellation) AS published FROM fact_lines),
stored AS (SELECT * FROM fact_lines WHERE (SELECT published FROM outcome)),
sizes(table_name, row_count, order_lines, net_revenue) AS (
    SELECT 'fact_sales', count(*), count(*), {NET} FROM stored
    UNION ALL
    SELECT 'product_sales_summary', count(DISTINCT stock_code), count(*), {NET}
    FROM stored WHERE stock_code IS NOT NULL
    UNION ALL
    SELECT 'customer_sales_summary', count(DISTINCT customer_id), count(*), {NET}
    FROM stored WHERE customer_id IS NOT NULL)
SELECT *, (SELECT published FROM outcome) AS published FROM sizes
"""

# Surrogate keys depend on the storage layout, so they are excluded here and tested separately.
FACT_SALES_WITHOUT_IDS = f"""
WITH {FACT_LINES}
SELECT invoice_no, stock_code, customer_id, country, invoice_date, invoice_date::DATE AS invoice_date_date,
    year(invoice_date)::INT AS invoice_year, month(invoice_date)::INT AS invoice_month,
    day(invoice_date)::INT AS invoice_day, quantity, unit_price, line_total, is_cancellation, batch_id,
    loaded_at_utc
FROM fact_lines
"""

PRODUCT_SUMMARY_WITHOUT_IDS = f"""
WITH {PRODUCT_TOTALS} SELECT *, {RUN_TIME} AS updated_at_utc FROM product_totals
"""

CUSTOMER_SUMMARY_WITHOUT_IDS = f"""
WITH {FACT_LINES}
SELECT customer_id, {CUSTOMER_FIGURES}, {RUN_TIME} AS updated_at_utc
FROM fact_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

FACT_LOOKUP_LAYOUT = f"""
WITH {FACT_LINES},
keyed AS (
    SELECT *, unnest(['invoice_no', 'stock_code', 'customer_id', 'country', 'day', 'month']) AS lookup,
        unnest([invoice_no, stock_code, customer_id::VARCHAR, country,
            strftime(invoice_date, '%Y-%m-%d'), strftime(invoice_date, '%Y-%m')]) AS lookup_value
    FROM fact_lines)
SELECT lookup, lookup_value, count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
    {GROSS} AS gross_revenue
FROM keyed GROUP BY 1, 2
HAVING bool_or(stg_id = (
    SELECT max(stg_id) FROM fact_lines
    WHERE stock_code IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL))
"""

FACT_MONTH_REFRESH = f"""
WITH {_OLD_AND_NEW_CTES}
SELECT year(invoice_date)::INT AS invoice_year, month(invoice_date)::INT AS invoice_month,
    count(*) AS line_count, count(*) FILTER (is_new) AS added_lines, {GROSS} AS gross_revenue,
    bool_or(is_new) AS touched
FROM together GROUP BY 1, 2
"""

CUSTOMER_SUMMARY_UPSERT = f"""
WITH {_OLD_AND_NEW_CTES}
SELECT customer_id, {CUSTOMER_FIGURES},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
FROM together WHERE customer_id IS NOT NULL GROUP BY 1
"""

_MERGED_SUM_EXPRS = ", ".join(
    f"coalesce(o.{column} + n.{column}, n.{column}, o.{column})::{data_type} AS {column}"
    for columns, data_type in (
        (
            ("total_invoices", "total_order_lines", "gross_quantity", "net_quantity"),
            "BIGINT",
        ),
        (("gross_revenue", "net_revenue"), "DECIMAL(18,2)"),
    )
    for column in columns
)

PRODUCT_SUMMARY_UPSERT = f"""
WITH {PRODUCT_TOTALS},
closed AS (
    SELECT * FROM stored_products WHERE stock_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stock_code ORDER BY updated_at_utc DESC NULLS LAST, product_summary_id DESC) = 1)
SELECT coalesce(o.stock_code, n.stock_code) AS stock_code,
    CASE WHEN n.stock_code IS NULL OR o.last_invoice_date > n.last_invoice_date
        THEN o.latest_description ELSE n.latest_description END AS latest_description,
    least(o.first_invoice_date, n.first_invoice_date) AS first_invoice_date,
    greatest(o.last_invoice_date, n.last_invoice_date) AS last_invoice_date,
    {_MERGED_SUM_EXPRS},
    if(n.stock_code IS NULL, o.updated_at_utc, {RUN_TIME}) AS updated_at_utc,
    CASE WHEN n.stock_code IS NULL THEN 'kept' WHEN o.stock_code IS NULL THEN 'inserted' ELSE 'updated' END
        AS action
FROM closed o FULL JOIN product_totals n ON o.stock_code = n.stock_code
"""

_UNIQUE_KEYS = (
    ("stored_fact", "fact_sales_id"),
    ("stored_products", "product_summary_id"),
    ("stored_products", "stock_code"),
    ("stored_customers", "customer_summary_id"),
    ("stored_customers", "customer_id"),
)
_NOT_NULL_COLUMNS = [
    ("stored_fact", column)
    for column in (
        "invoice_no",
        "quantity",
        "unit_price",
        "line_total",
        "is_cancellation",
    )
]
_VIOLATION_QUERIES = [
    *(
        f"SELECT '{table}', '{column}', 'not_null', count(*) - count({column}) FROM {table}"
        for table, column in (*_UNIQUE_KEYS, *_NOT_NULL_COLUMNS)
    ),
    *(
        f"""SELECT '{table}', '{column}', 'unique', count({column})
        FROM (SELECT {column} FROM {table} QUALIFY count(*) OVER (PARTITION BY {column}) > 1)"""
        for table, column in _UNIQUE_KEYS
    ),
]

TABLE_CONSTRAINT_VIOLATIONS = f"""
WITH found(table_name, column_name, constraint_kind, violating_rows) AS ({" UNION ALL ".join(_VIOLATION_QUERIES)})
SELECT *, sum(violating_rows) OVER (PARTITION BY table_name) = 0 AS write_allowed FROM found
"""

STAR_SCHEMA_BUILD = f"""
WITH {FACT_LINES},
keyed AS (
    SELECT line_total, if(dimension = 'customer', customer_id, NULL) AS number, dimension, natural_key
    FROM (
        SELECT *, unnest(['product', 'customer', 'country', 'date']) AS dimension,
            unnest([stock_code, customer_id::VARCHAR, country, strftime(invoice_date, '%Y-%m-%d')])
                AS natural_key
        FROM fact_lines))
SELECT dimension, natural_key,
    if(dimension = 'date', try_cast(replace(natural_key, '-', '') AS BIGINT),
        row_number() OVER (PARTITION BY dimension ORDER BY number, natural_key)) AS surrogate_key,
    count(*) AS line_count, {GROSS} AS gross_revenue
FROM keyed WHERE natural_key IS NOT NULL GROUP BY dimension, natural_key, number
"""

PRODUCT_DESCRIPTION_HISTORY = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY invoice_date, stg_id) AS place,
        row_number() OVER (PARTITION BY stock_code, description ORDER BY invoice_date, stg_id) AS among_same
    FROM staging_lines WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL)
SELECT stock_code, row_number() OVER versions AS version_no, description, min(invoice_date) AS valid_from,
    lead(min(invoice_date)) OVER versions AS valid_to, valid_to IS NULL AS is_current, count(*) AS line_count
FROM islands GROUP BY stock_code, description, place - among_same
WINDOW versions AS (PARTITION BY stock_code ORDER BY min(place))
"""

PRODUCT_ALIAS_GROUPS = """
WITH RECURSIVE listings AS (
    SELECT DISTINCT stock_code, description FROM staging_lines WHERE stock_code IS NOT NULL AND unit_price > 0),
links AS (SELECT a.stock_code AS code, b.stock_code AS other FROM listings a JOIN listings b USING (description)),
reached(stock_code, code) AS (
    SELECT stock_code, stock_code FROM listings
    UNION SELECT stock_code, other FROM reached JOIN links USING (code))
SELECT stock_code, min(code) AS group_code, count(DISTINCT code) AS group_size FROM reached GROUP BY 1
"""
