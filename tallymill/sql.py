"""Common table expressions shared by each package's ``sql`` module.

Those modules define the expected result of each built-in query in plain DuckDB SQL over the input tables.
They are written independently of the Spark code and are not designed to scale; the tests compare the two.
"""

RUN_TIME = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
LINE = (
    "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,"
    " line_total, is_cancellation"
)
GROSS = "coalesce(sum(line_total), 0)::DECIMAL(18,2)"
NET = "coalesce(sum(line_total) FILTER (NOT is_cancellation), 0)::DECIMAL(18,2)"
NET_UNITS = "coalesce(sum(quantity) FILTER (NOT is_cancellation), 0)::BIGINT"

FACT_LINES = """fact_lines AS (
    SELECT * FROM staging_lines
    WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND quantity IS NOT NULL
        AND unit_price IS NOT NULL AND line_total IS NOT NULL)"""

SALE_LINES = (
    f"{FACT_LINES}, sale_lines AS (SELECT * FROM fact_lines WHERE NOT is_cancellation)"
)

PURCHASES = f"""{SALE_LINES},
purchases AS (SELECT * FROM sale_lines WHERE quantity > 0 AND stock_code IS NOT NULL)"""

# Cast via VARCHAR so that rounding ties use the decimal representation rather than the binary value.
AS_MONEY = """* REPLACE (
    nullif(unit_price, 'NaN'::DOUBLE)::VARCHAR::DECIMAL(18,2) AS unit_price,
    nullif(line_total, 'NaN'::DOUBLE)::VARCHAR::DECIMAL(18,2) AS line_total)"""

DELIVERY = f"delivery AS (SELECT {AS_MONEY} FROM trusted_lines)"

CUSTOMER_FIGURES = f"""
    min(invoice_date) AS first_order_date, max(invoice_date) AS last_order_date,
    count(DISTINCT invoice_no) AS total_orders, count(*) AS total_order_lines,
    {NET_UNITS} AS net_quantity, {NET} AS net_revenue"""

PRODUCT_TOTALS = f"""{FACT_LINES},
newest AS (
    SELECT stock_code, description AS latest_description FROM staging_lines
    QUALIFY row_number() OVER (
        PARTITION BY stock_code ORDER BY invoice_date DESC NULLS LAST, stg_id DESC) = 1),
product_totals AS (
    SELECT stock_code, latest_description,
        min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
        count(DISTINCT invoice_no) AS total_invoices, count(*) AS total_order_lines,
        sum(quantity)::BIGINT AS gross_quantity, {NET_UNITS} AS net_quantity,
        {GROSS} AS gross_revenue, {NET} AS net_revenue
    FROM fact_lines JOIN newest USING (stock_code) GROUP BY 1, 2)"""
