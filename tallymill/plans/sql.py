"""DuckDB SQL equivalents of the pipelines that start from raw lines."""

from tallymill.sql import AS_MONEY, GROSS, NET, NET_UNITS
from tallymill.trusted.sql import CLEANED_CTES

LOADED = f"{CLEANED_CTES}, loaded AS (SELECT {AS_MONEY} FROM valid)"

RAW_TO_TOP_PRODUCTS = f"""
WITH {LOADED},
products AS (
    SELECT stock_code, last(description ORDER BY invoice_date, line_seq) AS latest_description,
        count(DISTINCT invoice_no) AS total_invoices, {NET_UNITS} AS net_quantity, {GROSS} AS gross_revenue,
        {NET} AS net_revenue
    FROM loaded GROUP BY 1)
SELECT (row_number() OVER (ORDER BY net_revenue DESC, stock_code))::INT AS revenue_rank, *
FROM products QUALIFY revenue_rank <= 100
"""
