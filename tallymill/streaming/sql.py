"""DuckDB reference SQL for each streaming job's output once all available input is processed."""

from tallymill.quality.sql import FAULT_COUNTS
from tallymill.sql import (
    DELIVERY,
    FACT_LINES,
    GROSS,
    LINE,
    NET,
    PRODUCT_TOTALS,
    PURCHASES,
)
from tallymill.trusted.sql import CLEANED_CTES

STREAM_CLEAN_AND_QUARANTINE = f"""
WITH {CLEANED_CTES}
SELECT line_seq, if(_invalid_reasons IS NULL, 'trusted', 'rejected') AS layer, {LINE}, _invalid_reasons
FROM cleaned
"""

# IDs and batch metadata depend on arrival time, so they are excluded here and tested separately.
LOADED_LINES_WITHOUT_STAMPS = f"WITH {DELIVERY} SELECT line_seq, {LINE} FROM delivery"

STREAM_PRODUCT_SUMMARY = f"WITH {PRODUCT_TOTALS} SELECT * FROM product_totals"

STREAM_DAILY_REVENUE = f"""
WITH {FACT_LINES}
SELECT invoice_date::DATE AS sale_date, country, count(*) AS line_count,
    count(*) FILTER (is_cancellation) AS cancelled_lines, {GROSS} AS gross_revenue, {NET} AS net_revenue
FROM fact_lines GROUP BY 1, 2
"""

STREAM_QUALITY_MONITOR = f"""
SELECT make_timestamp(epoch_us(loaded_at_utc))::DATE AS load_date, {FAULT_COUNTS} FROM staging_lines GROUP BY 1
"""

STREAM_CANCELLATION_LINKS = f"""
WITH {PURCHASES}
SELECT c.stg_id AS cancel_stg_id, p.stg_id AS sale_stg_id, customer_id, stock_code,
    c.invoice_date AS cancelled_at, p.invoice_date AS sold_at
FROM fact_lines c JOIN purchases p USING (customer_id, stock_code)
WHERE c.is_cancellation AND c.invoice_date BETWEEN p.invoice_date AND p.invoice_date + INTERVAL 720 HOUR
"""

STREAM_CUSTOMER_SESSIONS = f"""
WITH {FACT_LINES},
gaps AS (
    SELECT *, invoice_date - INTERVAL 30 MINUTE
        > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS after_gap
    FROM fact_lines WHERE customer_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS session_no
    FROM gaps)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end,
    count(DISTINCT invoice_no) AS invoice_count, count(*) AS line_count, {NET} AS net_revenue
FROM numbered GROUP BY customer_id, session_no
"""
