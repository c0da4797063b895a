"""DuckDB SQL for the expected report results and the exact baselines for approximate metrics."""

from tallymill.sql import FACT_LINES, GROSS, NET, SALE_LINES

INVOICE_TOTALS = f"""
WITH {FACT_LINES}
SELECT invoice_no, min(invoice_date) AS invoice_date, first(customer_id ORDER BY stg_id) AS customer_id,
    first(country ORDER BY stg_id) AS country, first(is_cancellation ORDER BY stg_id) AS is_cancellation,
    count(*) AS line_count, count(DISTINCT stock_code) AS distinct_products,
    sum(quantity)::BIGINT AS total_quantity, {GROSS} AS invoice_total,
    count(DISTINCT (customer_id, country, invoice_date)) = 1 AS is_consistent
FROM fact_lines GROUP BY 1
"""

CANCELLATION_MATCHING = f"""
WITH {SALE_LINES}
SELECT c.stg_id, c.invoice_no, c.customer_id, c.stock_code, s.stg_id AS sale_stg_id,
    s.invoice_no AS sale_invoice_no, (c.invoice_date::DATE - s.invoice_date::DATE)::INT AS days_after,
    abs(c.quantity) > s.quantity AS exceeds_sale
FROM fact_lines c LEFT JOIN sale_lines s
    ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.quantity > 0
    AND s.invoice_date <= c.invoice_date
WHERE c.is_cancellation
QUALIFY row_number() OVER (PARTITION BY c.stg_id ORDER BY s.invoice_date DESC, s.stg_id DESC) = 1
"""

REVENUE_CALENDAR_ROLLUP = f"""
WITH {FACT_LINES},
dated AS (
    SELECT *, strftime(invoice_date, '%Y') AS y, strftime(invoice_date, '%Y-%m') AS m,
        strftime(invoice_date, '%Y-%m-%d') AS d
    FROM fact_lines)
SELECT coalesce(d, m, y, 'all') AS period, grouping(country) = 1 AS all_countries, country,
    count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
    count(DISTINCT customer_id) AS customer_count, {GROSS} AS gross_revenue, {NET} AS net_revenue
FROM dated GROUP BY ROLLUP (y, m, d), ROLLUP (country) HAVING count(*) > 0
"""

LATE_ARRIVAL_RESTATEMENT = f"""
WITH {FACT_LINES},
months AS (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
        date_trunc('month', make_timestamp(epoch_us(loaded_at_utc)))::DATE AS load_month,
        date_diff('month', invoice_month, load_month)::INT AS months_late, count(*) AS line_count,
        {NET} AS net_revenue_added
    FROM fact_lines GROUP BY 1, 2)
SELECT *, (sum(net_revenue_added) OVER (PARTITION BY invoice_month ORDER BY load_month))::DECIMAL(18,2)
    AS net_revenue_as_known
FROM months
"""

TOP_PRODUCTS_PER_COUNTRY_MONTH = f"""
WITH {SALE_LINES},
ranked AS (
    SELECT country, date_trunc('month', invoice_date)::DATE AS invoice_month,
        (row_number() OVER (PARTITION BY country, invoice_month ORDER BY {NET} DESC, stock_code))::INT
            AS revenue_rank,
        stock_code, {NET} AS net_revenue
    FROM sale_lines WHERE stock_code IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2, 4)
SELECT r.*, p.revenue_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
    ON p.country = r.country AND p.stock_code = r.stock_code
    AND p.invoice_month = r.invoice_month - INTERVAL 1 MONTH
WHERE r.revenue_rank <= 5
"""

PRODUCT_ROLLING_REVENUE = f"""
WITH {SALE_LINES},
daily AS (
    SELECT stock_code, invoice_date::DATE AS sale_date, sum(quantity)::BIGINT AS net_quantity,
        {NET} AS net_revenue
    FROM sale_lines WHERE stock_code IS NOT NULL GROUP BY 1, 2)
SELECT *, (sum(net_revenue) OVER (days RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(18,2) AS revenue_7d,
    (sum(net_revenue) OVER (days RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(18,2) AS revenue_28d,
    (sum(net_revenue) OVER days)::DECIMAL(18,2) AS revenue_to_date
FROM daily WINDOW days AS (PARTITION BY stock_code ORDER BY sale_date)
"""

PRODUCT_ABC_CLASSES = f"""
WITH {SALE_LINES},
products AS (
    SELECT stock_code, {NET} AS net_revenue FROM sale_lines WHERE stock_code IS NOT NULL
    GROUP BY 1 HAVING net_revenue > 0)
SELECT *, row_number() OVER best AS revenue_rank,
    (sum(net_revenue) OVER best)::DECIMAL(18,2) AS cumulative_revenue,
    CASE WHEN cumulative_revenue - net_revenue < 0.80 * sum(net_revenue) OVER () THEN 'A'
        WHEN cumulative_revenue - net_revenue < 0.95 * sum(net_revenue) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM products WINDOW best AS (ORDER BY net_revenue DESC, stock_code)
"""

UNIT_PRICE_OUTLIERS = f"""
WITH {FACT_LINES}
SELECT stg_id, invoice_no, stock_code, unit_price,
    quantile_disc(unit_price, 0.5) OVER (PARTITION BY stock_code) AS median_price,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM fact_lines WHERE stock_code IS NOT NULL AND unit_price > 0
QUALIFY unit_price > 5 * median_price OR 5 * unit_price < median_price
"""

TOP_CUSTOMERS_BY_NET_REVENUE = f"""
WITH {FACT_LINES},
customers AS (
    SELECT customer_id, count(DISTINCT invoice_no) AS total_orders, {NET} AS net_revenue
    FROM fact_lines WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY net_revenue DESC, customer_id))::INT AS revenue_rank, *,
    net_revenue::DOUBLE / nullif(sum(net_revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM customers QUALIFY revenue_rank <= 100
"""

CUSTOMER_RFM_SCORES = f"""
WITH {SALE_LINES},
customers AS (
    SELECT customer_id, (DATE '2025-01-01' - max(invoice_date)::DATE)::INT AS recency_days,
        count(DISTINCT invoice_no) AS frequency, {NET} AS monetary
    FROM sale_lines WHERE customer_id IS NOT NULL AND invoice_date < '2025-01-01' GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
"""

COHORT_RETENTION = f"""
WITH {SALE_LINES},
customers AS (
    SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sale_lines WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    {NET} AS net_revenue
FROM sale_lines JOIN customers USING (customer_id) GROUP BY 1, 2, 4
"""

COUNTRY_INVOICES = f"""
WITH {FACT_LINES}
SELECT country, invoice_no, count(*) OVER (PARTITION BY country) AS country_invoices, count(*) AS line_count,
    {GROSS} AS invoice_total
FROM fact_lines WHERE country IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

EXACT_PRODUCT_REACH = f"""
WITH {FACT_LINES}
SELECT stock_code, count(*), count(DISTINCT invoice_no), count(DISTINCT customer_id)
FROM fact_lines WHERE stock_code IS NOT NULL GROUP BY 1
"""

EXACT_ACTIVE_CUSTOMERS = f"""
WITH {SALE_LINES},
visits AS (
    SELECT invoice_date::DATE AS day, customer_id, count(*) AS lines
    FROM sale_lines WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT d.day, sum(lines) FILTER (v.day = d.day), count(*) FILTER (v.day = d.day),
    count(DISTINCT customer_id) FILTER (v.day > d.day - 30), count(DISTINCT customer_id)
FROM (SELECT DISTINCT day FROM visits) d JOIN visits v ON v.day <= d.day GROUP BY 1
"""

SORTED_INVOICE_VALUES = f"""
WITH {SALE_LINES}
SELECT country, list_sort(list(value))
FROM (SELECT country, {NET} AS value FROM sale_lines WHERE country IS NOT NULL GROUP BY country, invoice_no)
GROUP BY 1
"""

LINES_PER_KEY = """
SELECT 'stock_code', stock_code, count(*) FROM staging_lines WHERE stock_code IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'customer_id', customer_id::VARCHAR, count(*) FROM staging_lines WHERE customer_id IS NOT NULL GROUP BY 2
"""
