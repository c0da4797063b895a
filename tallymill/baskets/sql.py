"""DuckDB reference SQL for the market basket queries."""

from tallymill.sql import PURCHASES

_BASKET_CTES = f"{PURCHASES}, baskets AS MATERIALIZED (SELECT DISTINCT invoice_no, stock_code FROM purchases)"

BASKET_PRODUCT_PAIRS = f"""
WITH {_BASKET_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM baskets)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS pair_baskets,
    count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT invoice_no) FROM baskets) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.n, b.n HAVING count(*) >= 5
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKET_CTES},
grown(codes, invoice_no) AS (
    SELECT [stock_code], invoice_no FROM baskets
    UNION ALL
    SELECT list_append(codes, stock_code) AS larger, invoice_no
    FROM grown JOIN baskets USING (invoice_no) WHERE stock_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= 25),
frequent AS MATERIALIZED (SELECT codes, count(*) AS basket_count FROM grown WHERE len(codes) > 1 GROUP BY 1)
SELECT array_to_string(codes, '|') AS stock_codes, len(codes)::INT AS set_size, basket_count,
    NOT EXISTS (
        SELECT 1 FROM frequent o WHERE len(o.codes) > len(f.codes) AND list_has_all(o.codes, f.codes)
    ) AS is_maximal
FROM frequent f
"""

_PAGERANK_ITERATION_CTES = ", ".join(
    f"""step_{iteration + 1} AS MATERIALIZED (
        SELECT other AS stock_code, count(*) AS neighbour_count,
            0.15 / (SELECT count(*) FROM step_0) + 0.85 * sum(score * portion) AS score
        FROM links JOIN step_{iteration} USING (stock_code) GROUP BY other)"""
    for iteration in range(20)
)

PRODUCT_COPURCHASE_RANK = f"""
WITH {_BASKET_CTES},
links AS MATERIALIZED (
    SELECT a.stock_code, b.stock_code AS other,
        count(*) / sum(count(*)) OVER (PARTITION BY a.stock_code) AS portion
    FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY 1, 2 HAVING count(*) >= 2),
step_0 AS MATERIALIZED (SELECT stock_code, 1 / count(*) OVER () AS score FROM links GROUP BY 1),
{_PAGERANK_ITERATION_CTES}
SELECT * FROM step_20
"""

NEAR_DUPLICATE_INVOICES = f"""
WITH {_BASKET_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY invoice_no) AS n FROM baskets QUALIFY n >= 5)
SELECT a.invoice_no AS invoice_no_a, b.invoice_no AS invoice_no_b, count(*) AS shared_products,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b
    ON a.stock_code = b.stock_code AND a.invoice_no < b.invoice_no
    AND 5 * least(a.n, b.n) >= 4 * greatest(a.n, b.n)
GROUP BY a.invoice_no, b.invoice_no, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""
