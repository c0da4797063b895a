"""DuckDB SQL for the closed-form model's reference output and the other models' evaluation data."""

from tallymill.sql import PURCHASES

PRICE_ELASTICITY = f"""
WITH {PURCHASES}
SELECT stock_code, count(*) AS line_count, count(DISTINCT unit_price) AS price_count,
    regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
    regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
    corr(ln(quantity), ln(unit_price)) ^ 2 AS r_squared
FROM purchases WHERE unit_price > 0 GROUP BY 1
HAVING line_count >= 30 AND price_count >= 2 AND count(DISTINCT quantity) >= 2
"""

DATED_PURCHASES = f"""
WITH {PURCHASES} SELECT customer_id, stock_code, invoice_date::DATE AS day, quantity FROM purchases
"""
