"""DuckDB reference SQL for the staging queries."""

from tallymill.sql import DELIVERY, GROSS, LINE, RUN_TIME

_BATCH_METADATA = f"'20250301000000000000' AS batch_id, {RUN_TIME} AS loaded_at_utc"
_LAST_ID = "(SELECT coalesce(max(stg_id), 0) FROM staging_lines)"

LOAD_STAGING_REPLACE = f"""
WITH {DELIVERY} SELECT row_number() OVER (ORDER BY line_seq) AS stg_id, {_BATCH_METADATA}, {LINE} FROM delivery
"""

LOAD_STAGING_APPEND = f"""
SELECT * FROM staging_lines
UNION ALL SELECT * REPLACE (stg_id + {_LAST_ID} AS stg_id) FROM ({LOAD_STAGING_REPLACE})
"""

LOAD_STAGING_LIMITED = f"{LOAD_STAGING_REPLACE} ORDER BY line_seq LIMIT 250"

LOAD_STAGING_DATABASE = (
    f"WITH {DELIVERY} SELECT {_BATCH_METADATA}, {LINE} FROM delivery"
)

STAGING_MERGE_NEW_LINES = f"""
WITH {DELIVERY},
together AS (SELECT NULL AS line_seq, {LINE} FROM staging_lines UNION ALL SELECT line_seq, {LINE} FROM delivery),
marked AS (
    SELECT line_seq, invoice_no,
        count(line_seq) OVER (PARTITION BY {LINE} ORDER BY line_seq)
            > count(*) FILTER (line_seq IS NULL) OVER (PARTITION BY {LINE}) AS is_new
    FROM together)
SELECT line_seq, invoice_no, if(is_new, 'inserted', 'skipped') AS action,
    CASE WHEN is_new THEN {_LAST_ID} + row_number() OVER (PARTITION BY is_new ORDER BY line_seq) END AS stg_id
FROM marked WHERE line_seq IS NOT NULL
"""

STAGING_DROP_RELOADED_LINES = f"""
SELECT * FROM staging_lines QUALIFY batch_id = first_value(batch_id) OVER (PARTITION BY {LINE} ORDER BY stg_id)
"""

STAGING_BATCH_AUDIT = f"""
SELECT *, (sum(batch_rows) OVER (ORDER BY loaded_at_utc, batch_id))::BIGINT AS table_rows_after
FROM (
    SELECT batch_id, min(loaded_at_utc) AS loaded_at_utc, count(*) AS batch_rows,
        min(stg_id) AS first_stg_id, max(stg_id) AS last_stg_id, min(invoice_date) AS first_invoice_date,
        max(invoice_date) AS last_invoice_date, {GROSS} AS gross_revenue
    FROM staging_lines GROUP BY 1)
"""

DOUBLE_LOADED_BATCHES = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY {LINE}) AS line FROM staging_lines),
batches AS (
    SELECT batch_id, list_sort(list(line)) AS lines, min(stg_id) AS first_id, count(*) AS row_count,
        {GROSS} AS excess_revenue
    FROM numbered GROUP BY 1)
SELECT batch_id, first_value(batch_id) OVER (PARTITION BY lines ORDER BY first_id) AS original_batch_id,
    row_count, excess_revenue
FROM batches QUALIFY batch_id <> original_batch_id
"""
