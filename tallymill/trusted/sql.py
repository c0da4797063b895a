"""DuckDB reference SQL for the expected results of the cleaning queries."""

from tallymill.functions.text import NULL_TOKENS
from tallymill.sql import LINE
from tallymill.trusted.cleaning import RAW_TO_CLEAN_COLUMNS, REQUIRED_FIELDS

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\pZ]+"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_SLASH_DATE_PATTERN = (
    r"^(\d\d?)/(\d\d?)/(\d{4}|\d\d)( (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?$"
)
_ISO_DATE_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)"
    r"(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?)?$"
)


def _strip_whitespace_sql(field: str) -> str:
    return f"regexp_replace({field}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _text(field: str) -> str:
    return f"CASE WHEN {field} NOT IN {NULL_TOKENS} THEN nullif({_strip_whitespace_sql(field)}, '') END"


def _parse_number_sql(field: str, sql_type: str) -> str:
    stripped_expr = _strip_whitespace_sql(field)
    return f"CASE WHEN regexp_full_match({stripped_expr}, '{_NUMBER_PATTERN}') THEN try_cast({stripped_expr} AS {sql_type}) END"


def _parse_slash_date_sql(day_field: str, month_field: str) -> str:
    year_expr = "if(length(s.y) = 2, '20' || s.y, nullif(s.y, '0000'))"
    return f"try_cast({year_expr} || '-' || s.{month_field} || '-' || s.{day_field} || s.t AS TIMESTAMP)"


_REJECT_REASON_EXPRS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN 'missing_or_invalid_{name}' END"
    for name in REQUIRED_FIELDS
)

CLEANED_CTES = f"""
pieces AS (
    SELECT *, {_parse_number_sql("quantity", "DECIMAL(38,18)")} AS q, {_parse_number_sql("customerid", "DECIMAL(38,18)")} AS c,
        {_parse_number_sql("unitprice", "DOUBLE")} AS p,
        regexp_extract({_strip_whitespace_sql("invoicedate")}, '{_SLASH_DATE_PATTERN}', ['a', 'b', 'y', 't']) AS s,
        regexp_extract({_strip_whitespace_sql("invoicedate")}, '{_ISO_DATE_PATTERN}', ['d', 't', 'sign', 'shift']) AS i
    FROM raw_lines),
readings AS (
    SELECT *, {_parse_slash_date_sql("a", "b")} AS day_first, {_parse_slash_date_sql("b", "a")} AS month_first,
        try_cast(trim(i.d || ' ' || i.t) AS TIMESTAMP)
            - if(i.sign = '-', -1, 1) * coalesce(nullif(i.shift, '') || ':00', '00:00:00')::INTERVAL AS iso
    FROM pieces),
typed AS (
    SELECT line_seq, source_file, day_first, month_first, iso,
        upper(replace({_text("invoiceno")}, 'ß', 'SS')) AS invoice_no,
        upper(replace({_text("stockcode")}, 'ß', 'SS')) AS stock_code,
        {_text("description")} AS description, {_text("country")} AS country,
        CASE WHEN q = trunc(q) THEN try_cast(q AS BIGINT) END AS quantity,
        CASE WHEN c = trunc(c) THEN try_cast(c AS BIGINT) END AS customer_id,
        CASE WHEN isfinite(p) THEN p END AS unit_price,
        coalesce(day_first, month_first, iso) AS invoice_date
    FROM readings),
cleaned AS MATERIALIZED (
    SELECT *, round_even(quantity * unit_price * 100, 0) / 100 AS amount,
        CASE WHEN amount = 0 THEN 0 WHEN isfinite(amount) THEN amount END AS line_total,
        coalesce(invoice_no LIKE 'C%', false) AS is_cancellation,
        nullif(concat_ws(';', {_REJECT_REASON_EXPRS}), '') AS _invalid_reasons
    FROM typed),
valid AS (SELECT * FROM cleaned WHERE _invalid_reasons IS NULL)"""

BUILD_TRUSTED_LAYER = f"WITH {CLEANED_CTES} SELECT line_seq, {LINE} FROM valid"

CLEAN_TEXT_FIELDS = f"""
WITH {CLEANED_CTES} SELECT line_seq, invoice_no, stock_code, description, country, is_cancellation FROM cleaned
"""

PARSE_NUMERIC_FIELDS = f"""
WITH {CLEANED_CTES} SELECT line_seq, quantity, unit_price, customer_id, line_total FROM cleaned
"""

PARSE_INVOICE_DATES = f"""
WITH {CLEANED_CTES}
SELECT line_seq, invoice_date,
    CASE WHEN day_first IS NOT NULL THEN 'day_first' WHEN month_first IS NOT NULL THEN 'month_first'
        WHEN iso IS NOT NULL THEN 'iso' END AS date_form
FROM cleaned
"""

QUARANTINE_REJECTED_LINES = f"""
WITH {CLEANED_CTES} SELECT line_seq, {LINE}, _invalid_reasons FROM cleaned WHERE _invalid_reasons IS NOT NULL
"""

REJECT_REASON_HISTOGRAM = f"""
WITH {CLEANED_CTES}
SELECT reason, count(*) AS line_count, count(*) FILTER (_invalid_reasons NOT LIKE '%;%') AS only_reason_count
FROM (SELECT _invalid_reasons, unnest(string_split(_invalid_reasons, ';')) AS reason FROM cleaned) GROUP BY 1
"""

TRUSTED_LINEAGE_MANIFEST = f"""
WITH {CLEANED_CTES}
SELECT source_file, count(*) AS row_count_read, count(*) - count(_invalid_reasons) AS row_count_valid,
    count(_invalid_reasons) AS row_count_rejected,
    {", ".join(f"count(*) - count({name}) AS bad_{name}" for name in REQUIRED_FIELDS)}
FROM cleaned GROUP BY 1
"""

DATE_ORDER_AUDIT = f"""
WITH {CLEANED_CTES}
SELECT source_file,
    count(day_first) FILTER (month_first IS NULL) AS day_first_only,
    count(month_first) FILTER (day_first IS NULL) AS month_first_only,
    count(*) FILTER (day_first <> month_first) AS ambiguous,
    CASE WHEN least(day_first_only, month_first_only) > 0 THEN 'mixed' WHEN day_first_only > 0 THEN 'day_first'
        WHEN month_first_only > 0 THEN 'month_first' ELSE 'unknown' END AS verdict,
    if(verdict = 'month_first', ambiguous, 0) AS misread_lines
FROM cleaned GROUP BY 1
"""

CORRECT_MISREAD_DATES = f"""
WITH {CLEANED_CTES}
SELECT line_seq, source_file, day_first AS misread_date, month_first AS invoice_date
FROM cleaned
WHERE day_first <> month_first
    AND source_file IN (SELECT source_file FROM cleaned WHERE day_first IS NULL AND month_first IS NOT NULL)
    AND source_file NOT IN (SELECT source_file FROM cleaned WHERE day_first IS NOT NULL AND month_first IS NULL)
"""

RAW_COLUMN_PROFILE = f"WITH {CLEANED_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{raw}' AS column_name, count(*) - count({_text(f"r.{raw}")}) AS missing_count,
        count({_text(f"r.{raw}")}) - count(c.{clean}) AS unreadable_count, count(c.{clean}) AS usable_count,
        count(DISTINCT r.{raw}) AS distinct_raw, count(DISTINCT c.{clean}) AS distinct_clean,
        coalesce(max(length(r.{raw})), 0)::INT AS max_length
    FROM raw_lines r JOIN cleaned c USING (line_seq)"""
    for raw, clean in RAW_TO_CLEAN_COLUMNS.items()
)

REPAIR_REJECTED_LINES = f"""
WITH {CLEANED_CTES},
donors AS (
    SELECT source_file, invoice_no,
        CASE count(DISTINCT invoice_date) WHEN 1 THEN min(invoice_date) END AS invoice_date,
        CASE count(DISTINCT country) WHEN 1 THEN min(country) END AS country
    FROM valid GROUP BY 1, 2)
SELECT line_seq, invoice_no, stock_code, coalesce(c.invoice_date, d.invoice_date) AS invoice_date,
    coalesce(c.country, d.country) AS country, line_total,
    CASE WHEN c.invoice_date IS NULL AND c.country IS NULL THEN 'both'
        WHEN c.country IS NULL THEN 'country' ELSE 'invoice_date' END AS filled
FROM cleaned c JOIN donors d USING (source_file, invoice_no)
WHERE _invalid_reasons IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL
    AND unit_price IS NOT NULL AND coalesce(c.invoice_date, d.invoice_date) IS NOT NULL
    AND coalesce(c.country, d.country) IS NOT NULL
"""
