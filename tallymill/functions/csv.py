"""CSV parsing expressions: comma-delimited, double-quoted, with no backslash escaping.

Spark's CSV reader requires one encoding and one column order per scan, and exposes neither record
numbers nor field counts. Delivered files vary in all of these, so they are parsed with regexes.
A quote is special only at the start of a field: the inch mark in ``PLATE 9"`` is a literal character.
"""

from __future__ import annotations

from tallymill.functions.literals import literal
from tallymill.functions.text import strip

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
_BYTE_ORDER_MARK = "\ufeff"

# All quantifiers are possessive, so matching needs no backtracking stack and runs in linear time.
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_UNQUOTED_PATTERN = r"[^,\r\n]*+"
_FIELD_PATTERN = _QUOTED_PATTERN + _UNQUOTED_PATTERN
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?!")'
RECORD_PATTERN = (
    rf"(?:{_UNQUOTED_LINE_PATTERN}|(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)

# Matches a record with no unclosed quote, which therefore cannot be the start of a longer multiline record.
CLOSED_RECORD_PATTERN = RECORD_PATTERN.replace(
    _FIELD_PATTERN, rf'{_QUOTED_PATTERN}(?!"){_UNQUOTED_PATTERN}'
)


def encoding(is_utf8: str) -> str:
    """Return a file's charset: UTF-8 if all its bytes are valid UTF-8, otherwise Latin-1 for the whole file."""
    return f"if({is_utf8}, '{UTF_8}', '{LATIN_1}')"


def decode_bytes(content: str, charset: str) -> str:
    """Decode bytes to a string. Spark stores strings as UTF-8, so valid UTF-8 needs no conversion."""
    return f"if({charset} = '{UTF_8}', string({content}), {decode_latin1(content)})"


def decode_latin1(content: str) -> str:
    """Decode one character per byte. Delimiters are ASCII, so the result can be split whatever the real charset."""
    return f"decode({content}, '{LATIN_1}')"


def encode_latin1(text: str) -> str:
    """Encode ``text`` as Latin-1 bytes. This is the inverse of ``decode_latin1``."""
    return f"encode({text}, '{LATIN_1}')"


def strip_byte_order_mark(content: str) -> str:
    return f"if(startswith({content}, X'EFBBBF'), substr({content}, 4), {content})"


def records(text: str) -> str:
    """Split ``text`` into an array of records, preserving quoted line breaks and skipping empty lines."""
    return f"regexp_extract_all({text}, {literal(RECORD_PATTERN)}, 0)"


def count_records(text: str) -> str:
    """Count the ``records`` in text that starts with one. Each is reduced to one byte to avoid building an array."""
    pattern = literal(rf"{RECORD_PATTERN}[\r\n]*+")
    return f"octet_length(regexp_replace({text}, {pattern}, '.'))"


def split_record_batches(content: str, batch_size: int) -> str:
    """Losslessly split a whole file's bytes into batches of up to ``batch_size`` records."""
    pattern = literal(
        rf"(?:\A\xEF\xBB\xBF)?+(?:[\r\n]*+{RECORD_PATTERN}){{1,{batch_size}}}+[\r\n]*+"
    )
    return f"transform(regexp_extract_all({decode_latin1(content)}, {pattern}, 0), part -> {encode_latin1('part')})"


def fields(record: str) -> str:
    """Split a record into an array of fields, preserving empty fields and enclosing quotes."""
    quote_aware_split = f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ',', -1))"""


def unquote(field: str) -> str:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    return f"""if(startswith({field}, '"'), regexp_replace({field}, '^"|"("?)', '$1'), {field})"""


def first_record(text: str) -> str:
    """Extract the first record of ``text``, or an empty string if the first line is empty."""
    return f"regexp_extract({text}, {literal('^' + RECORD_PATTERN)}, 0)"


def parse_header_names(record: str) -> str:
    """Parse column names from a header record, stripping surrounding whitespace and leading byte-order marks."""
    name_expr = (
        f"trim(LEADING {literal(_BYTE_ORDER_MARK)} FROM {strip(unquote('name'))})"
    )
    return (
        f"if({record} = '', array(), transform({fields(record)}, name -> {name_expr}))"
    )
