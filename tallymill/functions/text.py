"""Cleaning and normalization of raw text fields."""

from __future__ import annotations

from tallymill.functions.literals import literal, literals

# Placeholders that export tools write for missing values. They are matched before trimming.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All Unicode whitespace (U+3000 is the highest code point) and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. Spark's default ``trim`` removes only U+0020."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def clean_text(text: str) -> str:
    """Trim ``text``, converting null tokens and blank strings to null."""
    return f"nullif(if({text} IN ({literals(NULL_TOKENS)}), '', {strip(text)}), '')"


def normalize_code(text: str) -> str:
    """Clean and uppercase a code so that ``a1`` and ``A1`` compare equal."""
    return f"upper({clean_text(text)})"
