"""Per-document text statistics in native Spark SQL, with no shuffles or Python UDFs.

Words are delimited by ASCII whitespace, and null text is treated as empty. Input DataFrames must have a
``text`` column and no columns whose names conflict with the ones being added.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import DataFrame

from tallymill.functions.literals import literal

# List characters explicitly: Java regexes use a lookup table for these, but test ranges one by one.
_WHITESPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3

# Java regex character sets for every class except a-z, whitespace and "other".
_RARE_CLASSES = {
    "other_letter": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "capital": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "pause": ".,;:",
}
CHARACTER_CLASSES = ("plain_letter", "space", *_RARE_CLASSES, "other")


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating it once even if it is used in a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def indices(count: str) -> str:
    """Build SQL for the array of integers from 0 to ``count - 1``."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def split_words(text: str) -> str:
    """Build SQL that splits a text into an array of words."""
    return f"array_remove({_split_on_spaces(text)}, '')"


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator so the optimizer cannot inline column expressions into filters."""
    return df.selectExpr("struct(*) AS row").selectExpr("inline(array(row))")


def with_text_counts(df: DataFrame) -> DataFrame:
    """Add ``words``, ``n_words``, ``word_chars``, ``n_symbols`` and ``class_counts`` (in ``CHARACTER_CLASSES`` order)."""
    text = "coalesce(text, '')"
    # Most characters are a-z or whitespace, so strip those before counting the other classes.
    split_df = df.selectExpr(
        "*",
        f"{_split_on_spaces(text)} AS _pieces",
        f"length({text}) AS _chars",
        f"regexp_replace({text}, {literal(f'[{ascii_lowercase}{_WHITESPACE}]+')}, '') AS _rare",
    )
    space_count = "(size(_pieces) - 1)"
    rare_counts = f"array({', '.join(_count_matching_chars(char_class, '_rare') for char_class in _RARE_CLASSES.values())})"
    common_counts = f"array(_chars - {space_count} - length(_rare), {space_count})"
    other_count = "array(aggregate(rare, length(_rare), (rest, n) -> rest - n))"
    return split_df.selectExpr(
        "* EXCEPT (_pieces, _chars, _rare)",
        "array_remove(_pieces, '') AS words",
        f"bigint(_chars - {space_count}) AS word_chars",
        f"bigint({_count_matching_chars(_SYMBOLS, '_rare')}) AS n_symbols",
        f"{let('rare', rare_counts, f'concat({common_counts}, rare, {other_count})')} AS class_counts",
    ).selectExpr("*", "bigint(size(words)) AS n_words")


def with_duplicate_line_counts(df: DataFrame) -> DataFrame:
    """Add ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier one)."""
    lines = f"filter(split(coalesce(text, ''), '\\n'), line -> line RLIKE {literal(f'[^{_WHITESPACE}]')})"
    return df.selectExpr("*", f"{lines} AS _lines").selectExpr(
        "* EXCEPT (_lines)",
        "bigint(size(_lines)) AS n_lines",
        "bigint(size(_lines) - size(array_distinct(_lines))) AS n_dup_lines",
    )


def with_repeated_word_counts(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the number of ``words`` covered by trigrams that occur more than once in the text.

    Sorting keeps this near-linear in text length. Integers sort fastest, so each trigram is first encoded as a
    32-bit hash packed with its position; the few that share a hash are then compared exactly.
    """
    ngram_words = ", ".join(
        ["word", *(f"get(words, at + {offset})" for offset in range(1, _REPEAT_WINDOW))]
    )
    # Use a separate column so the sort gets codegen, which it would not inside a higher-order function.
    sorted_hashes = f"sort_array(transform(words, (word, at) -> shiftleft(bigint(hash({ngram_words})), 32) | at)) AS _hashed"
    hash_matches = "filter(sequence(0, size(_hashed)), i -> shiftright(get(_hashed, i) ^ get(_hashed, i + 1), 32) = 0)"
    candidates = f"array_distinct(flatten(transform({hash_matches}, i -> slice(_hashed, i + 1, 2))))"
    ngram_struct = f"struct(concat_ws(' ', slice(words, at + 1, {_REPEAT_WINDOW})) AS gram, at AS at)"
    ngrams = f"sort_array(transform(transform({candidates}, entry -> int(entry & {2**32 - 1})), at -> {ngram_struct}))"
    is_duplicate = "own.gram IN (get(grams, i - 1).gram, get(grams, i + 1).gram)"
    repeated_ngrams = let("grams", ngrams, f"filter(grams, (own, i) -> {is_duplicate})")
    covered_positions = f"flatten(transform({repeated_ngrams}, own -> sequence(own.at, own.at + {_REPEAT_WINDOW - 1})))"
    hashed_df = df.selectExpr("*", sorted_hashes)
    return hashed_df.selectExpr(
        "* EXCEPT (_hashed)",
        f"bigint(size(array_distinct({covered_positions}))) AS n_repeat_words",
    )


def _split_on_spaces(text: str) -> str:
    # Normalize whitespace first: Java bypasses the regex engine when splitting on a single character.
    for char in _WHITESPACE.lstrip(" "):
        text = f"replace({text}, {literal(char)}, ' ')"
    return f"split({text}, ' ')"


def _count_matching_chars(char_class: str, text: str) -> str:
    return f"length(regexp_replace({text}, {literal(f'[^{char_class}]+')}, ''))"
