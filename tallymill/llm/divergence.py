"""Quality filtering by the divergence of character-class and common-word distributions from language profiles.

All document processing runs in Spark SQL. Each profile is only a few dozen numbers, so the profiles are
inlined into the scoring expression as a literal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.functions.literals import literal, literals
from tallymill.llm.documents import select_texts
from tallymill.llm.statistics import (
    CHARACTER_CLASSES,
    add_optimizer_barrier,
    indices,
    let,
    with_text_counts,
    with_duplicate_line_counts,
    with_repeated_word_counts,
    split_words,
)
from tallymill.operators.frames import aggregate, sort_keys
from tallymill.operators.ordering import top_n_per_group

POOLED_LANGUAGE = "und"

_REFERENCE_TYPE = "array<struct<lang: string, classes: array<double>, words: array<string>, shares: array<double>>>"
# A sample of size n over k categories diverges from its source distribution by about (k - 1) / (8 n ln 2) bits.
# The thresholds tolerate twice that amount.
_SAMPLING_NOISE_FACTOR = 2 / (8 * math.log(2))


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character-class and word frequencies. ``word_shares`` has an extra entry for all other words."""

    lang: str
    class_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class DivergenceThresholds:
    """Maximum distances allowed for a long text, and the minimum text length at which each check applies."""

    class_distance: float = 0.25
    word_distance: float = 0.28
    min_chars: int = 100
    min_words: int = 50
    repeat_percent: int = 50


def fit_language_profiles(
    docs: DataFrame, common_words: int = 24, max_languages: int = 64
) -> list[LanguageProfile]:
    """Fit one profile per ``lang`` value, using counts over the full text of every document.

    Documents with a null ``lang``, and the rarest languages beyond ``max_languages``, are pooled into the
    ``und`` profile. Ties between words are broken by byte order. A language with no words gets no profile.
    """
    doc_counts = aggregate(
        docs.filter("lang IS NOT NULL"), ["string(lang) AS lang"], "count(*) AS size"
    )
    top_languages = [
        row.lang
        for row in doc_counts.orderBy(*sort_keys(["size DESC", "lang"]))
        .limit(max_languages)
        .collect()
    ]
    lang_expr = f"if(string(lang) IN ({literals([*top_languages, POOLED_LANGUAGE])}), string(lang), '{POOLED_LANGUAGE}') AS lang"
    texts = docs.selectExpr(lang_expr, "string(text) AS text")

    sums_sql = ", ".join(
        f"sum(class_counts[{index}])" for index in range(len(CHARACTER_CLASSES))
    )
    class_counts = dict(
        aggregate(with_text_counts(texts), ["lang"], f"array({sums_sql})").collect()
    )

    words = texts.selectExpr("lang", f"explode({split_words('text')}) AS word")
    words = aggregate(words, ["lang", "word"], "count(*) AS n")
    top_words = top_n_per_group(
        words, common_words, ["n DESC", "word"], ["lang"], "rank"
    )
    count_rows = top_words.unionByName(
        aggregate(words, ["lang"], "'' AS word", "sum(n) AS n", "0 AS rank")
    ).collect()
    profiles = []
    for lang in sorted({row.lang for row in count_rows}):
        total_row, *word_rows = sorted(
            (row for row in count_rows if row.lang == lang), key=lambda row: row.rank
        )
        word_counts = [
            *(row.n for row in word_rows),
            total_row.n - sum(row.n for row in word_rows),
        ]
        profiles.append(
            LanguageProfile(
                lang,
                _normalize_counts(class_counts[lang]),
                tuple(row.word for row in word_rows),
                _normalize_counts(word_counts),
            )
        )
    return profiles


def evaluate_documents(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: DivergenceThresholds = DivergenceThresholds(),
) -> DataFrame:
    """Compute text statistics, Jensen-Shannon distances and a keep flag for every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too few words, or too many in repeated windows), ``kept``, the nearest profile as
    ``reference``, and the ``class_distance`` and ``word_distance`` from it, between 0 and 1. The row's own
    ``lang`` is not used. A text is kept if it passes the base rules and neither distance exceeds its
    threshold, which is relaxed to allow for sampling noise in short texts.

    A distance is null, and its check is skipped, if the text is below the minimum length or there are no
    profiles. Null and empty texts have zero counts and fail the base rules. Ties between profiles are
    broken by name. Very long texts, duplicate rows and null ids get no special handling. Empty input
    returns an empty result, and other columns are ignored, regardless of name.
    """
    stats = with_repeated_word_counts(
        with_duplicate_line_counts(with_text_counts(select_texts(docs)))
    )
    scored = stats.selectExpr(
        "* EXCEPT (text, words)",
        f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.repeat_percent} * n_words AS base_failed",
        f"if(n_words > 0, {_nearest_profile_expr(profiles)}, NULL) AS nearest",
    ).selectExpr(
        "*",
        "nearest.lang AS reference",
        f"if(word_chars >= {thresholds.min_chars}, nearest.classes, NULL) AS class_distance",
        f"if(n_words >= {thresholds.min_words}, nearest.words, NULL) AS word_distance",
    )
    common_words = max((len(profile.words) for profile in profiles), default=0)
    is_class_outlier = _exceeds_threshold_expr(
        "class_distance",
        thresholds.class_distance,
        len(CHARACTER_CLASSES) - 1,
        "word_chars",
    )
    is_word_outlier = _exceeds_threshold_expr(
        "word_distance", thresholds.word_distance, common_words, "n_words"
    )
    results = scored.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        f"NOT (base_failed OR {is_class_outlier} OR {is_word_outlier}) AS kept",
        *("reference", "class_distance", "word_distance"),
    )
    return add_optimizer_barrier(results)


def _nearest_profile_expr(profiles: Sequence[LanguageProfile]) -> str:
    """Build SQL for the ``lang`` and distances (``classes``, ``words``) of the profile with the lowest total distance."""
    profiles_sql = ", ".join(
        f"struct({literal(profile.lang)}, array({literals(profile.class_shares)}), array({literals(profile.words)}),"
        f" array({literals(profile.word_shares)}))"
        for profile in profiles
    )
    word_counts = (
        "transform(ref.words, word -> bigint(coalesce(try_element_at(tally, word), 0)))"
    )
    histogram = let(
        "used",
        word_counts,
        "array_append(used, aggregate(used, n_words, (rest, n) -> rest - n))",
    )
    distances = f"array({_jensen_shannon_expr('class_counts', 'ref.classes')}, {_jensen_shannon_expr(histogram, 'ref.shares')})"
    score = let(
        "d",
        distances,
        "struct(d[0] + d[1] AS total, ref.lang AS lang, d[0] AS classes, d[1] AS words)",
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    scores = (
        f"transform(cast(array({profiles_sql}) AS {_REFERENCE_TYPE}), ref -> {score})"
    )
    return let("tally", _word_counts_expr(vocabulary), f"array_min({scores})")


def _word_counts_expr(vocabulary: Sequence[str]) -> str:
    """Build SQL for a map from each ``vocabulary`` word that occurs in ``words`` to its count."""
    sorted_matches = (
        f"sort_array(filter(words, word -> word IN ({literals(vocabulary or [None])})))"
    )
    run_ends = (
        f"filter({indices('size(found)')}, i -> NOT (found[i] <=> get(found, i + 1)))"
    )
    count_map = "map_from_entries(transform(ends, (i, run) -> struct(found[i], i - coalesce(get(ends, run - 1), -1))))"
    return let("found", sorted_matches, let("ends", run_ends, count_map))


def _jensen_shannon_expr(counts: str, reference_probs: str) -> str:
    """Build SQL for the base-2 Jensen-Shannon distance between a count histogram and a probability distribution."""
    observed_probs = let(
        "total",
        "aggregate(counts, 0D, (total, n) -> total + n)",
        "transform(counts, n -> n / total)",
    )
    term = "if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)"
    terms = f"zip_with({let('counts', counts, observed_probs)}, {reference_probs}, (p, q) -> {term})"
    return (
        f"sqrt(greatest(aggregate({terms}, 0D, (total, term) -> total + term) / 2, 0))"
    )


def _exceeds_threshold_expr(
    distance: str, threshold: float, degrees_of_freedom: int, sample_size: str
) -> str:
    noise = f"try_divide({literal(_SAMPLING_NOISE_FACTOR * degrees_of_freedom)}, {sample_size})"
    return f"coalesce({distance} > sqrt({literal(float(threshold) ** 2)} + {noise}), false)"


def _normalize_counts(counts: Sequence[int]) -> tuple[float, ...]:
    return tuple(count / sum(counts) for count in counts)
