import math
import random
import unicodedata
from collections import Counter

import pytest

from tallymill.llm.divergence import evaluate_documents, fit_language_profiles
from tallymill.llm.queries import divergence_verdicts
from tallymill.llm.sql import TEXT_COUNTS
from tallymill.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    words_in,
)
from tests.support import assert_matches_sql, get_executed_plan, table


def plain_counts(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(covered) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(covered),
        base_failed,
    )


def class_of(character):
    category = unicodedata.category(character)
    checks = (
        "a" <= character <= "z",
        character in " \t\n\v\f\r",
        category in ("Ll", "Lo", "Lm") or category[0] == "M",
    )
    return (
        *checks,
        category in ("Lu", "Lt"),
        category[0] == "N",
        character in ".,;:",
        True,
    ).index(True)


def distance(counts, reference_probs):
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    return math.sqrt(
        sum(x * math.log2(2 * x / (p + q)) for p, q in pairs for x in (p, q) if x) / 2
    )


def test_counts_match_sql_and_filter_agrees_with_quality_labels(spark, small_data):
    result = divergence_verdicts(spark, small_data)
    assert_matches_sql(result.select(result.columns[:7]), small_data, TEXT_COUNTS)
    labeled_rows = (
        result.filter("NOT base_failed")
        .join(read_table(spark, small_data, "labels"), "doc_id")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in labeled_rows) >= 0.97 * len(
        labeled_rows
    )
    assert not all(row.kept for row in labeled_rows)


def test_distances_match_python_reference_and_are_null_for_short_texts(spark):
    (profile,) = fit_language_profiles(
        documents(spark, [generate_text(n, 400) + " Él, 12." for n in range(30)])
    )
    texts = [
        generate_text("clean", 300) + " É 7 é!",
        generate_text("loud", 300).upper(),
        generate_text("rare", 300, 10**30),
        "WB WC",
    ]
    result = evaluate_documents(documents(spark, texts), [profile])
    rows = collect_by_doc_id(result)
    for doc_id, text in enumerate(texts[:3], 1):
        class_counts, word_counts = Counter(map(class_of, text)), Counter(
            words_in(text)
        )
        common_counts = [word_counts[word] for word in profile.words]
        assert rows[doc_id][-2:] == (
            pytest.approx(
                distance([class_counts[n] for n in range(7)], profile.class_shares)
            ),
            pytest.approx(
                distance(
                    [*common_counts, word_counts.total() - sum(common_counts)],
                    profile.word_shares,
                )
            ),
        )
    assert [rows[n].kept for n in (1, 2, 3, 4)] == [True, False, False, False] and rows[
        4
    ][-2:] == (None, None)
    assert not any(node in get_executed_plan(result) for node in ("Python", "Exchange"))
    assert get_executed_plan(result.filter("kept")).count(
        "sort_array"
    ) == get_executed_plan(result).count("sort_array")


def test_profiles_count_all_words_and_pool_rare_languages(spark):
    rows = [(1, "b a b c", "en"), (2, "a d", "en"), (3, "x", "fr"), (4, "y x", None)]
    english, pooled = fit_language_profiles(
        table(spark, SCHEMA, rows), common_words=2, max_languages=1
    )
    assert (english.lang, english.words, english.word_shares) == (
        "en",
        ("a", "b"),
        (2 / 6, 2 / 6, 2 / 6),
    )
    assert (pooled.lang, pooled.words, pooled.word_shares) == (
        "und",
        ("x", "y"),
        (2 / 3, 1 / 3, 0),
    )
    assert english.class_shares == (0.6, 0.4, 0, 0, 0, 0, 0)


def test_counts_match_python_reference_on_repetitive_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#   \n\r", k=rng.randrange(120))) for _ in range(200)
    ]
    rows = collect_by_doc_id(evaluate_documents(documents(spark, texts), []))
    assert [rows[doc_id][1:7] for doc_id in range(1, 201)] == list(
        map(plain_counts, texts)
    )


def test_evaluates_all_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    rows = evaluate_documents(docs, fit_language_profiles(docs)).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        row[1:7] == plain_counts(EDGE_CASE_TEXTS[row.doc_id - 1])
        for row in rows
        if row.doc_id
    )
    assert [row.doc_id for row in rows if row.kept] == [len(EDGE_CASE_TEXTS)]
    assert (
        fit_language_profiles(docs.limit(0)) == []
        and evaluate_documents(docs.limit(0), []).isEmpty()
    )
