"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import count

from pyspark.sql import DataFrame

from tests.support import table

SCHEMA = "doc_id bigint, text string, lang string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "part",
        "words",
        "n_words",
        "label",
        "node",
        "bucket",
        "stem",
        "stems",
        "spans",
        "cut",
        "start",
    ),
    *(
        "length",
        "rank",
        "turn",
        "found",
        "score",
        "toxic",
        "copy",
        "guess",
        "rating",
        "at",
        "word",
        "a.b",
    ),
)


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(str(seed))
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + "".join("abcdefghij"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "ÉCOLE école\u00a0à\u2003côté 東京 \U0001f600 \x00 \x1c #$% <a|b>",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "echo " * 400,
    "x" * 70_000,
    generate_text("long", 120_000),
)


def documents(spark, texts, doc_ids=None) -> DataFrame:
    return table(
        spark,
        SCHEMA,
        [(doc_id, text, "en") for doc_id, text in zip(doc_ids or count(1), texts)],
    )


def make_edge_case_documents(spark) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` with IDs from 1, plus a duplicate of document 4, a null ID and conflicting columns."""
    rows = [
        (doc_id, text, None if doc_id % 3 else "en")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    docs = table(spark, SCHEMA, [*rows, rows[3], (None, "no id at all", "en")])
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
