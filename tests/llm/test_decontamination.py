import random
import re

import pyarrow as pa
import pytest

from tallymill.llm.decontamination import (
    ContainmentIndex,
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from tallymill.llm.queries import benchmark_contamination
from tallymill.llm.words import TokenizedTexts
from tallymill.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_executed_plan, rows_of, table

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def brute_force_contamination(texts, items):
    item_shingles = [(item_id, shingles(text)) for item_id, text in items]
    for doc_id, text in texts:
        doc_shingles = shingles(text)
        containment = {
            item_id: len(ngrams & doc_shingles) / len(ngrams)
            for item_id, ngrams in item_shingles
            if ngrams
        }
        matches = {
            item_id: score for item_id, score in containment.items() if score >= 0.8
        }
        yield doc_id, bool(matches), sorted(matches), max(
            matches.values(), default=None
        )


def test_contamination_matches_brute_force(spark, data):
    texts = read_table(spark, data, "documents").select("doc_id", "text").collect()
    expected = sorted(
        brute_force_contamination(texts, read_table(spark, data, "benchmark").collect())
    )
    assert rows_of(benchmark_contamination(spark, data)) == expected and any(
        row[1] for row in expected
    )


@pytest.mark.parametrize("block_bytes", [2**20, 4000])
def test_detection_is_exact_across_item_sizes_and_at_threshold(spark, block_bytes):
    rng = random.Random(3)
    sizes = [5, 6, 9, 12, 13, 14, 20, 21, 37, 60, 130, 700] * 2
    items = [(n, generate_text(f"item {n}", size)) for n, size in enumerate(sizes)]
    texts = []
    for n in range(300):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(1 + len(words) // 15)):
            words[rng.randrange(len(words))] = "changed"
        passage = " ".join(words[rng.randrange(3) :])
        texts.append(
            f"{generate_text(n, rng.choice([0, 50, 3000]))}\n“{passage.upper()}”, {generate_text(-n, 20)}"
        )
    result = find_contamination(
        documents(spark, texts),
        table(spark, ITEMS_SCHEMA, items),
        SearchConfig(block_bytes=block_bytes),
    )
    expected = list(brute_force_contamination(enumerate(texts, 1), items))
    assert rows_of(result) == expected and 60 < sum(row[1] for row in expected) < 240
    assert 0.8 in {
        row[3] for row in expected
    } and "Exchange hashpartitioning" not in get_executed_plan(result)


def test_sketches_prune_unrelated_documents_from_candidates():
    items = pa.table(
        {"item_id": range(200), "text": [generate_text(n, 40) for n in range(200)]}
    )
    texts = pa.array(
        [
            generate_text("other", 20_000),
            f"{generate_text(7, 8)} {generate_text(9, 40)}",
        ]
    )
    assert ContainmentIndex(items, SearchConfig()).candidates(
        TokenizedTexts.folded(texts)
    ) == [(1, 9)]


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-12:])
    rows = [
        (1, suffix),
        (1, suffix),
        (2, suffix),
        (3, None),
        (4, ""),
        (5, "one"),
        (6, "echo " * 9),
    ]
    items = table(spark, ITEMS_SCHEMA, rows).selectExpr("*", "7 AS doc_id")
    docs = make_edge_case_documents(spark)
    results = collect_by_doc_id(find_contamination(docs, items))
    assert {
        doc_id: row.item_ids for doc_id, row in results.items() if row.contaminated
    } == {8: [6], 10: [1, 2]}
    assert rows_of(drop_contaminated(docs, items)) == rows_of(
        docs.filter("nvl(doc_id, 0) NOT IN (8, 10)")
    )
    assert drop_contaminated(docs, items.limit(0)).count() == len(EDGE_CASE_TEXTS) + 2
    assert find_contamination(docs.limit(0), items).isEmpty()
