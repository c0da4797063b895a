import math
import random

import pytest

from tallymill.llm.documents import sample_training_docs
from tallymill.llm.queries import quality_scores
from tallymill.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from tallymill.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_executed_plan, rows_of, table

LABELS_SCHEMA = "doc_id bigint, label int"


def test_predicts_held_out_labels(spark, data):
    rows = (
        quality_scores(spark, data)
        .filter("held_out")
        .join(read_table(spark, data, "labels"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        predictions = [row.predicted for row in rows if row.quality == label]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_learns_conjunction_with_few_rules(spark):
    rng = random.Random(1)
    cases = [(rng.randint(1, 120), rng.random() < 0.5) for _ in range(600)]
    texts = [
        generate_text(n, size).upper() if is_upper else generate_text(n, size)
        for n, (size, is_upper) in enumerate(cases)
    ]
    docs = documents(spark, texts)
    labels = {
        n: int(30 < size <= 90 and not is_upper)
        for n, (size, is_upper) in enumerate(cases, 1)
    }
    model = fit_rule_ensemble(
        docs, table(spark, LABELS_SCHEMA, list(labels.items())[:450])
    )
    scores = collect_by_doc_id(model.score(docs))
    assert sum((scores[n].score >= 0.7) == labels[n] for n in range(451, 601)) >= 146
    assert len(model.rules) <= 25 and max(map(len, model.rules)) > 1


def test_rules_compile_to_native_sql(spark):
    rules = {
        (Condition("words", True, 1.5), Condition("symbol_share", False, 0.1)): 3.0
    }
    scored = RuleEnsemble(-1.0, rules).score(
        documents(spark, ["a b", "a #", "a", None])
    )
    assert [
        math.log(score / (1 - score)) for _, score in rows_of(scored)
    ] == pytest.approx([2, -1, -1, -1])
    assert not any(node in get_executed_plan(scored) for node in ("Python", "Exchange"))


def test_sampling_is_bounded_deterministic_and_supports_class_balancing(spark):
    docs = documents(spark, ["text"] * 20_000)
    labels = docs.selectExpr(
        "doc_id", "int(doc_id <= 1000) + int(doc_id <= 3) AS label"
    )
    sample = rows_of(sample_training_docs(docs, labels, 9))
    assert len(sample) == 9 and sample == rows_of(
        sample_training_docs(docs.repartition(3), labels.repartition(5), 9)
    )
    balanced_counts = (
        sample_training_docs(docs, labels, 1003, balanced=True).groupBy("label").count()
    )
    assert rows_of(balanced_counts) == [
        (0, pytest.approx(500, abs=40)),
        (1, pytest.approx(500, abs=40)),
        (2, 3),
    ]


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(5, 1), (6, None), (None, 0), (99, 0)], 2 / 3)]
)
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, labels, score):
    docs = make_edge_case_documents(spark)
    model = fit_rule_ensemble(docs, table(spark, LABELS_SCHEMA, labels))
    assert [row.score for row in model.score(docs).collect()] == [
        pytest.approx(score)
    ] * (len(EDGE_CASE_TEXTS) + 2)


def test_trains_on_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    model = fit_rule_ensemble(
        docs, docs.selectExpr("doc_id", "int(doc_id > 3) AS label")
    )
    scores = collect_by_doc_id(model.score(docs))
    assert (
        scores[1].score == scores[2].score < 0.5 < scores[10].score
        and model.score(docs.limit(0)).isEmpty()
    )
