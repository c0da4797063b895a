import random

import numpy as np
import pytest

from tallymill.llm.documents import in_fold
from tallymill.llm.queries import toxicity_grades
from tallymill.llm.toxicity import SeverityTrainingConfig, fit_severity_model
from tallymill.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_data_dir, rows_of, table

LABELS_SCHEMA = "doc_id bigint, label int"

# Synthetic toxic words, keyed by severity grade.
INSULTS = {0: "", 1: "grumblewort", 2: "snarkle", 5: "vexmonger"}


@pytest.fixture(scope="module")
def graded(spark):
    grades = random.Random(1).choices(list(INSULTS), [5, 1, 1, 1], k=400)
    docs = documents(
        spark,
        [f"{generate_text(n, 60)} {INSULTS[grade]}" for n, grade in enumerate(grades)],
    )
    return fit_severity_model(
        docs, table(spark, LABELS_SCHEMA, list(enumerate(grades, 1)))
    )


def test_predicts_held_out_toxicity_labels(spark):
    docs, labels = (
        read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels = labels.selectExpr(
        "doc_id", "toxic AS label", f"{in_fold(4, 0)} AS held_out"
    )
    predictions = fit_severity_model(
        docs, labels.filter("NOT held_out"), grades_per_flag=3
    ).rate(docs)
    rows = predictions.join(labels.filter("held_out"), "doc_id").collect()
    assert np.mean([row.toxic for row in rows if row.label]) >= 0.92
    assert np.mean([row.toxic for row in rows if not row.label]) <= 0.005
    assert {row.grade for row in rows} == {0, 1, 2, 3}


def test_detects_most_toxic_documents_with_small_training_set(spark):
    docs, labels = (
        read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels = labels.selectExpr(
        "doc_id", "toxic AS label", f"{in_fold(4, 0)} AS learned"
    )
    model = fit_severity_model(
        docs,
        labels.filter("learned"),
        grades_per_flag=3,
        training=SeverityTrainingConfig(max_docs=500),
    )
    rows = model.rate(docs).join(labels.filter("NOT learned"), "doc_id").collect()
    assert np.mean([row.toxic for row in rows if row.label]) >= 0.8
    assert np.mean([row.toxic for row in rows if not row.label]) <= 0.005


def test_does_not_overfit_to_word_repeated_in_one_toxic_document(spark):
    texts = [f"{generate_text(n, 60)} {'snarkle' * (n < 20)}" for n in range(200)]
    texts[0] += " teapot" * 500
    labels = table(spark, LABELS_SCHEMA, [(n + 1, int(n < 20)) for n in range(200)])
    predictions = fit_severity_model(documents(spark, texts), labels).rate(
        documents(spark, ["teapot " * 9, "snarkle"])
    )
    assert rows_of(predictions.select("doc_id", "toxic")) == [(1, False), (2, True)]


def test_scores_every_document(spark, small_data):
    rows = toxicity_grades(spark, small_data).collect()
    assert len(rows) == 200 and all(
        0 <= row.probability <= row.expected_severity <= 3 for row in rows
    )


def test_ordinal_model_predicts_all_grades(spark, graded):
    rows = collect_by_doc_id(
        graded.rate(
            documents(
                spark,
                [
                    f"{word.upper()}! {generate_text('new', 60)}"
                    for word in INSULTS.values()
                ],
            )
        )
    )
    assert [rows[n].grade for n in (1, 2, 3, 4)] == list(INSULTS) and np.all(
        np.diff(graded.thresholds) > 0
    )
    assert [rows[n].expected_severity for n in (1, 2, 3, 4)] == pytest.approx(
        list(INSULTS), abs=0.3
    )


def test_detects_toxic_words_at_end_of_long_text(spark, graded):
    docs = documents(
        spark,
        [generate_text("calm", 2000), generate_text("calm", 2000) + " vexmonger" * 5],
    )
    assert rows_of(graded.rate(docs).select("doc_id", "toxic")) == [
        (1, False),
        (2, True),
    ]


def test_edge_case_documents_are_not_flagged(spark, graded):
    docs = make_edge_case_documents(spark)
    assert (
        rows_of(graded.drop_toxic(docs)) == rows_of(docs)
        and graded.rate(docs.limit(0)).isEmpty()
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (2, None), (None, 1), (99, 1)], [(1, 0), (2, 0), (4, 0), (10, 1)]],
)
def test_flags_no_documents_when_labels_are_uninformative(spark, labels):
    docs = make_edge_case_documents(spark)
    predictions = fit_severity_model(
        docs, table(spark, LABELS_SCHEMA, labels), grades_per_flag=3
    ).rate(docs)
    assert rows_of(predictions.select("toxic", "grade")) == [(False, 0)] * (
        len(EDGE_CASE_TEXTS) + 2
    )
